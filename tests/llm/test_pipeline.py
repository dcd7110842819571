"""The corpus pipeline from raw documents to token ids, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from touchline.llm import byte_bpe


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    question = "In the harbour Anna sold 12 boxes for 30 dollars while rain fell on the roof and 12 gulls watched her leave"
    # The access key id is made up for the test.
    secret = "AKIA" + "Q7" * 8
    texts = {
        1: prose(1, 120), 2: prose(1, 120) + " end", 3: prose(3, 60) + " " + question + " " + prose(4, 60), 4: "too short", 5: None,
        6: prose(6, 80) + f" {secret} " + prose(7, 80), 7: "",
    }
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ranks = byte_bpe.read_ranks()
    result = corpus_pipeline.run(spark, str(tmp_path))
    got = {r["doc_id"]: r["decoded"].decode() for r in byte_bpe.decode(result, ranks).collect()}
    assert got == {1: texts[1], 6: texts[6].replace(secret, "[secret]")}
    assert all(r["n_tokens"] == len(np.frombuffer(r["token_ids"], "<u4")) > 0 for r in result.collect())
