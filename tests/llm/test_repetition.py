"""Repeated strings, periodic runs and the Merkle manifest, against slow plain versions."""

from __future__ import annotations

import random
from itertools import groupby

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import merkle_manifest as manifest
from touchline.llm.periodic_runs import periodic_runs, word_runs
from touchline.llm.suffix_dedup import LENGTH, LoserTree, _shared, without_recurring_strings

# Columns beside doc_id and text carry names that the operators use inside.
SCHEMA = "doc_id long, text string, id long, found string, `range` int, runs int, kept string, kept_text string"


def frame(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, 7, "f", 1, 2, "k", "t") for i, t in enumerate(texts)], SCHEMA)


def test_strings_that_recur_are_removed(spark):
    rng = random.Random(5)
    words = ["%x" % rng.randrange(1 << rng.choice([4, 20])) for _ in range(500)]

    def prose(count: int) -> str:
        return " ".join(rng.choice(words) for _ in range(count))

    passages, texts = [prose(rng.randint(60, 200)) for _ in range(12)], []
    for _ in range(200):
        text = prose(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 60)
            text += rng.choice(passages)[start : start + rng.randint(380, 700)] + prose(rng.randint(0, 40))
        texts.append(text)
    texts += [
        "a" * 3000, "ab c " * 300, None, "", texts[7], "é😀" * 200, "é😀" * 90 + prose(300),
        passages[0][:LENGTH], passages[0][: LENGTH - 1], "x" * LENGTH, prose(30_000), "\n",
    ]
    got = sorted(without_recurring_strings(frame(spark, texts)).collect())
    assert [tuple(r)[1:] for r in got] == [(*r[:3], bytearray(r[3])) for r in brute.without_recurring(texts, LENGTH)]


def test_a_repeated_row_is_a_copy_and_rows_without_id_stay(spark):
    text = " ".join(map(str, range(200)))
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    got = without_recurring_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, len(text)), (1, len(text)), (2, 0)]


def test_merge_of_sorted_runs_knows_the_shared_prefixes():
    rng = random.Random(3)
    for _ in range(100):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 9))) for _ in range(5)]
        order = list(LoserTree([(run, [0, *map(_shared, run, run[1:])][: len(run)]) for run in runs]))
        merged = [runs[run][at] for run, at, _ in order]
        assert merged == sorted(sum(runs, []))
        assert [shared for *_, shared in order[1:]] == [*map(_shared, merged, merged[1:])]


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(400):
        kinds, words = rng.choice([1, 2, 3, 5, 50]), []
        while len(words) < rng.randint(0, 90):
            root = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
            words += (root * 9)[: rng.randint(1, 5 * len(root))] if rng.random() < 0.5 else [b"%d" % rng.randrange(kinds * 5)]
        assert [tuple(r) for r in word_runs(words).tolist()] == brute.runs(words)


def test_each_run_is_cut_to_one_period(spark):
    prose = " ".join(f"w{k}" for k in range(300))
    texts = [None, "", " \n", "so " * 11, "so " * 12, f"{prose} and so on {'again and ' * 20}{prose}", "x" * 50_000, "a b\tc\n" * 9_000, prose]
    got = sorted(periodic_runs(frame(spark, [*texts, texts[4]])).collect())
    for row, text in zip(got, [*texts, texts[4]], strict=True):
        words = (text or "").split()
        found = brute.runs(words) if len(words) < 5000 else [(0, 27_000, 3)]
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == found
        assert (row["n_words"], row["kept_text"]) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 300, 2], [5000, 1, 4097, 256, 257] + [3] * 15, [2] * 290])
def test_every_proof_leads_to_the_root(spark, sizes):
    names = [None, *(f"s{k:03}" for k in range(1, len(sizes)))]
    rows = [(name, i, f"{name}-{i}") for name, size in zip(names, sizes) for i in range(size)]
    random.Random(2).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id long, row string").withColumn("leaf", manifest.digest("row"))
    proven = manifest.with_proofs(leaves, group="source", order="doc_id")
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    got = proven.select("source", "doc_id", "leaf", beside.alias("beside"), "root", manifest.fold("leaf").alias("folded")).collect()
    got.sort(key=lambda r: (r["source"] or "", r["doc_id"]))
    groups = [[r["leaf"] for r in own] for _, own in groupby(got, key=lambda r: r["source"])]
    expected, root = brute.merkle(groups)
    assert {(r["root"], r["folded"]) for r in got} == {(root, root)}
    assert [r["beside"] for r in got] == sum(expected, [])


def test_a_changed_row_fails_and_a_null_has_a_digest(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "b", "x"), (3, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("old"))
    leaves = docs.withColumn("leaf", manifest.digest("doc_id", "source", "text"))
    proven = manifest.with_proofs(leaves, group="source", order="doc_id")
    other = manifest.digest("doc_id", "source", F.coalesce("text", F.lit("")))
    got = proven.select("text", (manifest.fold(other) == F.col("root")).alias("same")).collect()
    assert sorted((str(r["text"]), r["same"]) for r in got) == [("", True), ("None", False), ("None", False), ("x", True)]
    assert brute.sha("1:11:a-") in {r["leaf"] for r in proven.collect()}


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    leaves = docs.withColumn("leaf", manifest.digest("text"))
    results = [without_recurring_strings(docs), periodic_runs(docs), manifest.with_proofs(leaves, group="text", order="doc_id")]
    assert [r.count() for r in results] == [0, 0, 0]


def test_extensions_of_a_long_period_are_found():
    root = np.random.default_rng(1).integers(0, 3, 700).tolist()
    words = [b"%d" % k for k in root * 3]
    assert (0, 2100, 700) in [tuple(r) for r in word_runs(words).tolist()]
