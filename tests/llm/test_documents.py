"""Corpus operators on documents, against slow plain versions, with odd rows among them."""

from __future__ import annotations

import random

import brute
import numpy as np
import pytest

from touchline.llm import byte_bpe, line_quality, toxicity
from touchline.llm import near_duplicates as near
from touchline.llm.decontamination import benchmark_leaks
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.quality_rules import good_documents, quality_verdicts
from touchline.llm.repeated_passages import without_repeats
from touchline.llm.secret_scan import KINDS, find_secrets, redacted
from touchline.llm.token_counts import section_token_counts

# Columns beside doc_id and text carry names that the operators use inside.
SCHEMA = "doc_id long, text string, id long, `row` string, words string, same string, n_words long, key long"


def prose(seed: int, words: int) -> str:
    """Made-up words from a small vocabulary, so that short runs recur by chance."""
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and sea river stone Tree light Path wind").lower() if rng.random() < 0.05 else
                    f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(40)}" for _ in range(words))


def texts() -> dict[int, str | None]:
    base, passage = prose(1, 200), prose(2, 60)
    words = base.split()
    near = {40 + k: " ".join(words[: 20 * k] + ["changed"] + words[20 * k + 1 :]) for k in range(8)}
    chain = {60 + k: " ".join(words[12 * k : 12 * k + 100]) for k in range(6)}
    return near | chain | {
        0: None, 1: "", 2: " \t\n ", 3: "one", 4: "one", 5: "Two Words", 6: base, 7: base.upper(), 8: base,
        9: passage, 10: prose(3, 30) + " " + passage + " " + prose(4, 30), 11: prose(5, 10) + "\n" + passage,
        12: "a b c " * 80, 13: "Same line\n" * 9 + prose(6, 60), 14: prose(7, 80).replace(" ", "$$ "),
        15: "x" * 30_000, 16: prose(8, 20_000), 17: "é😀 " * 70 + "日本語 テキスト", 18: "\x0b\x0cword\r\n mid dle",
    }


def frame(spark, found: dict[int, str | None], repeat: bool = True):
    rows = [(i, t, 5, "r", "w", "s", 1, 9) for i, t in found.items()]
    return spark.createDataFrame(rows + (rows[5:9] if repeat else []), SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, texts()).cache()


def test_counts_and_verdicts(docs):
    got = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    for i, text in texts().items():
        r = got[i]
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert counts == brute.counts(text), i
    assert got[6]["kept"] and got[14]["rejected_by"] == "symbols" and not got[0]["kept"]
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_components(docs, words):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, words=words).collect()}
    expected = brute.components(texts(), words, 80)
    sizes = {i: len(brute.shingles(t, words)) for i, t in texts().items()}
    assert got == {i: (sizes[i], c, c == i) for i, c in expected.items()}


@pytest.mark.parametrize("block", [250_000, 20_000])
def test_links_between_members_of_a_large_bucket(spark, monkeypatch, block):
    """Most forms of a template are too unlike to be linked, but for the two with the fewest changes."""
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rng, found = random.Random(11), {}
    for first in (0, 1000, 2000):
        for i in range(first, first + 250):
            places = rng.sample(range(1, 200, 2), 5 if i - first in (120, 240) else 9)
            found[i] = " ".join(f"form{i}-{k}" if k in places else f"w{first + k}" for k in range(201))
    got = near_duplicates(frame(spark, found, repeat=False), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute.components(found, 2, 80)


def test_repeated_passages_are_removed(docs):
    got = without_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], brute.sha(r["kept_text"])) for r in got} == brute.without_repeats(texts(), 13)


def test_encoding_agrees_with_the_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    pairs = byte_bpe.vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = texts()[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert r["decoded"] == text.encode()


def test_line_tokens_add_up_to_the_document(docs):
    ranks = byte_bpe.read_ranks()
    whole = {r["doc_id"]: len(r["token_ids"]) // 4 for r in byte_bpe.encode(docs, ranks).dropDuplicates(["doc_id"]).collect()}
    lines = section_token_counts(docs.dropDuplicates(["doc_id"]), ranks).collect()
    for i, text in texts().items():
        own = sorted((r["section"], r["start"], r["end"], r["n_tokens"]) for r in lines if r["doc_id"] == i)
        assert sum(n for *_, n in own) == whole[i]
        assert "".join((text or "")[a:b] for _, a, b, _ in own) == (text or "")


def test_secrets_and_linked_credentials(spark):
    # All credentials here are made up for the test.
    key, weak = "AKIA" + "Q7" * 8, "wJ" * 20
    found = {
        1: f"id {key} and then {weak} end", 2: f"only {weak} alone", 3: f"{key} " + "far " * 200 + weak,
        4: 'é😀 Password = "abc" TOKEN:"abcdefgh12" token=token: abcdefghij', 5: "0123456789abcdef" * 3, 6: None, 7: "",
    }
    got = {r["doc_id"]: r for r in find_secrets(frame(spark, found)).collect()}
    for i, text in found.items():
        assert sorted((s["start"], s["kind"], s["end"]) for s in got[i]["base"]) == brute.base_spans(text)
    added = {i: [KINDS[s["kind"]] for s in r["all_spans"] if s["kind"] > 2] for i, r in got.items()}
    assert added == {i: ["linked_secret"] if i == 1 else [] for i in found}
    clean = {r["doc_id"]: r["text"] for r in redacted(frame(spark, found, repeat=False)).collect()}
    assert clean[1] == "id [secret] and then [secret] end" and clean[2] == found[2] and clean[6] is None


def test_a_long_list_of_checksums_is_scanned_and_redacted(spark):
    """The work must not grow with the square of the matches. The checksums are made up for the test."""
    lines = [f"{k:032x}  é😀file{k}\n" for k in range(30_000)]
    docs = spark.createDataFrame([(1, "".join(lines), "own"), (2, "none", "own")], "doc_id long, text string, all_spans string")
    found = {r["doc_id"]: r["base"] for r in find_secrets(docs).collect()}
    starts = np.cumsum([0] + [len(line) for line in lines[:-1]]).tolist()
    assert [(s["start"], s["end"]) for s in found[1]] == [(a, a + 32) for a in starts] and found[2] == []
    clean = {r["doc_id"]: (r["text"], r["all_spans"]) for r in redacted(docs).collect()}
    assert clean == {1: ("".join(f"[secret]{line[32:]}" for line in lines), "own"), 2: ("none", "own")}


def test_a_long_endpoint_completes_the_secret_after_it(spark):
    # The address and the key are made up for the test.
    weak = "wJ" * 20
    found = {n: f"https://store.example/{'a-' * n} {weak}" for n in (10, 130, 300, 900)}
    got = {r["doc_id"]: [KINDS[s["kind"]] for s in r["all_spans"]] for r in find_secrets(frame(spark, found, repeat=False)).collect()}
    assert got == dict.fromkeys(found, ["linked_secret"])


def test_benchmark_questions_with_other_numbers_are_found(spark):
    question = "In the harbour Anna sold 12 boxes for 30 dollars while rain fell on the roof and 12 gulls watched her leave"
    items = spark.createDataFrame([(1, question, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, id int")
    found = {
        1: f"before it {question} after it", 2: prose(9, 50) + " " + question.replace("12", "77").replace("Anna", "Berta"),
        3: question.replace("12 gulls", "15 gulls"), 4: prose(10, 90), 5: None,
    }
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_leaks(frame(spark, found), items).collect()}
    assert got == {(1, 1): True, (2, 1): False}


def test_benchmark_questions_with_added_words_are_found(spark):
    words = [f"word{k}" for k in range(60)]
    named = [*words[:30], "Anna", *words[31:]]
    short = "the old keeper asked whether Anna had seen the small boat leave"
    items = spark.createDataFrame([(1, " ".join(named)), (2, short)], "item_id long, text string")
    found = {
        1: " ".join([*named[:30], "Mary", "Ann", *named[31:]]), 2: " ".join([*named[:28], "really", *named[28:]]),
        3: " ".join([*named[:27], *named[28:]]), 4: short.replace("Anna", "Mary Ann Smith"), 5: " ".join(named[:30]),
    }
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_leaks(frame(spark, found), items).collect()}
    assert got == {(1, 1): False, (2, 1): True, (3, 1): True, (4, 2): False}


def test_benchmark_items_without_a_template_are_found_word_for_word(spark):
    texts = {
        1: "Who wrote Pride and Prejudice?", 2: "3 5 8 13 21 34 55 89 144 233", 3: "WHICH RIVER FLOWS THROUGH THE CITY OF PRAGUE TODAY",
        4: "Then Mary Ann Smith bought some red apples", 5: " ",
    }
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = {i: f"{prose(i, 20)} {text} {prose(i + 50, 20)}" for i, text in texts.items()}
    found |= {6: "Who wrote Sense and Sensibility?", 7: "3 5 8 13 21 34 55 89 144 234", 8: "Then Berta bought some red apples"}
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in benchmark_leaks(frame(spark, found), items).collect()}
    assert got == {(1, 1): True, (2, 2): True, (3, 3): True, (4, 4): True, (8, 4): False}


def test_models_learn_held_out_labels(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        good, rude = i % 2, i % 4 == 1
        lines = [prose(1000 * i + k, 12) for k in range(4)]
        if rude:  # "zork" stands for a rude word in this test
            lines[1] += " " + " ".join(f"zork{rng.choice(['', 's', 'ing'])}!" for _ in range(rng.randint(1, 4)))
        rows.append((i, "\n".join(lines) if good else "\n".join(line.upper().replace(" ", "!! ") for line in lines)))
        labels.append((i, good, int(rude)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    fitted = known.where("doc_id < 300")
    quality = {r["doc_id"]: r["score"] for r in line_quality.document_quality(docs, line_quality.fit_model(docs, fitted)).collect()}
    toxic = {r["doc_id"]: r for r in toxicity.toxic_severity(docs, toxicity.fit_model(docs, fitted)).collect()}
    held = [(i, g, t) for i, g, t in labels if i >= 300]
    assert np.mean([(quality[i] >= 0.5) == g for i, g, _ in held]) > 0.95
    assert np.mean([toxic[i]["toxic"] == t for i, _, t in held]) > 0.95
    assert 0 <= quality[900] == quality[901] <= 1 and not toxic[900]["toxic"] and 0 <= toxic[900]["severity"] <= 2


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, {}, repeat=False)
    ranks = byte_bpe.read_ranks()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        quality_verdicts(docs), near_duplicates(docs), without_repeats(docs), byte_bpe.encode(docs, ranks), find_secrets(docs),
        section_token_counts(docs, ranks), benchmark_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")),
        line_quality.document_quality(docs, line_quality.fit_model(docs, labels)),
        toxicity.toxic_severity(docs, toxicity.fit_model(docs, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
