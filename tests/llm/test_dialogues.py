"""Dialogues from every participant's side. All turns are made up for the tests."""

from __future__ import annotations

from touchline.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, id long, part string, who string"


def rendered(spark, turns, **options):
    frame = spark.createDataFrame([(*t, 1, "p", "w") for t in turns], SCHEMA)
    return {(r["conv_id"], r["part"], r["assistant"]): r for r in rotate_perspectives(frame, **options).collect()}


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 2, "bo", "Hi <|end|>"), (1, 1, "ann", "Héllo 😀"), (1, 3, "cy", None), (1, 1, "ann", "Héllo 😀")]
    got = rendered(spark, turns)
    assert set(got) == {(1, 0, "ann"), (1, 0, "bo"), (1, 0, "cy")}
    bo = got[(1, 0, "bo")]
    assert bo["text"] == (
        "<|system|>\nBe kind.<|end|>\n<|user ann|>\nHéllo 😀<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user cy|>\n<|end|>\n"
    )
    assert [bo["text"][s["start"] : s["end"]] for s in bo["learned"]] == ["Hi < |end|><|end|>"]


def test_odd_turns_and_long_dialogues(spark):
    turns = [(None, 0, "ann", "lost"), (2, None, None, None), (3, 0, "system", "alone")]
    turns += [(4, k, "ann" if k % 2 else "bo", f"turn {k}") for k in range(10)]
    got = rendered(spark, turns, part_turns=4)
    assert {k for k in got if k[0] != 4} == {(2, 0, "unknown")}
    assert [got[(4, part, "ann")]["n_turns"] for part in range(3)] == [4, 4, 2]
    assert rendered(spark, []) == {}


def test_later_parts_keep_speakers_and_context(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "cy", "Hello"), *((1, k, "ann" if k % 2 else "bo", f"turn {k}") for k in range(2, 100))]
    got = rendered(spark, turns, part_turns=50)
    assert set(got) == {(1, part, who) for part in (0, 1) for who in ("ann", "bo", "cy")}
    assert got[(1, 1, "cy")]["learned"] == [] and got[(1, 1, "cy")]["n_turns"] == 50
    ann = got[(1, 1, "ann")]
    assert ann["text"].startswith("<|system|>\nBe kind.<|end|>\n<|user bo|>\nturn 18<|end|>\n<|assistant|>\nturn 19<|end|>\n")
    assert [ann["text"][s["start"] : s["end"]] for s in ann["learned"]] == [f"turn {k}<|end|>" for k in range(51, 100, 2)]
