"""Dialogues rendered once from the side of every participant.

In each rendering one speaker is the assistant and the others are users with
their names; only the assistant's words are to be learned. A dialogue of n
speakers thus gives n training texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns rendered into one text at most; longer dialogues give several parts.
PART_TURNS = 256
#: Turn numbers before a cut that the next part shows again as context.
CONTEXT_TURNS = 32


def _rendered(turns: Column, speaker: Column, first: Column) -> Column:
    """Text of sorted turns with ``speaker`` as the assistant, and its learned character spans from turn ``first`` on."""

    def add(state: Column, turn: Column) -> Column:
        own = turn["who"] == speaker
        head = (
            F.when(turn["who"] == "system", "<|system|>\n")
            .when(own, "<|assistant|>\n")
            .otherwise(F.concat(F.lit("<|user "), turn["who"], F.lit("|>\n")))
        )
        start = state["size"] + F.length(head)
        end = start + F.length(turn["said"]) + F.lit(len("<|end|>"))
        return F.struct(
            (end + 1).alias("size"),
            F.concat(state["pieces"], F.array(F.concat(head, turn["said"], F.lit("<|end|>\n")))).alias("pieces"),
            F.when(own & (turn["turn"] >= first), F.concat(state["learned"], F.array(F.struct(start.alias("start"), end.alias("end")))))
            .otherwise(state["learned"])
            .alias("learned"),
        )

    empty = F.struct(
        F.lit(0).alias("size"),
        F.array().cast("array<string>").alias("pieces"),
        F.array().cast("array<struct<start:int,end:int>>").alias("learned"),
    )
    return F.aggregate(turns, empty, add)


def rotate_perspectives(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One row per dialogue part and participant of the dialogue.

    Returns ``id_col``, ``part``, ``assistant`` (the speaker in that role),
    ``n_turns``, ``text`` and ``learned``: character spans of the assistant's
    words with their end mark, end exclusive. Turns called ``system`` are
    instructions, not a participant; a dialogue of such turns alone gives no
    row. Dialogues are cut every ``part_turns`` turn numbers, so that no text
    grows with the length of a dialogue. A later part begins with the system
    turns so far and the turns just before the cut; these are context, neither
    learned again nor counted in ``n_turns``.

    A missing speaker is called ``unknown``, a missing text is empty, and a
    missing turn number counts as 0. Turns with the same number are ordered
    by speaker and text; fully repeated rows count once. Turns without a
    dialogue id are left out, since nothing ties them together. Marks inside
    a text are defused (``<|`` becomes ``< |``), so no text can forge a turn.
    """
    clean = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(turn_col), F.lit(0)).cast("long").alias("turn"),
        F.replace(F.coalesce(F.col(speaker_col), F.lit("unknown")), F.lit("|>"), F.lit("| >")).alias("who"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    )
    whole = clean.groupBy("id").agg(
        F.collect_set(F.when(F.col("who") != "system", F.col("who"))).alias("speakers"),
        F.collect_set(F.when(F.col("who") == "system", F.struct("turn", "who", "said"))).alias("rules"),
    )
    part = F.floor(F.col("turn") / part_turns)
    near_cut = F.pmod("turn", F.lit(part_turns)) >= part_turns - CONTEXT_TURNS
    parts = (
        clean.withColumn("part", F.explode(F.when(near_cut, F.array(part, part + 1)).otherwise(F.array(part))))
        .groupBy("id", "part")
        .agg(F.collect_set(F.struct("turn", "who", "said")).alias("turns"))
        .withColumn("first", F.col("part") * part_turns)
        .withColumn("n_turns", F.size(F.filter("turns", lambda t: t["turn"] >= F.col("first"))))
        .where("n_turns > 0")
    )
    so_far = F.filter("rules", lambda t: t["turn"] < F.col("first"))
    sides = (
        parts.join(whole, "id")
        .withColumn("turns", F.sort_array(F.array_union(so_far, "turns")))
        .withColumn("assistant", F.explode("speakers"))
        .withColumn("shown", _rendered(F.col("turns"), F.col("assistant"), F.col("first")))
    )
    return sides.select(
        F.col("id").alias(id_col),
        "part",
        "assistant",
        "n_turns",
        F.array_join("shown.pieces", "").alias("text"),
        F.col("shown.learned").alias("learned"),
    )
