"""Quality rules over whole texts, as a cascade that stops at the first rejection.

Only DataFrame functions are used. The counts behind the rules come from the
arrays of a text's words and lines. Whether a document is kept depends on all
rules; the order in which they are tried does not change the answer, only the
time, so it is chosen from a sample: each rule's cost is timed, the share it
rejects is counted, and rules with the most rejections per second go first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Rows on which rules are timed.
SAMPLE_ROWS = 2_000

#: Each rule names the texts it rejects, in terms of the counts of ``text_counts`` and of the text itself.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "few_letters": r"2 * regexp_count(text, '\\p{L}') < word_chars",
    "few_distinct_words": "n_words >= 200 and 10 * size(array_distinct(words)) < n_words",
}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the whole text's ``words`` and counts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one) and ``n_repeat_words`` (words in a three-word window that
    occurs at least twice). A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.withColumn("text", text).withColumns(
        {
            "words": F.filter(F.split("text", BLANKS), lambda w: w != ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    counted = cut.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            # Bits that hold a word's position; the others hold the hash of the window that starts there.
            "position_bits": F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int"),
        }
    )
    # Sorting one long per window (hash above, position below) brings equal windows together. With a million
    # words 44 bits of hash remain, so even there a false pair is a matter of a few per cent per text.
    keyed = counted.withColumn(
        "windows",
        F.expr(
            """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                 shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), position_bits) | i))"""
        ),
    )
    same = "shiftrightunsigned(x ^ get(windows, i {} 1), position_bits) = 0"
    repeated = keyed.withColumn(
        "before_equal", F.expr(f"filter(windows, (x, i) -> {same.format('+')})")
    ).withColumn(
        "starts",
        F.expr(
            f"""if(size(before_equal) = 0, before_equal,
                 transform(array_union(before_equal, filter(windows, (x, i) -> {same.format('-')})),
                           x -> x & (shiftleft(1L, position_bits) - 1)))"""
        ),
    )
    covered = "array_distinct(concat(starts, transform(starts, p -> p + 1), transform(starts, p -> p + 2)))"
    repeats = F.expr(f"if(size(starts) = 0, 0L, cast(size({covered}) as long))")
    return repeated.withColumn("n_repeat_words", repeats).drop("lines", "position_bits", "windows", "before_equal", "starts")


def order_rules(texts: DataFrame, rules: dict[str, str], rows: int) -> list[str]:
    """Rule names by rejections per second of work, measured on about ``rows`` of the texts."""
    total = texts.count()
    if not total:
        return list(rules)
    sample = cut_lineage(text_counts(texts.sample(min(1.0, rows / total), seed=7)))

    def measure(rule: str) -> tuple[float, int]:
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return time.perf_counter() - started, rejected

    measure("n_words < 0")  # the first job also compiles
    idle = measure("n_words < 0")[0]
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = measure(rule)
        gain[name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda name: -gain[name])


def first_rejection(order: list[str], rules: dict[str, str]) -> Column:
    """Name of the first rule that rejects a text, or null; later rules are not evaluated."""
    cascade = F.when(F.lit(False), F.lit(""))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return cascade


def judged(docs: DataFrame, text_col: str, rules: dict[str, str], sample_rows: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its counts, ``base_failed``, ``rejected_by`` and ``kept``."""
    order = order_rules(docs.select(F.col(text_col).alias("text")), rules, sample_rows)
    counted = text_counts(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("rejected_by", F.when(~F.col("base_failed"), first_rejection(order, rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def good_documents(docs: DataFrame, *, text_col: str = "text", rules: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns."""
    # Spark would move a plain filter below the counts and compute them again for each of its terms. It leaves a
    # filter in place that also reads a row number, which is never negative.
    numbered = judged(docs, text_col, rules or RULES, SAMPLE_ROWS).withColumn("number", F.monotonically_increasing_id())
    return numbered.where("kept and number >= 0").select("row.*")


def quality_verdicts(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: dict[str, str] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``id_col``, the counts of ``text_counts`` without the word list,
    ``base_failed`` (under 50 words, or more than half of the words in
    repeated three-word windows), ``rejected_by`` (first rule of the cascade
    that rejects it; not tried if the base failed) and ``kept``. A null or
    blank text fails the base. Null and repeated ids are returned like any
    other; further columns are ignored. Nothing is shuffled.
    """
    found = judged(docs.select(F.col(id_col).alias("id"), text_col), text_col, rules or RULES, sample_rows)
    return found.select(
        F.col("row.id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )
