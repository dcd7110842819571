"""Secrets in texts: plain patterns, and credentials whose parts are linked.

Only DataFrame functions are used. Some secrets give themselves away
(``password=...``, an access key id, a long hexadecimal run) and are always
reported. Others look like any long token. Such a weak candidate is reported
only if it makes a credential: an access identifier or an endpoint must stand
in the same scope, that is within ``SCOPE`` characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage

#: Characters between the parts of one credential at most.
SCOPE = 240

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: Runs of 40 characters in the base64 alphabet, the usual form of a secret access key.
WEAK_SECRET = r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"""https?://[^\s"'<>]{4,}"""

#: Kinds of span in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "linked_secret", "linked_endpoint")
SPANS = "array<struct<start:int,kind:int,end:int>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all elements up to it combined, such as their sum.

    Each round combines every element with the one 1, 2, 4, ... places
    before it, so the work is n log n. Adding to a list element by element would
    copy the list each time.
    """

    def round_(found: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(found, lambda x, i: F.when(i >= back, combine(x, F.get(found, i - back))).otherwise(x))

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(rounds, values, round_)


def spans(kind: int, pattern: str, hint: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost, non-overlapping matches of ``pattern`` in ``text``, in code points.

    Matches whose ``group`` has fewer than ``least`` characters are left out
    after matching. ``hint`` is a cheap pattern that every text with a match
    contains. Positions follow from the lengths of the matches and of the
    text between them.
    """
    text = F.col("text")
    sizes = F.zip_with(
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("g"),
        ),
        F.slice(F.split(text, pattern, -1), 1, F.regexp_count(text, F.lit(pattern))),
        lambda x, gap: F.struct(
            F.length(x["m"]).alias("size"), (F.length(gap) + F.length(x["m"])).alias("step"), (F.length(x["g"]) >= least).alias("counts")
        ),
    )

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: x["step"]), lambda x, y: x + y)
        return F.zip_with(
            found,
            ends,
            lambda x, end: F.when(
                x["counts"], F.struct((end - x["size"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            ),
        )

    found = F.array_compact(bound(sizes, placed)).cast(SPANS)
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS))


def listed(column: str) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.sort_array(column),
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def linked_parts(found: DataFrame, scope: int) -> DataFrame:
    """``(same, linked)``: for each text the weak secrets and endpoints that complete a credential.

    An interval join: parts are dealt to stretches of ``scope`` characters,
    and a weak part meets the identifiers that reach into its own stretches or
    the two neighbouring ones. Each distinct text is joined once, however many copies it has.
    """
    texts = found.where("same is not null").dropDuplicates(["same"])
    weak = texts.select("same", F.explode(F.concat("weak", "endpoints")).alias("part"))
    weak = weak.select("same", "part", F.explode(F.expr(f"sequence(part.start div {scope} - 1, part.end div {scope} + 1)")).alias("stretch"))
    secret, endpoint = KINDS.index("linked_secret"), KINDS.index("linked_endpoint")
    # An identifier completes a secret or an endpoint; an endpoint completes a secret.
    others = texts.select("same", F.explode(F.concat("access", "endpoints")).alias("other"))
    others = others.select("*", F.explode(F.expr(f"sequence(other.start div {scope}, other.end div {scope})")).alias("stretch"))
    near = "other.start <= part.end + {0} and other.end >= part.start - {0}".format(scope)
    complete = f"other.kind = {KINDS.index('access')} or (part.kind = {secret} and other.kind = {endpoint})"
    pairs = weak.join(others, ["same", "stretch"]).where(f"({near}) and ({complete})")
    return pairs.groupBy("same").agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secret spans of every document, in code points with the end exclusive.

    Returns ``id_col``, ``base`` (spans of plain patterns) and ``all_spans``
    (with the linked parts that no base span contains); both are arrays of
    (start, kind, end), where ``kind`` is a place in ``KINDS``. A null or
    empty text has no spans. Null and repeated ids are returned like any
    other; further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = texts.select(
        "id",
        "text",
        spans(0, ASSIGN, "(?i)passw|secret|token|api_?key", group=1, least=8).alias("assign"),
        F.filter(spans(1, ACCESS, "AKIA[A-Z0-9]"), lambda s: s["end"] - s["start"] >= 16).alias("access"),
        spans(2, HEX, "[0-9a-f]{32}").alias("hex"),
        spans(3, WEAK_SECRET, "[A-Za-z0-9/+]{40}").alias("weak"),
        spans(4, ENDPOINT, "https?://").alias("endpoints"),
    )
    linkable = "size(weak) + size(endpoints) > 0 and size(access) + size(weak) > 0"
    found = cut_lineage(
        parts.select(
            "id",
            F.concat("assign", "access", "hex").alias("base"),
            "access",
            "weak",
            "endpoints",
            F.when(F.expr(linkable), F.sha2("text", 256)).alias("same"),
        )
    )
    # Texts without linkable parts stay out of the join; their missing key would gather them in one task.
    joined = found.where("same is not null").join(linked_parts(found, scope), "same", "left")
    joined = joined.unionByName(found.where("same is null"), allowMissingColumns=True)
    added = F.expr(
        """filter(coalesce(linked, array()), s ->
             not exists(base, b -> b.start <= s.start and b.end >= s.end))"""
    )
    return joined.select(F.col("id").alias(id_col), "base", F.concat("base", added).alias("all_spans"))


def redacted(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span of its texts replaced by ``mark``.

    Overlapping spans give one mark. Rows without secrets, also those without
    an id, come back unchanged; ids are expected to be unique.
    """
    found = find_secrets(docs, id_col=id_col, text_col=text_col).where(f"size(all_spans) > 0 and `{id_col}` is not null")
    spans_of = found.select(id_col, F.sort_array("all_spans").alias("__secrets")).dropDuplicates([id_col])

    def clean(symbols: Column, secrets: Column, covered: Column) -> Column:
        """The text between the secrets; ``covered`` is where the secrets up to each one end."""

        def piece(first: Column, last: Column | None = None) -> Column:
            # Four bytes a character: a piece is cut out without counting characters from the start.
            size = F.lit(2**31 - 1) if last is None else 4 * (last - first)
            return F.decode(F.substring(symbols, 4 * first + 1, size), "UTF-32")

        def before(secret: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(covered, i - 1)).otherwise(F.lit(0))
            return F.when(secret["start"] >= done, F.concat(piece(done, secret["start"]), F.lit(mark))).otherwise(F.lit(""))

        return F.concat(F.array_join(F.transform(secrets, before), ""), piece(F.element_at(covered, -1)))

    ends = running(F.transform("__secrets", lambda s: s["end"]), F.greatest)
    text = bound(
        F.struct(F.encode(text_col, "UTF-32").alias("symbols"), F.col("__secrets").alias("secrets"), ends.alias("covered")),
        lambda x: clean(x["symbols"], x["secrets"], x["covered"]),
    )
    joined = docs.join(spans_of, id_col, "left")
    return joined.withColumn(text_col, F.when(F.col("__secrets").isNull(), F.col(text_col)).otherwise(text)).select(docs.columns)
