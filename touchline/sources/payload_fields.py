"""Which fields landed API answers hold, expected or not.

Spark's JSON functions need the fields' names or a fixed depth, so each answer
is walked in Python. A batch leaves only its counts per field; Spark adds them
up.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "objects", list: "lists", str: "strings", float: "numbers", bool: "booleans", type(None): "nulls"}
COUNTS = ("payloads", *TYPES.values())


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(key: str) -> str:
    """``key`` with half characters, which no UTF-8 text can hold, replaced."""
    return key.encode("utf-8", "replace").decode()


def count_fields(bodies: Iterable[str]) -> Counter:
    """How often each (parent path, path, count) occurs in the valid ones of ``bodies``; the root's path is None."""
    counts: Counter = Counter()
    for body in bodies:
        try:
            # Only types matter, and a float has no limit of digits.
            document = json.loads(body, parse_int=float, parse_constant=_no_constant)
        except (ValueError, TypeError, RecursionError):
            continue
        seen = set()
        waiting = [(None, None, document)]
        while waiting:
            parent, path, value = waiting.pop()
            counts[parent, path, TYPES[type(value)]] += 1
            if path not in seen:
                seen.add(path)
                counts[parent, path, "payloads"] += 1
            if isinstance(value, dict):
                waiting += [(path, _text(key) if path is None else f"{path}.{_text(key)}", child) for key, child in value.items()]
            elif isinstance(value, list):
                waiting += [(path, f"{path or ''}[]", child) for child in value]
    return counts


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = count_fields(batch["body"])
        yield pd.DataFrame([(*field, n) for field, n in counts.items()], columns=["parent", "path", "kind", "n"])


def field_inventory(payloads: DataFrame) -> DataFrame:
    """One row per field path of the valid bodies: payloads that have it, its values by JSON type, and where it is missing.

    A path joins keys by ``.`` and adds ``[]`` for the elements of a list.
    ``missing`` counts the objects at the parent path without the key. Of a
    repeated key the last value counts. Bodies that are no valid JSON, or
    nested deeper than Python's parser goes, are left out.
    """
    found = payloads.select("body").mapInPandas(_count_batches, "parent string, path string, kind string, n bigint")
    fields = found.groupBy("parent", "path").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in COUNTS]
    )
    holders = fields.groupBy(F.col("path").alias("holder")).agg(F.sum("objects").alias("held_by"))
    values = sum((F.col(kind) for kind in TYPES.values()), F.lit(0))
    lacking = F.when(F.col("path").endswith("[]"), 0).otherwise(F.col("held_by") - values)
    return (
        fields.where("path IS NOT NULL").join(holders, F.col("parent").eqNullSafe(F.col("holder")))
        .groupBy("path").agg(*[F.sum(kind).alias(kind) for kind in COUNTS], F.sum(lacking).alias("missing"))
    )
