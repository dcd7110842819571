"""Column expressions that turn figures into labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.numeric import col


def season_label(season: str | Column) -> Column:
    """Start year to a season label: 2023 gives ``2023/24``, 1999 gives ``1999/00``."""
    s = col(season)
    return F.format_string("%d/%02d", s, F.pmod(s + 1, F.lit(100)))


def standing_flag(position: str | Column, best: int) -> Column:
    """1 when the finishing position is ``best`` or better, else 0 (also for no position)."""
    return F.when(col(position) <= best, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def defence_tier(
    rank: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; outside every bin gives NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    r = col(rank)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (r > F.lit(lo)) & (r <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def significance_marker(p_rounded: str | Column) -> Column:
    """``**`` below 0.01, ``*`` below 0.05, else ``ns`` (also when p is unknown)."""
    p = col(p_rounded)
    return F.when(p < 0.01, "**").when(p < 0.05, "*").otherwise("ns")


def short_label(name: str | Column, width: int = 12) -> Column:
    """The first ``width`` characters of a name."""
    return F.substring(col(name), 1, width)


def last_word(name: str | Column) -> Column:
    """The last white-space separated word of a name."""
    return F.regexp_extract(col(name), r"(?U)(\S+)\s*$", 1)


def display_name(key: str | Column) -> Column:
    """A league key shown with spaces in place of underscores."""
    return F.translate(col(key), "_", " ")
