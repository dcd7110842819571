"""Group figures of a league-season, computed without a window over its rows.

Group figures (means, ranks, medians, champions) are aggregated into a small
*profile* table with one row per (league_key, season, goals_against value):
its size is bounded by the number of distinct goals-against values of a
group (a few hundred), however many teams the group has. The rows are
reduced to it by a ``groupBy`` that combines partially on the map side; the
group-level figures are then windows over the small table; finally the
profile is joined back to the rows once. Unlike a window over the rows, this
never holds a whole group in one task, so an open ladder with thousands of
teams costs no more than its share of the shuffle.

Rows are dealt out by league-season once (``in_lots``), and every grouping and
join within league-seasons keeps that placement. Rows of a league-season are
much alike, so together they take far less room in a shuffle than scattered by
team, however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import config as C
from touchline.session import join_in_place

K = list(C.GROUP_KEYS)

# Profile columns attached to rows; all start with this prefix.
PREFIX = "__g_"

# Number by which rows are dealt out to partitions: the same for all rows of a league-season, never NULL.
LOT = "__lot"


def in_lots(rows: DataFrame) -> DataFrame:
    """Rows dealt out by league-season, with their ``LOT``; rows that have one stay where they are.

    League-seasons may share a lot, so groupings and joins name the lot and their own keys.
    """
    if LOT in rows.columns:
        return rows
    join_in_place(rows.sparkSession)
    return rows.withColumn(LOT, F.xxhash64(*K)).repartition(LOT)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the right side's key columns are dropped.

    A NULL season is a group of its own in every grouping, so joins back to the
    group must match NULL with NULL as well. Lots are never NULL; compared
    plainly, they let rows stay in their partitions.
    """
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [left[k] == renamed[f"__r_{k}"] if k == LOT else left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"__r_{k}" for k in keys])


def load_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """One value that sorts rows as the columns of ``order`` do.

    The load order (load time, then row id) is packed into one decimal number:
    the microseconds since 1970 times ``ROW_IDS``, plus the row id. Unlike a
    struct, a number can be updated in place, so Spark finds the first row of
    each key with a hash aggregate, without sorting all rows.
    """
    if tuple(order) != C.LOAD_ORDER or dict(rows.dtypes)["loaded_at"] != "timestamp_ntz":
        return F.struct(*[F.col(c) for c in order])
    return F.expr(
        f"""CAST(coalesce(
            datediff(CAST(loaded_at AS DATE), DATE'1970-01-01') * 86400000000L + hour(loaded_at) * 3600000000L
            + minute(loaded_at) * 60000000L + CAST(extract(SECOND FROM loaded_at) * 1000000 AS BIGINT), {BEFORE_ALL}
        ) AS DECIMAL(18, 0)) * {ROW_IDS}BD + coalesce(row_id, {LEAST_ROW_ID}) - {LEAST_ROW_ID}BD"""
    )


#: More than there are 64-bit row ids; the least of them; and a time before any other, for rows without one.
ROW_IDS, LEAST_ROW_ID, BEFORE_ALL = 2 * 10**19, -(2**63), -(10**17)


def packed_row_id(key: str) -> Column:
    """The row id inside a packed load order."""
    return F.expr(f"CAST(pmod({key}, {ROW_IDS}BD) + {LEAST_ROW_ID}BD AS BIGINT)")


def first_in_order(value: str, order: Sequence[str]) -> Column:
    """Aggregate: ``value`` of the earliest row by ``order`` among rows where it is not NULL."""
    key = F.struct(*[F.col(c) for c in order])
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), key))


def goals_against_profile(rows: DataFrame, order: Sequence[str] = C.LOAD_ORDER) -> DataFrame:
    """One row per (league_key, season, goals_against) with every group figure the jobs need.

    Columns (prefixed ``__g_``): ``ties`` (rows with this value), ``below``
    (rows of the group with fewer goals against), ``rows``, ``mean`` and
    ``sd`` (sample) of the group's goals against, its exact ``median``, the
    ranges of ``goals_against_avg`` and ``win_rate`` and the defensive rank of
    the group's champion (its first position-1 row in ``order``). ``rows``
    must carry ``win_rate``.

    Mean and variance come from exact integer sums of the value table, so
    they need no pass over the rows beyond the one aggregate.
    """
    group = [LOT, *K]
    by_value = in_lots(rows).groupBy(*group, "goals_against").agg(
        F.count(F.lit(1)).alias("ties"),
        F.min("goals_against_avg").alias("gaa_lo"),
        F.max("goals_against_avg").alias("gaa_hi"),
        F.min("win_rate").alias("wr_lo"),
        F.max("win_rate").alias("wr_hi"),
        F.min(F.when(F.col("position") == 1, load_key(rows, order))).alias("champ_key"),
    )
    g = Window.partitionBy(*group)
    before = g.orderBy("goals_against").rowsBetween(Window.unboundedPreceding, -1)
    ga = F.col("goals_against").cast("decimal(38,0)")
    ties = F.col("ties").cast("decimal(38,0)")
    n = F.sum("ties").over(g)
    s1 = F.sum(ties * ga).over(g)
    s2 = F.sum(ties * ga * ga).over(g)
    stats = by_value.select(
        *group,
        "goals_against",
        "ties",
        F.coalesce(F.sum("ties").over(before), F.lit(0)).alias("below"),
        n.alias("rows"),
        s1.alias("s1"),
        s2.alias("s2"),
        F.percentile(F.col("goals_against"), F.lit(0.5), F.col("ties")).over(g).alias("median"),
        F.min("gaa_lo").over(g).alias("gaa_lo"),
        F.max("gaa_hi").over(g).alias("gaa_hi"),
        F.min("wr_lo").over(g).alias("wr_lo"),
        F.max("wr_hi").over(g).alias("wr_hi"),
        F.min("champ_key").over(g).alias("champ_first"),
        F.col("champ_key"),
    )
    nn = F.col("rows").cast("decimal(38,0)")
    var = F.try_divide(
        (nn * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"),
        (F.col("rows") * (F.col("rows") - 1)).cast("double"),
    )
    # The champion's value row is the one holding the group's earliest position-1 key.
    champ_rank = F.max(
        F.when(F.col("champ_key") == F.col("champ_first"), F.col("below") + 1)
    ).over(g)
    return stats.select(
        *group,
        "goals_against",
        *[
            c.alias(PREFIX + name)
            for name, c in {
                "ties": F.col("ties"),
                "below": F.col("below"),
                "rows": F.col("rows"),
                "mean": F.col("s1").cast("double") / F.col("rows").cast("double"),
                "sd": F.when(F.col("rows") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))),
                "median": F.col("median"),
                "gaa_lo": F.col("gaa_lo"),
                "gaa_hi": F.col("gaa_hi"),
                "wr_lo": F.col("wr_lo"),
                "wr_hi": F.col("wr_hi"),
                "champion_def_rank": champ_rank.cast("bigint"),
            }.items()
        ],
    )


def attach_profile(rows: DataFrame, order: Sequence[str] = C.LOAD_ORDER, counted: Column | None = None) -> DataFrame:
    """Rows with their group's profile columns (see ``goals_against_profile``), made from the rows that are ``counted``."""
    rows = in_lots(rows)
    profile = goals_against_profile(rows if counted is None else rows.where(counted), order)
    return join_on_keys(rows, profile, [LOT, *K, "goals_against"])
