"""Profiling of the standings tables: summaries, coverage, previews and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import config as C
from touchline.functions.numeric import trim_space, whole_number
from touchline.operators.ordering import running_total
from touchline.session import cut_lineage


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("row_id",)) -> list[str]:
    return [c for c, t in df.dtypes if t in ("bigint", "int", "double", "float", "smallint") and c not in exclude]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column.

    The table is turned long (column name, value) inside each task and
    reduced to a count per distinct value (``placed_values``); every figure
    is then read from that table, so the input is computed once, and no
    column's values are ever gathered into one task, so a continuous column
    (one distinct value per row) costs no more than an integer one.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])
    )
    long = df.select(cells.alias("cell")).select("cell.k", "cell.v").filter(F.col("v").isNotNull())
    placed = placed_values(long, "k", "v")
    w, v = F.col("__cnt"), F.col("v")
    sums = placed.groupBy("k").agg(
        F.sum(w).alias("count"),
        (F.sum(w * v) / F.sum(w)).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    # Second pass over the value table for the variance: sums of squared
    # deviations from the mean are stable where sums of squares are not.
    spread = placed.join(sums.select("k", "mean"), "k").groupBy("k").agg(
        F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("__ss")
    )
    quartiles = quantiles_of_placed(placed, "k", "v", QUARTILES)
    # Columns with no values at all still get a row, with count 0.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "k string")
    return (
        names.join(sums, "k", "left")
        .join(spread, "k", "left")
        .join(quartiles, "k", "left")
        .select(
            F.col("k").alias("column_name"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.sqrt(F.col("__ss") / (F.col("count") - 1))).alias("std"),
            "min",
            F.col("q25"),
            F.col("q50").alias("median"),
            F.col("q75"),
            "max",
        )
    )


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def placed_values(long: DataFrame, key: str, value: str) -> DataFrame:
    """One row per (key, distinct value) with ``__cnt`` (its rows) and ``__below`` (rows of the key below it).

    Rows are reduced to a count per distinct value (combined map-side), and
    the counts below each value come from ``running_total`` (range
    partitions, stored once in the shared folder).
    """
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("__cnt"))
    return running_total(counts, [F.col(value)], "__cnt", within=[key], out="__below")


def exact_quantiles(long: DataFrame, key: str, value: str, probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``key`` (linear interpolation, as ``percentile``), one column each."""
    return quantiles_of_placed(placed_values(long, key, value), key, value, probabilities)


def quantiles_of_placed(placed: DataFrame, key: str, value: str, probabilities: dict[str, float]) -> DataFrame:
    """Quantiles from a ``placed_values`` table.

    For n values the quantile p sits at 0-based position h = p (n - 1)
    between the h-th and (h+1)-th smallest values. Only the distinct values
    covering a wanted position are kept, at most two per quantile and key,
    before the final grouped aggregate.
    """
    sizes = placed.groupBy(key).agg(F.sum("__cnt").alias("__n"))
    spans = placed.join(sizes, key)
    first, last = F.col("__below"), F.col("__below") + F.col("__cnt") - 1

    def covers(pos):
        return (first <= pos) & (pos <= last)

    picks, keep = [], F.lit(False)
    for name, p in probabilities.items():
        h = F.lit(float(p)) * (F.col("__n") - 1).cast("double")
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("__n") - 1)
        picks += [
            F.when(covers(lo), F.col(value)).alias(f"__{name}_lo"),
            F.when(covers(hi), F.col(value)).alias(f"__{name}_hi"),
            (h - lo).alias(f"__{name}_frac"),
        ]
        keep = keep | covers(lo) | covers(hi)
    chosen = spans.filter(keep).select(key, *picks)
    aggs = []
    for name in probabilities:
        aggs += [
            F.max(f"__{name}_lo").alias(f"__{name}_lo"),
            F.max(f"__{name}_hi").alias(f"__{name}_hi"),
            F.max(f"__{name}_frac").alias(f"__{name}_frac"),
        ]
    per_key = chosen.groupBy(key).agg(*aggs)
    return per_key.select(
        key,
        *[
            (
                F.col(f"__{name}_lo")
                + F.col(f"__{name}_frac") * (F.col(f"__{name}_hi") - F.col(f"__{name}_lo"))
            ).alias(name)
            for name in probabilities
        ],
    )


def season_counts(clean: DataFrame) -> DataFrame:
    """Rows per observed league and season, stored once for its several uses; rows without a season don't count."""
    seasoned = clean.filter(F.col("season").isNotNull())
    return cut_lineage(seasoned.groupBy("league_key", "season").agg(F.count(F.lit(1)).cast("bigint").alias("teams")))


def observed_grid(counts: DataFrame) -> DataFrame:
    """Every observed league paired with every observed season, from the table of league-season counts."""
    return counts.select("league_key").distinct().crossJoin(counts.select("season").distinct())


def coverage_matrix(clean: DataFrame) -> DataFrame:
    """Rows per observed league x observed season, zero-filled over every pair of the two sets."""
    counts = season_counts(clean)
    return observed_grid(counts).join(counts, ["league_key", "season"], "left").fillna(0, ["teams"])


def coverage_gaps(clean: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """League-seasons with no rows: of observed leagues x seasons, or of an ``expected`` grid."""
    counts = season_counts(clean)
    grid = expected.select("league_key", "season") if expected is not None else observed_grid(counts)
    return grid.join(counts, ["league_key", "season"], "left_anti")


def preview(df: DataFrame, order: Sequence[str] = C.LOAD_ORDER, rows: int = 5) -> DataFrame:
    """Shape, column types and the first ``rows`` rows (in ``order``) of a table.

    One output row per previewed row: its place, the table's row and column
    counts, its column types as ``name:type`` text and the row itself as JSON.
    """
    types = ", ".join(f"{c}:{t}" for c, t in df.dtypes)
    keyed = [c for c in order if c in df.columns] or df.columns
    # A top-k by the order: only `rows` rows per task reach the final merge.
    head = df.orderBy(*keyed).limit(rows)
    ordered = head.select(
        F.struct(*[F.col(c) for c in keyed]).alias("__key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
    shape = df.agg(F.count(F.lit(1)).cast("bigint").alias("table_rows"))
    listed = ordered.crossJoin(F.broadcast(shape))
    rank = F.expr("count(1) OVER (ORDER BY __key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return listed.select(
        (rank - 1).cast("bigint").alias("row_index"),
        "table_rows",
        F.lit(len(df.columns)).cast("bigint").alias("table_columns"),
        F.lit(types).alias("column_types"),
        "row_json",
    )


def approx_quartiles(features: DataFrame, value: str = "goals_against", by: str = "league_key",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group, for groups too large for exact ones.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    of the data whose rank is within n / accuracy of the exact rank.
    """
    rows = features.filter(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        by,
        F.col("n").cast("bigint").alias("n"),
        F.col("__q")[0].cast("bigint").alias("q25"),
        F.col("__q")[1].cast("bigint").alias("q50"),
        F.col("__q")[2].cast("bigint").alias("q75"),
    )


def approx_team_counts(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct team ids per league over all raw rows (HyperLogLog++ sketch)."""
    typed = raw.select(
        trim_space("league_key").alias("league_key"),
        (F.col("team_id").cast("bigint") if dict(raw.dtypes)["team_id"] in ("bigint", "int")
         else whole_number("team_id")).alias("team_id"),
    )
    return typed.groupBy("league_key").agg(
        F.approx_count_distinct("team_id", relative_error).cast("bigint").alias("teams_est")
    )
