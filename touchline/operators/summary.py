"""League-season title summary and row selections of the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import config as C
from touchline.config import DEFAULT
from touchline.functions.labels import display_name
from touchline.functions.numeric import round_half_even, trim_space
from touchline.operators.groups import first_in_order

K = list(C.GROUP_KEYS)
SUMMARY_GROUP = ["league_key", "league_name", "season", "season_label"]
CHAMPION_FIGURES = ("team_name", "points", "goals_against", "defensive_rank", "is_best_defence")
#: The feature columns that the title summary reads.
SUMMARY_INPUTS = (*SUMMARY_GROUP, "position", *CHAMPION_FIGURES, *C.LOAD_ORDER)


def hypothesis_summary(
    features: DataFrame,
    top_n: int = DEFAULT.top_n,
    order: tuple[str, ...] = C.LOAD_ORDER,
) -> DataFrame:
    """One row per league-season that has a champion (a position-1 row).

    Champion figures are each the first non-NULL value among the group's
    position-1 rows in load order. ``top4_avg_def_rank`` is the mean
    defensive rank of the league-season's rows finishing in the top ``top_n``
    (2 dp). Rows without a season are left out.
    """
    place = F.col("position")
    # One pass over the top rows serves the champion and the top places.
    top = features.filter(F.col("season").isNotNull() & ((place == 1) | (place <= top_n))).withColumns(
        {f"__champion_{c}": F.when(place == 1, F.col(c)) for c in CHAMPION_FIGURES}
        | {"__top_rank": F.when(place <= top_n, F.col("defensive_rank"))}
    )
    found = top.groupBy(*SUMMARY_GROUP).agg(
        F.count_if(place == 1).alias("__champions"),
        *[first_in_order(f"__champion_{c}", order).alias(c) for c in CHAMPION_FIGURES],
        F.sum("__top_rank").alias("__ranks"),
        F.count("__top_rank").alias("__ranked"),
    )
    # A league-season listed under several names or labels has a row for each, but one top four.
    whole = Window.partitionBy(*K)
    mean_rank = F.try_divide(F.sum("__ranks").over(whole), F.sum("__ranked").over(whole))
    return found.withColumn("__mean_rank", mean_rank).where("__champions > 0").select(
        *SUMMARY_GROUP,
        F.col("team_name").alias("champion_name"),
        F.col("points").alias("champion_points"),
        F.col("goals_against").alias("champion_ga"),
        F.col("defensive_rank").alias("champion_def_rank"),
        F.col("is_best_defence").alias("had_best_defence"),
        round_half_even("__mean_rank", 2).alias("top4_avg_def_rank"),
    )


def top_n_rows(features: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """Feature rows finishing in the top ``n`` places; ties can give more than n per group."""
    return features.filter(F.col("position") <= n)


def champions_list(features: DataFrame) -> DataFrame:
    """Every position-1 row with its goals against and defensive rank."""
    return features.filter(F.col("position") == 1).select(
        "row_id", "league_key", "season_label", "team_name", "goals_against", "defensive_rank"
    )


def league_slice(
    features: DataFrame, league_key: str, max_position: int | None = None
) -> DataFrame:
    """Feature rows of one league (exact key after trimming), optionally down to a position."""
    cond = F.col("league_key") == F.lit(league_key.strip())
    if max_position is not None:
        cond = cond & (F.col("position") <= max_position)
    return features.filter(cond)


def attach_league(summary: DataFrame, leagues: DataFrame) -> DataFrame:
    """Summary rows with league name, country, display name and configured order.

    An inner join: rows of leagues missing from the dimension drop out. The
    dimension has one row per league (its size grows only with the number
    of leagues), and the optimiser broadcasts it when it is small.
    """
    dim = leagues.select(
        trim_space("league_key").alias("league_key"),
        F.col("league_name").alias("__dim_name"),
        F.col("country"),
        F.col("league_order").cast("bigint").alias("league_order"),
    )
    return summary.join(dim, "league_key", "inner").select(
        "league_key",
        F.col("__dim_name").alias("league_name"),
        "season",
        "season_label",
        "champion_name",
        "champion_points",
        "champion_ga",
        "champion_def_rank",
        "had_best_defence",
        "top4_avg_def_rank",
        "country",
        display_name("league_key").alias("display_name"),
        "league_order",
    )


def complete_cases(
    features: DataFrame,
    columns: Sequence[str] = C.CLASSIFIER_FEATURES + (C.CLASSIFIER_TARGET,),
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Rows non-NULL in ``columns``, with those columns cast to DOUBLE."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond).select(
        *keep, *[F.col(c).cast("double").alias(c) for c in columns]
    )

