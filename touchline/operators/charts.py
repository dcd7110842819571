"""The tables behind the analysis charts.

Each chart is drawn from a small table; these functions return those tables
so any plotting tool (or a person) can use them. ``chart_datasets`` returns
all of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.labels import short_label
from touchline.functions.numeric import trim_space
from touchline.operators import findings, statistics
from touchline.session import cut_lineage

PROFILE_METRICS = {
    "avg_ga": ("goals_against", True),
    "avg_ga_per_game": ("goals_against_avg", True),
    "avg_win_rate": ("win_rate", False),
    "avg_ppg": ("points_per_game", False),
    "avg_def_rank": ("defensive_rank", True),
}


def top4_profile(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per league, the means of the top finishers' defensive and scoring figures (not rounded)."""
    top = features.filter(F.col("position") <= settings.top_n)
    return top.groupBy("league_key").agg(
        *[F.avg(src).alias(name) for name, (src, _) in PROFILE_METRICS.items()]
    )


def normalise_profile(profile: DataFrame) -> DataFrame:
    """Each profile metric scaled to 0-1 across leagues so that higher is better on every axis.

    The bounds are one global aggregate (a single row) joined to every league.
    """
    bounds = profile.agg(
        *[F.min(m).alias(f"__lo_{m}") for m in PROFILE_METRICS],
        *[F.max(m).alias(f"__hi_{m}") for m in PROFILE_METRICS],
    )
    joined = profile.crossJoin(F.broadcast(bounds))
    cols = []
    for m, (_, lower_is_better) in PROFILE_METRICS.items():
        lo, hi = F.col(f"__lo_{m}"), F.col(f"__hi_{m}")
        scaled = F.when(F.col(m).isNull(), F.lit(None)).when(hi - lo > 0, (F.col(m) - lo) / (hi - lo)).otherwise(
            F.lit(0.5)
        )
        if lower_is_better:
            scaled = F.when(F.col(m).isNotNull() & (hi - lo > 0), 1 - scaled).otherwise(scaled)
        cols.append(scaled.alias(m))
    return joined.select("league_key", *cols)


def top4_grid(features: DataFrame, order: tuple[str, ...] = ("loaded_at", "row_id"), settings: Settings = DEFAULT) -> DataFrame:
    """Per league, every observed season label x positions 1..n, with goals against and team label.

    A slot shared by several rows takes the first in load order; an empty slot
    has 0 goals against and an empty label.
    """
    n = settings.top_n
    labels = features.select("league_key", "season_label").distinct()
    slots = labels.select(
        "league_key", "season_label", F.explode(F.sequence(F.lit(1), F.lit(n)).cast("array<bigint>")).alias("position")
    )
    filled = (
        features.filter((F.col("position") >= 1) & (F.col("position") <= n))
        .groupBy("league_key", "season_label", "position")
        .agg(
            F.min_by(
                F.struct(F.col("goals_against"), F.col("team_name")), F.struct(*[F.col(c) for c in order])
            ).alias("__first")
        )
    )
    return slots.join(filled, ["league_key", "season_label", "position"], "left").select(
        "league_key",
        "season_label",
        "position",
        F.coalesce(F.col("__first.goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        F.coalesce(short_label(F.col("__first.team_name")), F.lit("")).alias("team_label"),
    )


def eligible_groups(features: DataFrame, summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per league: rows usable for rank correlation and a line fit, titles, and whether each is enough."""
    counts = features.groupBy("league_key").agg(
        F.count_if(F.col("defensive_rank").isNotNull() & F.col("position").isNotNull()).alias("n_rank"),
        F.count_if(F.col("goals_against").isNotNull() & F.col("points").isNotNull()).alias("n_fit"),
    )
    titles = summary.groupBy("league_key").agg(F.count(F.lit(1)).alias("n_titles"))
    out = counts.join(titles, "league_key", "left").select(
        "league_key",
        F.col("n_rank").cast("bigint"),
        F.col("n_fit").cast("bigint"),
        F.coalesce(F.col("n_titles"), F.lit(0)).cast("bigint").alias("n_titles"),
    )
    return out.withColumns(
        {
            "spearman_ok": F.col("n_rank") >= settings.min_rows_spearman,
            "ols_ok": F.col("n_fit") >= settings.min_rows_ols,
            "trend_ok": F.col("n_titles") >= settings.min_titles_trend,
        }
    )


def champion_rank_pivot(summary: DataFrame) -> DataFrame:
    """League x season-label grid of the champion's defensive rank; NULL where missing.

    A cell holding two titles is an error (``assert_true`` fails the job).
    The label list is read first (it is bounded by the calendar) so the
    pivot has a fixed set of columns.
    """
    # Stored once, for the labels and for the grid.
    cells = cut_lineage(summary.groupBy("league_key", "season_label").agg(
        F.count(F.lit(1)).alias("__n"), F.max("champion_def_rank").alias("__rank")
    ))
    checked = cells.withColumn(
        "__ok", F.assert_true(F.col("__n") == 1, F.lit("a league and season label hold two titles"))
    )
    labels = sorted(r[0] for r in cells.select("season_label").distinct().collect() if r[0] is not None)
    return (
        checked.filter(F.col("__ok").isNull())
        .groupBy("league_key")
        .pivot("season_label", labels)
        .agg(F.first("__rank"))
    )


def order_by_league(table: DataFrame, leagues: DataFrame) -> DataFrame:
    """A chart table in configured league order, season labels in text order.

    Leagues missing from the dimension drop out, as the ordered charts show
    only configured leagues.
    """
    dim = leagues.select(trim_space("league_key").alias("league_key"), F.col("league_order").cast("bigint"))
    ordered = table.join(dim, "league_key", "inner")
    keys = [F.col("league_order")]
    if "season_label" in table.columns:
        keys.append(F.col("season_label"))
    return ordered.orderBy(*keys)


def chart_datasets(features: DataFrame, summary: DataFrame, leagues: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The tables behind the ten charts, by chart name."""
    profile = top4_profile(features, settings)
    return {
        "01_ga_box_stats": statistics.box_stats(features),
        "02_correlation_matrix": statistics.correlation_matrix(features, settings.correlation_metrics),
        "03_ols_by_league": statistics.ols_by_league(features, settings),
        "03_fitted_line": statistics.fitted_line(features, settings),
        "04_champion_rank_cells": summary.select("league_key", "season_label", "champion_def_rank"),
        "05_top4_grid": top4_grid(features, settings=settings),
        "06_champion_ga_trend": findings.champion_ga_trend(summary, settings),
        "07_top4_profile": profile,
        "07_normalised_profile": normalise_profile(profile),
        "08_tier_counts": findings.tier_counts(summary, settings),
        "09_spearman_by_league": statistics.spearman_by_league(features, settings=settings),
        "10_champion_rank_density": statistics.champion_rank_density(summary, settings),
        "10_ols_overall": statistics.ols_overall(features),
        "10_top3_share": findings.top3_share(summary, leagues),
        "10_avg_champion_ga": findings.avg_champion_ga(summary),
    }


def chart_datasets_long(datasets: dict[str, DataFrame]) -> DataFrame:
    """All chart tables as one long table: chart name, row number-free JSON of each row."""
    parts = [
        df.select(F.lit(name).alias("chart"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
