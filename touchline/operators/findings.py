"""Headline findings over the league-season title summary.

The summary has one row per league-season, so these are small grouped
aggregates; each is one pass with conditional counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.labels import defence_tier, last_word
from touchline.functions.numeric import round_half_even, trim_space
from touchline.operators.features import features_from_raw
from touchline.operators.ordering import global_position
from touchline.operators.summary import hypothesis_summary

SUMMARY_KEY = ["league_key", "league_name", "season", "season_label"]


def _share(cond) -> F.Column:
    """100 * share of rows meeting ``cond``; a NULL condition counts as not met."""
    return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))) * 100.0, F.count(F.lit(1)))


def title_hit_rates(summary: DataFrame) -> DataFrame:
    """Share of titles won by the best defence and by a top-three defence (one row)."""
    rank = F.col("champion_def_rank")
    return summary.agg(
        F.count(F.lit(1)).cast("bigint").alias("seasons"),
        _share(rank == 1).alias("pct_rank1"),
        _share(rank <= 3).alias("pct_top3"),
    )


def league_breakdown(summary: DataFrame) -> DataFrame:
    """Per league: % of titles with the best defence, mean champion rank and goals against (2 dp)."""
    return summary.groupBy("league_key").agg(
        round_half_even(_share(F.col("champion_def_rank") == 1), 2).alias("rank1_pct"),
        round_half_even(F.avg("champion_def_rank"), 2).alias("avg_def_rank"),
        round_half_even(F.avg("champion_ga"), 2).alias("avg_ga"),
    )


def top3_share(summary: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per configured league, % of its titles won with a top-three defence, with display order."""
    dim = leagues.select(trim_space("league_key").alias("league_key"), F.col("league_order").cast("bigint"))
    per_league = summary.groupBy("league_key").agg(
        _share(F.col("champion_def_rank") <= 3).alias("pct_top3_def")
    )
    return per_league.join(dim, "league_key", "inner").select("league_key", "pct_top3_def", "league_order")


def avg_champion_ga(summary: DataFrame) -> DataFrame:
    """Mean champion goals against per league, ranked from fewest (ties by league key)."""
    per_league = summary.groupBy("league_key").agg(F.avg("champion_ga").alias("avg_champion_ga"))
    # League count grows with the data: rank in a distributed sort, never a one-task window.
    ranked = global_position(
        per_league, [F.col("avg_champion_ga").asc_nulls_last(), F.col("league_key")], out="__pos"
    )
    return ranked.select("league_key", "avg_champion_ga", (F.col("__pos") + 1).alias("sort_rank"))


def defence_tiers(summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each title labelled by the champion's defensive tier (NULL outside every bin)."""
    return summary.select(
        *SUMMARY_KEY,
        "champion_def_rank",
        defence_tier("champion_def_rank", settings.tier_edges, settings.tier_labels).alias("defence_tier"),
    )


def tier_counts(summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Titles per league in each defensive tier, zero-filled, with a total; untiered titles are not counted."""
    tier = defence_tier("champion_def_rank", settings.tier_edges, settings.tier_labels)
    names = ["rank_1_best", "rank_2_3", "rank_4_plus"]
    if len(settings.tier_labels) != 3:
        names = [f"tier_{i + 1}" for i in range(len(settings.tier_labels))]
    counted = summary.withColumn("__tier", tier).filter(F.col("__tier").isNotNull())
    out = counted.groupBy("league_key").agg(
        *[F.count_if(F.col("__tier") == lab).cast("bigint").alias(n) for lab, n in zip(settings.tier_labels, names)]
    )
    total = sum((F.col(n) for n in names), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def champion_ga_trend(summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Champion goals against by season for leagues with enough titles, with a short team label."""
    enough = (
        summary.groupBy("league_key")
        .agg(F.count(F.lit(1)).alias("__titles"))
        .filter(F.col("__titles") >= settings.min_titles_trend)
        .select("league_key")
    )
    return summary.join(enough, "league_key", "left_semi").select(
        "league_key", "season", "season_label", "champion_ga", last_word("champion_name").alias("short_name")
    )


def figure_lines(table: DataFrame, section: str, item: str | None, formats: dict[str, str]) -> DataFrame:
    """``(section, item, line)``: each row's figures as ``name=value``, in the given number formats.

    ``item`` is a column padded to 12 characters at the line's start; without
    one, every figure is a line of its own under its name.
    """
    shown = {name: F.format_string(f"{name}={form}", F.col(name)) for name, form in formats.items()}
    if item is None:
        each = F.array(*[F.struct(F.lit(name).alias("item"), line.alias("line")) for name, line in shown.items()])
        return table.select(F.lit(section).alias("section"), F.inline(each))
    key = F.rpad(F.col(item), F.greatest(F.lit(12), F.length(item)), " ")
    line = F.concat_ws("  ", key, *shown.values())
    return table.select(F.lit(section).alias("section"), F.col(item).alias("item"), line.alias("line"))


def format_findings(
    summary: DataFrame, spearman: DataFrame, pearson: DataFrame, quality: DataFrame
) -> DataFrame:
    """The findings and cleaning counts as text lines: (section, item, line).

    Fixed-point percentages and means, league keys padded to 12 characters,
    p-values to 4 places or in scientific notation. Of the counts of problems
    only those above zero are listed.
    """
    problems = ("duplicates", "bad_position", "negative_ga", "zero_games", "unexpected_season")
    found = quality.select("final_rows", "rows_dropped", *[F.nullif(F.col(c), F.lit(0)).alias(c) for c in problems])
    parts = (
        figure_lines(title_hit_rates(summary), "titles", None, {"pct_rank1": "%.1f%%", "pct_top3": "%.1f%%"}),
        figure_lines(
            league_breakdown(summary), "leagues", "league_key",
            {"rank1_pct": "%.2f%%", "avg_def_rank": "%.2f", "avg_ga": "%.2f"},
        ),
        figure_lines(spearman, "rank correlation", "league_key", {"spearman_rho": "%.3f", "p_value": "%.4f", "significant": "%s"}),
        figure_lines(pearson, "overall correlation", None, {"r": "%.3f", "p": "%.4e"}),
    )
    out = figure_lines(found, "cleaning", None, dict.fromkeys(found.columns, "%d")).filter("line not like '%=null'")
    for part in parts:
        out = out.unionByName(part)
    return out


def finish_by_defensive_rank(features: DataFrame) -> DataFrame:
    """For each defensive rank: its teams, their titles and top-four finishes, and their mean position.

    Rows without a season are left out. Teams that share a rank or a position
    all count. Percentages and means are not rounded.
    """
    ranked = features.where("season IS NOT NULL AND defensive_rank IS NOT NULL").groupBy("defensive_rank").agg(
        F.count("*").alias("teams"),
        F.count_if(F.col("position") == 1).alias("titles"),
        F.count_if(F.col("position") <= 4).alias("top4"),
        F.avg("position").alias("avg_position"),
    )
    share = {f"{c}_pct": 100.0 * F.col(of) / F.col("teams") for c, of in (("title", "titles"), ("top4", "top4"))}
    return ranked.withColumns(share).select("defensive_rank", "teams", "titles", "top4", "title_pct", "top4_pct", "avg_position")


#: Two ways to read an answer that lacks a team's goals against: as none, or as unknown.
READINGS = ("zero", "null")


def missing_goals_impact(ingested: DataFrame) -> DataFrame:
    """Which title findings change if teams without a goals figure are left out instead of counted as conceding none.

    ``ingested`` has absent goals against as NULL. Only league-seasons with
    such entries are looked at. Each of their rows is read both ways, and the
    reading becomes part of the league's key, so both go through cleaning,
    features and summary side by side, as if they were two leagues.
    """
    league = ["league_key", "league_name", "season"]
    lacking = ingested.where("goals_against IS NULL").groupBy(*league).agg(F.count("*").alias("missing_teams"))
    rows = ingested.join(lacking, league, "left_semi").withColumn("reading", F.explode(F.array(*map(F.lit, READINGS))))
    as_zero = (F.col("reading") == "zero") & F.col("goals_against").isNull()
    read = rows.withColumns({
        "goals_against": F.when(as_zero, 0).otherwise(F.col("goals_against")),
        "goals_against_avg": F.when(as_zero & (F.col("games_played") > 0), 0.0).otherwise(F.col("goals_against_avg")),
        "league_key": F.concat("league_key", F.lit("|"), "reading"),
        "row_id": F.xxhash64("payload_id", "entry_index"),
    })
    order = ("payload_id", "entry_index")
    found = hypothesis_summary(features_from_raw(read, order=order), order=order).withColumns({
        "reading": F.substring_index("league_key", "|", -1), "league_key": F.regexp_replace("league_key", r"\|[^|]*$", ""),
    })
    figures = {"champion": "champion_name", "rank": "champion_def_rank", "top4": "top4_avg_def_rank"}
    sides = found.groupBy("league_key", "season").agg(
        *[F.max(F.when(F.col("reading") == way, F.col(c))).alias(f"{name}_{way}") for name, c in figures.items() for way in READINGS]
    )
    same = reduce(Column.__and__, [F.col(f"{name}_zero").eqNullSafe(F.col(f"{name}_null")) for name in figures])
    columns = [f"{name}_{way}" for name in figures for way in READINGS]
    return lacking.join(sides, ["league_key", "season"], "left").select(*league, "missing_teams", *columns, (~same).alias("changed"))
