"""What wins titles: defence or attack, more than chance would, and one team or many.

A title is a league-season with a position-1 row. Titles number one per
league-season, so the windows over a league's titles below hold as many rows
as it has seasons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import config as C
from touchline.config import DEFAULT, Settings
from touchline.operators.statistics import rank_correlations, rank_pairs
from touchline.sources.tables import stored

K = list(C.GROUP_KEYS)
#: The feature columns that ``defence_or_attack`` reads.
RANK_INPUTS = (*K, "position", "goals_for", "defensive_rank", *C.LOAD_ORDER)


def with_attack_rank(features: DataFrame) -> DataFrame:
    """Rows with a season and their ``attack_rank``: 1 + rows of the league-season with more goals scored.

    Ranks come from a table with one row per number of goals, so no task holds
    a league-season's rows. Without a figure the rank is NULL.
    """
    rows = features.where("season IS NOT NULL")
    more = Window.partitionBy(*K).orderBy(F.desc("goals_for")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        rows.where("goals_for IS NOT NULL").groupBy(*K, "goals_for").agg(F.count("*").alias("teams"))
        .select(*K, "goals_for", (F.coalesce(F.sum("teams").over(more), F.lit(0)) + 1).alias("attack_rank"))
    )
    return rows.join(ranks, [*K, "goals_for"], "left")


def champions(features: DataFrame, figures: list[str], order: tuple[str, ...] = C.LOAD_ORDER) -> DataFrame:
    """Per league-season with a position-1 row, the ``figures`` of the first such row in load order."""
    first = F.min_by(F.struct(*figures), F.struct(*order)).alias("first")
    return features.where("season IS NOT NULL AND position = 1").groupBy(*K).agg(first).select(*K, "first.*")


def defence_or_attack(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per league: titles by whether the champion had the best defence, the best attack, both or neither.

    ``unknown`` counts champions without a goals-scored figure. ``rho_defence``
    and ``rho_attack`` tell which rank follows the final position more closely,
    over the rows that have both ranks and a position; they are NULL for a
    constant column or fewer than ``min_rows_spearman`` rows.
    """
    # Stored once, by its few columns: the titles and both correlations read it.
    used = ["league_key", "season", "position", "defensive_rank", "attack_rank", *C.LOAD_ORDER]
    ranked = stored(with_attack_rank(features).select(*used), "attack_ranks")
    best_defence, best_attack = F.col("defensive_rank") == 1, F.col("attack_rank") == 1
    kinds = {
        "both_best": best_defence & best_attack,
        "defence_only": best_defence & ~best_attack,
        "attack_only": ~best_defence & best_attack,
        "neither": ~best_defence & ~best_attack,
        "unknown": F.col("attack_rank").isNull(),
    }
    found = champions(ranked, ["defensive_rank", "attack_rank"]).groupBy("league_key").agg(
        F.count("*").alias("titles"),
        *[F.count_if(is_kind).alias(name) for name, is_kind in kinds.items()],
        F.avg("defensive_rank").alias("avg_def_rank"),
        F.avg("attack_rank").alias("avg_attack_rank"),
    )
    complete = ranked.dropna(subset=["defensive_rank", "attack_rank", "position"])
    for rank, name in (("defensive_rank", "rho_defence"), ("attack_rank", "rho_attack")):
        rho = rank_correlations(rank_pairs(complete, rank, "position"), rank, "position")
        enough = F.when(F.col("n") >= settings.min_rows_spearman, F.col("__r"))
        found = found.join(rho.select("league_key", enough.alias(name)), "league_key", "left")
    return found


#: Terms of the tail sum whose size is below exp(-46), about 1e-20, add nothing to a double.
NEGLIGIBLE = 46.0
#: Smaller p-values can't be told from rounding and are given as 0.
LEAST_P = 1e-9


def _tail(titles: str, hits: str, chances: str, spread: str) -> list[tuple[str, Column]]:
    """Steps to the chance of at least ``hits`` of ``titles`` independent events, ``chances`` an array of (chance, titles).

    The sum's characteristic function is the product of those of the events.
    Inverted at titles + 1 evenly spaced angles it gives the exact
    distribution, and the tail is a geometric sum at each angle. Angles come in
    mirrored pairs, and those at which the product has vanished are left out,
    so the work grows with the square root of the number of titles.
    """
    angles = f"({titles} + 1)"
    half = f"CAST(floor({angles} / 2) AS BIGINT)"
    reach = f"CAST(ceil({angles} * acos(1 - {NEGLIGIBLE}D / {spread}) / {2 * math.pi}D) AS BIGINT)"
    last = f"CASE WHEN {spread} > {NEGLIGIBLE}D THEN least({half}, {reach}) ELSE {half} END"
    size = f"""exp(aggregate({chances}, 0D, (total, c) -> total
        + c.titles * ln(greatest(1 - 4 * c.chance * (1 - c.chance) * pow(sin(angle / 2), 2), 1e-300D)) / 2))"""
    turn = f"""aggregate({chances}, 0D, (total, c) -> total
        + c.titles * atan2(c.chance * sin(angle), 1 - c.chance + c.chance * cos(angle)))"""
    term = f"""CASE WHEN 2 * k = {angles} THEN 1 ELSE 2 END * {size} * sin(angle * {hits} / 2) / sin(angle / 2)
        * cos({turn} - angle * ({hits} - 1) / 2)"""
    return [
        ("k", F.expr(f"explode_outer(CASE WHEN {half} > 0 THEN sequence(1L, {last}) END)")),
        ("angle", F.expr(f"{2 * math.pi}D * k / {angles}")),
        ("term", F.expr(term)),
    ]


def title_chance_test(features: DataFrame, summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per league and over all (scope ``ALL``): does the best defence win more titles than chance would give it?

    A title's chance is the share of its league-season's teams that have the
    best defence. ``p_value`` is the chance of at least as many hits if every
    title went to a best defence with its own chance, independently.
    """
    best = features.where("season IS NOT NULL").groupBy(*K).agg(F.avg((F.col("defensive_rank") == 1).cast("int")).alias("chance"))
    titles = summary.select(*K, F.coalesce(F.col("champion_def_rank") == 1, F.lit(False)).alias("hit")).join(best, K)
    # One pass for leagues and the whole: titles are counted by their chance, of which there are few.
    counted = titles.groupingSets([["league_key", "chance"], ["chance"]], "league_key", "chance").agg(
        F.grouping("league_key").alias("overall"), F.count("*").alias("titles"), F.count_if("hit").alias("hits")
    )
    scope = F.when(F.col("overall") == 1, "ALL").otherwise(F.col("league_key")).alias("scope")
    open_titles = F.when(F.col("chance") < 1, F.col("titles"))
    scopes = counted.groupBy("overall", "league_key").agg(
        F.sum("titles").alias("titles"),
        F.sum("hits").alias("hits"),
        F.sum(F.col("chance") * F.col("titles")).alias("expected"),
        # Titles that only a best defence could win say nothing; they are left out of the test.
        F.coalesce(F.sum(open_titles), F.lit(0)).alias("open"),
        F.sum(F.when(F.col("chance") < 1, F.col("hits")).otherwise(0)).alias("open_hits"),
        F.sum(F.col("titles") * F.col("chance") * (1 - F.col("chance"))).alias("spread"),
        F.collect_list(F.when(F.col("chance") < 1, F.struct("chance", "titles"))).alias("chances"),
    )
    terms = scopes
    for name, step in _tail("open", "open_hits", "chances", "spread"):
        terms = terms.select("*", step.alias(name))
    found = terms.groupBy("overall", "league_key", "titles", "hits", "expected", "open", "open_hits").agg(F.sum("term").alias("terms"))
    tail = (F.col("open") + 1 - F.col("open_hits") - F.coalesce("terms", F.lit(0.0))) / (F.col("open") + 1)
    p = F.when(F.col("open_hits") == 0, 1.0).when(tail < LEAST_P, 0.0).otherwise(F.least(tail, F.lit(1.0)))
    return found.select(scope, "titles", "hits", "expected", p.alias("p_value")).withColumn("significant", F.col("p_value") < settings.alpha)


def title_dominance(features: DataFrame, order: tuple[str, ...] = C.LOAD_ORDER) -> DataFrame:
    """Per league: how far one team dominates the titles, and the best defence's share of them with and without it.

    Teams are told apart by id; titles whose champion has none are left out. A
    run of titles is not ended by seasons without a title.
    """
    titles = champions(features, ["team_id", "defensive_rank"], order).where("team_id IS NOT NULL")
    in_league, of_team = (Window.partitionBy(*keys).orderBy("season") for keys in (["league_key"], ["league_key", "team_id"]))
    # Within a run both numbers grow by one a title, so their difference stays.
    runs = titles.withColumn("run", F.row_number().over(in_league) - F.row_number().over(of_team)).groupBy(
        "league_key", "team_id", "run"
    ).agg(F.count("*").alias("titles"), F.count_if(F.col("defensive_rank") == 1).alias("hits"))
    teams = runs.groupBy("league_key", "team_id").agg(
        F.sum("titles").alias("titles"), F.sum("hits").alias("hits"), F.max("titles").alias("longest_run")
    )
    leagues = teams.groupBy("league_key").agg(
        F.sum("titles").alias("titles"),
        F.count("*").alias("champions"),
        F.max_by(F.struct("team_id", "titles", "hits"), F.struct("titles", -F.col("team_id"))).alias("top"),
        F.max("longest_run").alias("longest_run"),
        F.sum("hits").alias("hits"),
    )
    others = F.col("titles") - F.col("top.titles")
    return leagues.select(
        "league_key", "titles", "champions", F.col("top.team_id").alias("top_team_id"), F.col("top.titles").alias("top_team_titles"),
        "longest_run", (100.0 * F.col("hits") / F.col("titles")).alias("pct_rank1"),
        F.try_divide(100.0 * (F.col("hits") - F.col("top.hits")), others).alias("pct_rank1_others"),
    )
