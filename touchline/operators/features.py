"""Per-row features of clean standings.

Ranks, medians and champions are group figures of a league-season. They are
read from the group profile (see ``touchline.operators.groups``), one row per
(league-season, goals-against value), joined back to the rows once; the same
join serves the cleaning step's z-scores. No window ever spans a whole
league-season of rows; the only row window is the year-on-year lag over one
team's seasons in one league, which is small by nature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import config as C
from touchline.config import DEFAULT, Settings
from touchline.functions.numeric import round_half_even, safe_ratio
from touchline.operators.cleaning import clean_with_order
from touchline.operators.groups import PREFIX as P
from touchline.operators.groups import attach_profile

K = list(C.GROUP_KEYS)


def _min_max_score(x: str, lo: str, hi: str):
    """(x - lo) / (hi - lo); 0.5 for a zero or undefined range; NULL for NULL x."""
    rng = F.col(hi) - F.col(lo)
    return F.when(F.col(x).isNull(), F.lit(None)).when(
        rng > 0, (F.col(x) - F.col(lo)) / rng
    ).otherwise(F.lit(0.5))


def engineer_with_order(clean: DataFrame, order: tuple[str, ...] = C.LOAD_ORDER, yearly: bool = True) -> DataFrame:
    """Features over clean rows that still carry their load-order columns.

    Clean rows from ``clean_with_order`` already carry their league-season
    profile; rows from elsewhere (a stored clean table) get it joined here.
    Without ``yearly`` the change on the year before, which takes a shuffle of
    its own, is left out.
    """
    rows = clean
    if "win_rate" not in rows.columns:
        rows = rows.withColumns(
            {
                "points_per_game": round_half_even(safe_ratio("points", "games_played"), 3),
                "win_rate": round_half_even(safe_ratio("wins", "games_played"), 3),
            }
        )
    if P + "below" not in rows.columns:
        rows = attach_profile(rows, order)
    if yearly:
        # First, while the rows hold the figures of their league-season instead of the many made from them.
        rows = year_on_year(rows)
    rank = (F.col(P + "below") + 1).cast("bigint")
    avg_rank = F.col(P + "below") + (F.col(P + "ties") + 1) / 2.0
    efficiency = 0.5 * (1 - _min_max_score("goals_against_avg", P + "gaa_lo", P + "gaa_hi")) + 0.5 * (
        _min_max_score("win_rate", P + "wr_lo", P + "wr_hi")
    )
    champion_rank = F.col(P + "champion_def_rank")
    return rows.withColumns(
        {
            "defensive_rank": rank,
            "is_best_defence": F.when(rank == 1, 1).otherwise(0).cast("bigint"),
            "ga_vs_median": round_half_even(F.col("goals_against") - F.col(P + "median"), 2),
            "ga_pct_rank": round_half_even(avg_rank / F.col(P + "rows"), 3),
            "champion_def_rank": champion_rank,
            "champion_had_best_def": F.when(champion_rank == 1, 1).otherwise(0).cast("bigint"),
            "def_efficiency": round_half_even(efficiency, 3),
        }
    )


def year_on_year(rows: DataFrame) -> DataFrame:
    """``ga_change_yoy``: goals against minus the team's figure in its previous season in the league.

    The previous season is the team's previous row in that league, so a
    season spent elsewhere is skipped over. NULL for a team's first season and
    for rows without a team id (each such row forms its own partition, so
    they never pile up in one task). A row without a season follows the
    team's last season.

    The rows come out in ranges of league and team: a league's rows, which are
    much alike, travel together, and a league of any size is split by team.
    """
    rows = rows.repartitionByRange("league_key", "team_id")
    team_part = F.when(F.col("team_id").isNull(), F.col("row_id"))
    w = Window.partitionBy("league_key", "team_id", team_part).orderBy(
        F.col("season").asc_nulls_last(), F.col("row_id")
    )
    prev = F.lag("goals_against").over(w)
    return rows.withColumn(
        "ga_change_yoy",
        F.when(F.col("team_id").isNotNull(), F.col("goals_against") - prev).cast("bigint"),
    )


def engineer_features(clean: DataFrame) -> DataFrame:
    """Feature rows in the published column order (from clean rows with load order)."""
    return engineer_with_order(clean).select(*C.FEATURE_COLUMNS)


def features_from_raw(
    raw: DataFrame, settings: Settings = DEFAULT, order: tuple[str, ...] = C.LOAD_ORDER, yearly: bool = True
) -> DataFrame:
    """Raw standings to feature rows, keeping the load-order columns for later rules."""
    return engineer_with_order(clean_with_order(raw, settings, order), order, yearly)
