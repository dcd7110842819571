"""Analysis settings shared by every job.

All keys, thresholds and lists that the jobs use live in one frozen object, so a
team can run the same code for another competition or cut-off by passing a
different ``Settings`` instead of editing operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Group of a table (one league in one season) and the entity ranked inside it.
GROUP_KEYS = ("league_key", "season")
NATURAL_KEY = ("league_key", "season", "team_id")
# Load order of standings rows: earlier loaded_at first, then lower row_id.
LOAD_ORDER = ("loaded_at", "row_id")

# Whole-number figures of a standings row, stored as text in the landed files.
INTEGER_FIGURES = (
    "position",
    "points",
    "is_champion",
    "is_top4",
    "games_played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_diff",
    "goals_against_home",
    "goals_against_away",
)
# Per-game averages, stored as decimal text.
RATE_FIGURES = ("goals_for_avg", "goals_against_avg")
# Text columns whose surrounding white space is removed on typing.
TEXT_COLUMNS = ("league_key", "league_name", "country", "season_label", "team_name")

# Columns that must be present for a row to survive cleaning, checked in this order.
CRITICAL_COLUMNS = ("team_name", "position", "goals_against", "games_played")
# Columns whose non-null share is the completeness score.
COMPLETENESS_COLUMNS = (
    "position",
    "points",
    "games_played",
    "goals_for",
    "goals_against",
    "goals_against_avg",
)

# Raw standings columns in file order (the flat table of one row per team entry).
RAW_COLUMNS = (
    "league_key",
    "league_name",
    "country",
    "season",
    "season_label",
    "team_id",
    "team_name",
    "position",
    "points",
    "is_champion",
    "is_top4",
    "games_played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_for_avg",
    "goals_against",
    "goal_diff",
    "goals_against_avg",
    "goals_against_home",
    "goals_against_away",
)
CLEAN_EXTRA = ("goals_against_zscore", "goals_against_is_outlier", "completeness_score")
CLEAN_COLUMNS = ("row_id",) + RAW_COLUMNS + CLEAN_EXTRA
FEATURE_EXTRA = (
    "defensive_rank",
    "is_best_defence",
    "ga_vs_median",
    "ga_pct_rank",
    "champion_def_rank",
    "champion_had_best_def",
    "points_per_game",
    "win_rate",
    "def_efficiency",
    "ga_change_yoy",
)
FEATURE_COLUMNS = CLEAN_COLUMNS + FEATURE_EXTRA
# The features that are whole numbers; the others are rates and differences.
FEATURE_WHOLE = ("defensive_rank", "is_best_defence", "champion_def_rank", "champion_had_best_def", "ga_change_yoy")
SUMMARY_COLUMNS = (
    "league_key",
    "league_name",
    "season",
    "season_label",
    "champion_name",
    "champion_points",
    "champion_ga",
    "champion_def_rank",
    "had_best_defence",
    "top4_avg_def_rank",
)

# Metrics of the correlation matrix, in display order.
CORRELATION_METRICS = (
    "position",
    "points",
    "goals_against",
    "goals_for",
    "goals_against_avg",
    "goal_diff",
    "wins",
    "defensive_rank",
    "ga_vs_median",
    "win_rate",
)
# How the metrics are named in tables and charts.
METRIC_NAMES = {
    "position": "Final Position",
    "points": "Points",
    "goals_against": "Goals Conceded",
    "goals_for": "Goals Scored",
    "goals_against_avg": "GA per Game",
    "goal_diff": "Goal Difference",
    "wins": "Wins",
    "defensive_rank": "Defensive Rank",
    "ga_vs_median": "GA vs Median",
    "win_rate": "Win Rate",
}
# Inputs and target of the top-four classifier.
CLASSIFIER_FEATURES = ("goals_against", "goals_against_avg", "defensive_rank", "ga_vs_median")
CLASSIFIER_TARGET = "is_top4"

# Defence tiers: right-closed bins on the champion's defensive rank, with labels.
TIER_EDGES = (0, 1, 3, 100)
TIER_LABELS = ("Rank 1 (Best)", "Rank 2-3", "Rank 4+")


@dataclass(frozen=True)
class Settings:
    """Parameters of the standings jobs; defaults are the analysis' own values."""

    # Seasons a landed file may legitimately carry (business rule).
    expected_seasons: tuple[int, ...] = tuple(range(1990, 2026))
    # Seasons requested from the standings API.
    request_seasons: tuple[int, ...] = tuple(range(2019, 2026))
    # Largest plausible finishing position (business rule).
    max_position: int = 30
    # |z| above this flags a goals-against outlier.
    outlier_threshold: float = 3.0
    # Finishing positions counted as "top" places.
    top_n: int = 4
    # Minimum rows per league for rank correlation, a line fit and a trend.
    min_rows_spearman: int = 10
    min_rows_ols: int = 5
    min_titles_trend: int = 2
    # Significance level of the correlation tests.
    alpha: float = 0.05
    # Requests allowed per day by the API plan.
    request_budget: int = 100
    # Cross-validation folds and the classifier's inverse penalty.
    folds: int = 5
    inverse_penalty: float = 1.0
    tier_edges: tuple[float, ...] = TIER_EDGES
    tier_labels: tuple[str, ...] = TIER_LABELS
    correlation_metrics: tuple[str, ...] = CORRELATION_METRICS
    classifier_features: tuple[str, ...] = CLASSIFIER_FEATURES
    classifier_target: str = CLASSIFIER_TARGET
    # Points of the fitted lines and density curves.
    curve_points: int = 100
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT = Settings()
