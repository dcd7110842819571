"""The names that teams have been listed under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.numeric import trim_space
from touchline.operators.groups import LEAST_ROW_ID, ROW_IDS


def team_name_history(merged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per team id and name: how often and when it was listed, and whether it is the team's current name.

    ``merged`` is the standings table of files and API answers (``source``,
    ``source_id``). The current name is that of the latest season; then API
    rows go before file rows, and later rows before earlier ones. Seasons
    outside the expected ones count as unknown, which is before all others.
    """
    first, last = min(settings.expected_seasons), max(settings.expected_seasons)
    named = merged.withColumns({
        "team_name": trim_space("team_name"), "season": F.when(F.col("season").between(first, last), F.col("season")),
    }).where("team_id IS NOT NULL AND team_name != ''")
    # Season, source and row packed into one number, smallest for the most recent row, so that names are found by a hash aggregate.
    age = F.expr(f"""CAST(coalesce({last} - season, {last - first + 1}) * 2 + IF(source = 'api', 0, 1) AS DECIMAL(18, 0)) * {ROW_IDS}BD
        - (coalesce(source_id, {LEAST_ROW_ID}) - {LEAST_ROW_ID}BD)""")
    names = named.groupBy("team_id", "team_name").agg(
        F.count("*").alias("listings"), F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.min(age).alias("age")
    )
    current = names.groupBy("team_id").agg(F.min(F.struct("age", "team_name"))["team_name"].alias("current_name"))
    return names.join(current, "team_id").select(
        "team_id", "team_name", "listings", "first_season", "last_season",
        (F.col("team_name") == F.col("current_name")).alias("is_current"), "current_name",
    )
