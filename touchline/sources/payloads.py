"""Landed standings API answers: parsing, triage and flattening.

A payload is one JSON answer of the standings endpoint, stored as text with
its request (league id, season), its cache key and when it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import cache_file_name, payload_key
from touchline.functions.labels import season_label, standing_flag
from touchline.functions.numeric import round_half_even, safe_ratio, trim_space, whole_number

MALFORMED = "malformed"
API_ERROR = "api_error"
WRONG_SHAPE = "wrong_shape"
SUPERSEDED = "superseded"


#: What a standings answer holds, as far as it is read. Every leaf is text, so a figure of any JSON type is read as it stands.
ENTRY = (
    "struct<rank: string, team: struct<id: string, name: string>, points: string, goalsDiff: string, "
    "all: struct<played: string, win: string, draw: string, lose: string, goals: struct<`for`: string, against: string>>, "
    "home: struct<goals: struct<against: string>>, away: struct<goals: struct<against: string>>>"
)
ANSWER = f"errors: string, response: array<struct<league: struct<season: string, standings: array<array<{ENTRY}>>>>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _entry(e: Column) -> Column:
    """One table entry; each figure is read by the whole-number rule, so ``12``, ``12.0`` and ``"12"`` are alike."""

    def against(place: str) -> Column:
        return F.struct(F.struct(whole_number(e[place]["goals"]["against"]).alias("against")).alias("goals"))

    return F.struct(
        whole_number(e["rank"]).alias("rank"),
        F.struct(whole_number(e["team"]["id"]).alias("id"), e["team"]["name"].alias("name")).alias("team"),
        whole_number(e["points"]).alias("points"),
        whole_number(e["goalsDiff"]).alias("goalsDiff"),
        F.struct(
            *[whole_number(e["all"][name]).alias(name) for name in ("played", "win", "draw", "lose")],
            F.struct(*[whole_number(e["all"]["goals"][name]).alias(name) for name in ("for", "against")]).alias("goals"),
        ).alias("all"),
        against("home").alias("home"),
        against("away").alias("away"),
    )


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``__body``: ``valid``, ``errors`` (JSON text), ``season`` and the first standings ``table``.

    A body is read once, by a declared schema and at any size. It counts as
    valid if it is one JSON value and nothing else: it is put in a list in front
    of a mark made from its own hash, and the list must have these two
    elements. A body that closes the list itself hides the mark, and one with
    a further value shifts it. Of a repeated key the last value counts. A field
    of another type than expected is NULL; a list that holds anything but
    objects where objects are expected is NULL as a whole.
    """
    mark = F.xxhash64("body").cast("string")
    listed = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit(',{"mark":"'), mark, F.lit('"}]')), f"array<struct<{ANSWER}, mark: string>>", STRICT
    )
    # Values that are no objects don't fit the schema; only they are read again.
    texts = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    # Spark moves filters below a projection and would repeat the parser in them, but not below an explode.
    parsed = payloads.select("*", F.explode_outer(F.array(listed)).alias("__json"))
    j = F.col("__json")
    answer = F.get(j, F.lit(0))
    league = F.get(answer["response"], F.lit(0))["league"]
    alone = F.exists(F.array(texts), lambda t: (F.size(t) == 2) & (F.get(t, F.lit(1)) == mark))
    whole = F.when(j.isNotNull(), (F.size(j) == 2) & (F.get(j, F.lit(1))["mark"] == mark)).otherwise(alone)
    body = F.struct(
        F.coalesce(whole, F.lit(False)).alias("valid"),
        answer["errors"].alias("errors"),
        whole_number(league["season"]).alias("season"),
        F.transform(F.get(league["standings"], F.lit(0)), _entry).alias("table"),
    )
    return parsed.select(*payloads.columns, F.explode_outer(F.array(body)).alias("__body"))


def first_table(body: str = "__body") -> Column:
    """``response[0].league.standings[0]``, NULL when any step is missing or of another type."""
    return F.col(f"{body}.table")


def body_flags(body: str = "__body") -> dict[str, Column]:
    """Malformed, API-error and wrong-shape tests of a parsed body."""
    errors = F.regexp_replace(F.col(f"{body}.errors"), r"\s", "")
    return {
        "malformed": ~F.col(f"{body}.valid"),
        "api_error": F.coalesce(errors.rlike(r"^[{\[]") & ~errors.isin("{}", "[]"), F.lit(False)),
        "wrong_shape": first_table(body).isNull(),
    }


def current_payloads(payloads: DataFrame) -> DataFrame:
    """The current payload per key: largest ``fetched_at``, then largest ``payload_id``.

    A grouped maximum (combined on the map side, so a key landed many times
    costs one row per task) finds the winner; a semi join on the unique
    ``payload_id`` keeps its row.
    """
    latest = payloads.groupBy("payload_key").agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("__latest")
    )
    winners = latest.select(F.col("__latest.payload_id").alias("payload_id"))
    return payloads.join(winners, "payload_id", "left_semi")


def triage(payloads: DataFrame) -> DataFrame:
    """Every payload with ``reason`` (first that applies, NULL when accepted), ``accepted`` and ``entries``."""
    latest = payloads.groupBy("payload_key").agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("__latest")
    )
    parsed = parse_bodies(payloads).join(latest, "payload_key", "left")
    flags = body_flags()
    superseded = F.struct("fetched_at", "payload_id") != F.col("__latest")
    reason = (
        F.when(flags["malformed"], F.lit(MALFORMED))
        .when(flags["api_error"], F.lit(API_ERROR))
        .when(flags["wrong_shape"], F.lit(WRONG_SHAPE))
        .when(superseded, F.lit(SUPERSEDED))
    )
    return parsed.select(
        "payload_id",
        "payload_key",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(~flags["malformed"], F.size(first_table())).cast("bigint").alias("entries"),
    ).withColumn("entries", F.when(F.col("entries") >= 0, F.col("entries")))


def accepted_bodies(payloads: DataFrame) -> DataFrame:
    """Parsed payloads that are valid JSON, carry no API error and have a first standings table."""
    flags = body_flags()
    parsed = parse_bodies(payloads)
    return parsed.filter(~flags["malformed"] & ~flags["api_error"] & ~flags["wrong_shape"])


def tracked_requests(leagues: DataFrame, seasons: tuple[int, ...]) -> DataFrame:
    """Tracked leagues with the request seasons, one row per request (no join needed)."""
    return leagues.filter(F.col("tracked")).select(
        F.col("league_id").cast("bigint").alias("league_id"),
        trim_space("league_key").alias("league_key"),
        "league_name",
        "country",
        F.col("league_order").cast("bigint").alias("league_order"),
        F.explode(F.array(*[F.lit(int(s)).cast("bigint") for s in seasons])).alias("season"),
    )


def request_grid(leagues: DataFrame, seasons: tuple[int, ...]) -> DataFrame:
    """Every tracked league x configured season, with league attributes and the payload key."""
    return tracked_requests(leagues, seasons).select(
        "league_id", "league_key", "league_name", "country", "league_order", "season",
        payload_key("league_id", "season").alias("payload_key"),
    )


def flatten_entries(accepted: DataFrame, source: str = "payload_id", missing_goals: int | None = 0) -> DataFrame:
    """One raw standings row per entry of the first standings table of each accepted payload.

    League and season come from the request (joined league attributes), not
    from the body. Absent team id, name, rank and points stay NULL; absent or
    NULL counts and goals become 0. Text is kept as given. ``source`` is the
    column that tells payloads apart. Absent goals against become
    ``missing_goals``; with None they stay NULL, and so does their average.
    """
    rows = accepted.select(
        source,
        "league_key",
        "league_name",
        "country",
        F.col("season").cast("bigint").alias("season"),
        *[c for c in ("fetched_at",) if c in accepted.columns],
        F.posexplode(first_table()).alias("entry_index", "e"),
    )
    zero = F.lit(0).cast("bigint")

    def count(c: Column) -> Column:
        return F.coalesce(c, zero)

    e = F.col("e")
    gp = count(e["all"]["played"])
    ga = e["all"]["goals"]["against"]
    if missing_goals is not None:
        ga = F.coalesce(ga, F.lit(missing_goals).cast("bigint"))
    gf = count(e["all"]["goals"]["for"])
    return rows.select(
        "league_key",
        "league_name",
        "country",
        "season",
        season_label("season").alias("season_label"),
        e["team"]["id"].alias("team_id"),
        e["team"]["name"].alias("team_name"),
        e["rank"].alias("position"),
        e["points"].alias("points"),
        standing_flag(e["rank"], 1).alias("is_champion"),
        standing_flag(e["rank"], 4).alias("is_top4"),
        gp.alias("games_played"),
        count(e["all"]["win"]).alias("wins"),
        count(e["all"]["draw"]).alias("draws"),
        count(e["all"]["lose"]).alias("losses"),
        gf.alias("goals_for"),
        round_half_even(safe_ratio(gf, gp), 3).alias("goals_for_avg"),
        ga.alias("goals_against"),
        count(e["goalsDiff"]).alias("goal_diff"),
        round_half_even(safe_ratio(ga, gp), 3).alias("goals_against_avg"),
        count(e["home"]["goals"]["against"]).alias("goals_against_home"),
        count(e["away"]["goals"]["against"]).alias("goals_against_away"),
        source,
        F.col("entry_index").cast("bigint").alias("entry_index"),
        *[c for c in ("fetched_at",) if c in accepted.columns],
    )


def key_audit(payloads: DataFrame) -> DataFrame:
    """Each payload's key and file name checked against its request, and its body's season."""
    expected = payload_key("league_id", "season")
    parsed = parse_bodies(payloads)
    return parsed.select(
        "payload_id",
        expected.alias("expected_key"),
        F.coalesce(F.col("payload_key") == expected, F.lit(False)).alias("key_ok"),
        F.coalesce(F.col("file_name") == cache_file_name("payload_key"), F.lit(False)).alias("file_ok"),
        F.when(F.col("__body.valid"), F.col("__body.season")).alias("body_season"),
        F.col("season").alias("__season"),
    ).select(
        "payload_id", "expected_key", "key_ok", "file_ok", "body_season",
        F.coalesce(F.col("body_season") == F.col("__season"), F.lit(False)).alias("season_ok"),
    )
