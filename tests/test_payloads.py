"""Payload parsing, triage and flattening on made-up API answers, and against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pytest

from conftest import assert_same_rows, data_root, rows_of_spark
from touchline.functions.keys import payload_key
from touchline.plans import jobs
from touchline.sources import payloads as P

PAYLOAD_SCHEMA = (
    "payload_id bigint, payload_key string, endpoint string, league_id bigint, season bigint, "
    "file_name string, fetched_at timestamp_ntz, body string"
)
LEAGUE_SCHEMA = (
    "league_id bigint, league_key string, league_name string, country string, tier bigint, "
    "league_order bigint, tracked boolean, teams bigint, first_season bigint"
)


def key(league, season):
    return hashlib.md5(f'standings{{"league": {league}, "season": {season}}}'.encode()).hexdigest()


def entry(rank, team, ga=20, **over):
    e = {"rank": rank, "team": {"id": team, "name": f"Team {team}"}, "points": 50 - rank, "goalsDiff": 10 - rank,
         "all": {"played": 30, "win": 15, "draw": 5, "lose": 10, "goals": {"for": 40, "against": ga}},
         "home": {"played": 15, "goals": {"against": (ga or 0) // 2}},
         "away": {"played": 15, "goals": {"against": (ga or 0) - (ga or 0) // 2}}}
    e.update(over)
    return e


def body(tables, errors=None, shape="league"):
    # A made-up standings answer of the shape the API returns.
    return json.dumps({"get": "standings", "errors": {} if errors is None else errors,
                       "response": [{shape: {"id": 1, "season": 2023, "standings": tables}}]})


@pytest.fixture(scope="module")
def landed(spark):
    t = dt.datetime(2024, 6, 1)
    e_missing = entry(3, 103)
    del e_missing["home"]
    del e_missing["all"]["goals"]
    e_missing.pop("rank")
    rows = [
        (1, key(39, 2023), "standings", 39, 2023, f"cache/{key(39, 2023)}.json", t,
         body([[entry(1, 101), entry(2, 102, ga=None), e_missing], [entry(1, 999)]])),
        (2, key(39, 2022), "standings", 39, 2022, "cache/wrong.json", t, body([[]])),
        (3, key(39, 2021), "standings", 39, 2021, f"cache/{key(39, 2021)}.json", t,
         body([], errors={"token": "made-up error for the test"})),
        (4, key(39, 2020), "standings", 39, 2020, f"cache/{key(39, 2020)}.json", t, body([[entry(1, 5)]], shape="competition")),
        (5, key(39, 2019), "standings", 39, 2019, f"cache/{key(39, 2019)}.json", t, body([[entry(1, 5)]])[:-20]),
        (6, key(39, 2023), "standings", 39, 2023, f"cache/{key(39, 2023)}.json", t - dt.timedelta(days=3),
         body([[entry(1, 7)]])),
        (7, key(140, 2023), "standings", 140, 2023, f"cache/{key(140, 2023)}.json", t, body([[entry(1, 8)]], errors=[])),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    leagues = spark.createDataFrame(
        [(39, "EPL", "Premier League", "England", 1, 1, True, 20, 1990),
         (140, "LALIGA", "La Liga", "España", 1, 2, False, 20, 1990)], LEAGUE_SCHEMA)
    return payloads, leagues


def test_payload_key_is_the_md5_of_the_request_text(spark):
    got = spark.createDataFrame([(39, 2023), (140, 2023)], "l bigint, s bigint").select(payload_key("l", "s")).collect()
    assert got[0][0] == "716ee4cb0e0052a2de891c42b0ff2beb"
    assert got[1][0] != got[0][0]


def test_triage_reasons(landed):
    payloads, _ = landed
    got = {r["payload_id"]: (r["accepted"], r["reason"], r["entries"]) for r in P.triage(payloads).collect()}
    assert got == {
        1: (True, None, 3),
        2: (True, None, 0),
        3: (False, "api_error", None),
        4: (False, "wrong_shape", None),
        5: (False, "malformed", None),
        6: (False, "superseded", 1),
        7: (True, None, 1),
    }


def test_key_audit(landed):
    payloads, _ = landed
    got = {r["payload_id"]: r for r in P.key_audit(payloads).collect()}
    assert got[1]["key_ok"] and got[1]["file_ok"] and got[1]["season_ok"]
    assert not got[2]["file_ok"] and not got[2]["season_ok"]
    assert got[5]["body_season"] is None and not got[5]["season_ok"]


def test_rebuilt_table_equals_the_ingested_one(spark):
    sf = os.path.join(data_root(), "sf0.001")
    keys = spark.read.parquet(f"{sf}/payloads.parquet").select("payload_id", "payload_key")
    ingested = jobs.ingest_standings(spark, sf).join(keys, "payload_id")
    rebuilt = jobs.rebuild_from_archive(spark, sf)
    assert_same_rows(rows_of_spark(rebuilt), rows_of_spark(ingested, rebuilt.columns))
