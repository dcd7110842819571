"""Payload bodies are judged by validity, then shape, then type. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from touchline.sources import payloads


def answer(standings, **entry) -> str:
    row = {"rank": 1, "team": {"id": 7, "name": "Village 7"}, "points": 12} | entry
    return json.dumps({"errors": [], "response": [{"league": {"season": 2022, "standings": standings or [[row]]}}]})


BODIES = {
    "plain": (answer(None), None, 12),
    "decimal": (answer(None, points=12.0), None, 12),
    "fraction": (answer(None, points=12.5), None, None),
    "quoted": (answer(None, points="12"), None, 12),
    "text id": (answer(None, team={"id": "seven", "name": "Village 7"}), None, 12),
    "object": (answer({"0": []}), "wrong_shape", None),
    "single quotes": ("{'errors': [], 'response': []}", "malformed", None),
    "trailing text": (answer(None) + " and more", "malformed", None),
    "second value": (answer(None) + ", {}", "malformed", None),
    "closing bracket": (answer(None) + "]", "malformed", None),
    "text after a bracket": (answer(None) + "] junk", "malformed", None),
    "second list": (answer(None) + "][1", "malformed", None),
    "closing brace": (answer(None) + "}", "malformed", None),
    "repeated key": (answer(None).replace('"errors"', '"errors": {"a": 1}, "errors"'), None, 12),
    "not a number": (answer(None, points=float("nan")), "malformed", None),
    "empty": (" ", "malformed", None),
    "number": ("12", "wrong_shape", None),
    "list": ("[1, {}]", "wrong_shape", None),
    "list and more": ("[1], 2", "malformed", None),
    "null": ("null", "wrong_shape", None),
    "large": (answer(None, form="W" * 21_000_000), None, 12),
    "truncated": (answer(None)[:-4], "malformed", None),
    "error": ('{"errors": {"token": "bad"}, "response": []}', "api_error", None),
    "missing": (None, "malformed", None),
}


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(k, name, dt.datetime(2024, 1, 1), body) for k, (name, (body, _, _)) in enumerate(BODIES.items())]
    return spark.createDataFrame(rows, "payload_id bigint, payload_key string, fetched_at timestamp_ntz, body string")


def test_reasons(landed):
    got = {r["payload_key"]: r["reason"] for r in payloads.triage(landed).collect()}
    assert got == {name: reason for name, (_, reason, _) in BODIES.items()}


def test_an_odd_figure_removes_nothing_else(landed):
    parsed = payloads.accepted_bodies(landed).select("payload_key", "__body.table.points")
    got = {r["payload_key"]: r["points"] for r in parsed.collect()}
    assert got == {name: [points] for name, (_, reason, points) in BODIES.items() if reason is None}


def test_a_body_is_parsed_once(landed):
    """Filters on the parsed body must not repeat the parser; the second one is for bodies that are no objects."""
    plan = payloads.accepted_bodies(landed).select("payload_key", "__body.table")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2
