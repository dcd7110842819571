"""Stored cleaning, later copies of a row, and the plan that finds the first copy."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from factory import frame, league_rows
from touchline.operators import cleaning


def test_later_copies_are_compared_with_the_first(spark):
    rows = league_rows(4)
    first = rows[1]
    # Loaded later, though with a smaller id; forms of one number are no difference.
    later = first | {"row_id": -5, "loaded_at": dt.datetime(2016, 1, 1), "points": "99.0", "wins": f" {first['wins']}.0 ", "losses": "n/a"}
    third = first | {"row_id": 80, "loaded_at": dt.datetime(2017, 1, 1), "points": "98"}
    no_team = [rows[2] | {"row_id": 90 + k, "team_id": None, "points": str(k)} for k in range(2)]
    got = {tuple(r) for r in cleaning.reload_corrections(frame(spark, [*rows, later, third, *no_team])).collect()}
    kept, points = first["row_id"], int(first["points"])
    assert got == {(-5, kept, "points", points, 99), (-5, kept, "losses", int(first["losses"]), None), (80, kept, "points", points, 98)}


def test_load_order_counts_microseconds_then_ids(spark):
    time = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    times = [None, dt.datetime(1900, 1, 1), time, time, time + dt.timedelta(microseconds=1), dt.datetime(2024, 3, 31, 2, 30)]
    copies = [league_rows(2)[0] | {"row_id": i, "loaded_at": t} for i, t in zip((7, 2**62, -(2**62), 3, -9, 1), times)]
    for k in range(len(copies)):
        rejects = cleaning.clean_rejects(frame(spark, copies[k:][::-1])).collect()
        assert {r["kept_row_id"] for r in rejects} <= {copies[k]["row_id"]} and len(rejects) == len(copies) - k - 1


def test_first_rows_are_found_without_sorting(spark):
    typed = cleaning.type_standings(frame(spark, league_rows(4)))
    plan = cleaning.triage_rows(typed)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("rows", [[], None])
def test_empty_and_single_tables(spark, rows):
    raw = frame(spark, league_rows(2)[:1] if rows is None else rows)
    assert cleaning.reload_corrections(raw).count() == 0
