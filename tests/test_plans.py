"""Plans stay on the JVM and shuffle a bounded number of times."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from touchline.plans import jobs

ROW_JOBS = ["clean_rows", "feature_rows", "summary_rows", "spearman_by_league", "box_stats",
            "payload_triage", "ingested_rows", "describe_numeric"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_features_shuffle_rows_a_bounded_number_of_times(spark):
    plan = plan_text(jobs.feature_rows(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange") <= 12


def _depth(line: str) -> int:
    stripped = line.lstrip(" :|")
    return len(line) - len(stripped)


def test_no_window_over_whole_league_seasons_of_rows(spark):
    """Every window over a league-season reads an aggregate (a small value table), never raw rows."""
    df = jobs.feature_rows(spark, os.path.join(data_root(), "sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    checked = 0
    for i, line in enumerate(lines):
        if "Window [" not in line or "lag(" in line:
            continue
        depth = _depth(line)
        first = None
        for below in lines[i + 1:]:
            if _depth(below) <= depth:
                break
            for kind in ("Aggregate [", "Join ", "Relation "):
                if kind in below:
                    first = kind
                    break
            if first:
                break
        assert first == "Aggregate [", line
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("name", ["clean_rows", "feature_rows"])
def test_rows_are_dealt_out_by_league_season(spark, name):
    """Scattered by team, the rows of a league-season would each carry their own copy of what they share."""
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    dealt = [line.split("Exchange hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and all(keys.startswith("__lot#") and keys.count("#") == 1 for keys in dealt)
