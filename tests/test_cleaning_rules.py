"""Cleaning rules on small tables built here, one case per rule and odd input."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from factory import frame, league_rows
from touchline.functions.numeric import round_half_even, whole_number
from touchline.operators import cleaning


def clean_rows(spark, rows):
    return {r["row_id"]: r for r in cleaning.clean_standings(frame(spark, rows)).collect()}


def report(spark, rows):
    return cleaning.quality_report(frame(spark, rows)).first().asDict()


def test_whole_numbers_accept_trailing_zero_and_reject_fractions(spark):
    values = ["12", " 12 ", "12.0", "1.5", "NaN", "n/a", "", None, "-1", "\t7\t", "999.0", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [12, 12, 12, None, None, None, None, None, -1, 7, 999, None]


def test_rounding_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    values = [a / b for a in range(0, 401, 7) for b in range(1, 401, 13)] + [161 / 80, 203 / 400, 1 / 80, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [float(x) for x in np.round(np.array(values), 3)]


def test_float_positions_become_integers_and_names_are_trimmed(spark):
    rows = league_rows(20)
    rows[3]["position"] = "4.0"
    rows[5]["team_name"] = "  Team 6\t"
    rows[7]["team_name"] = 'AS "Quoted" Çity'
    got = clean_rows(spark, rows)
    assert got[3]["position"] == 4
    assert got[5]["team_name"] == "Team 6"
    assert got[7]["team_name"] == 'AS "Quoted" Çity'
    assert isinstance(got[0]["goals_against_avg"], float)


def test_duplicate_keeps_first_in_load_order(spark):
    rows = league_rows(10)
    later = dict(rows[0], row_id=100, loaded_at=rows[0]["loaded_at"] + dt.timedelta(days=1), points="99")
    got = clean_rows(spark, rows + [later])
    assert len(got) == 10 and 100 not in got and got[0]["points"] == int(rows[0]["points"])
    assert report(spark, rows + [later])["duplicates"] == 1


def test_broken_first_copy_loses_both_copies(spark):
    rows = league_rows(10)
    rows[0]["position"] = None
    later = dict(rows[0], row_id=100, loaded_at=rows[0]["loaded_at"] + dt.timedelta(days=1), position="1")
    got = clean_rows(spark, rows + [later])
    assert 0 not in got and 100 not in got
    rejects = {r["row_id"]: (r["reason"], r["kept_row_id"]) for r in cleaning.clean_rejects(frame(spark, rows + [later])).collect()}
    assert rejects == {0: ("null_position", None), 100: ("duplicate", 0)}


def test_row_with_two_missing_columns_counts_once_under_the_first(spark):
    rows = league_rows(10)
    rows[2]["team_name"] = None
    rows[2]["goals_against"] = "n/a"
    rows[4]["games_played"] = ""
    rep = report(spark, rows)
    assert rep["team_name_dropped"] == 1 and rep["goals_against_dropped"] == 0
    assert rep["games_played_dropped"] == 1
    assert rep["initial_rows"] == 10 and rep["final_rows"] == 8 and rep["rows_dropped"] == 2


def test_missing_average_is_recomputed(spark):
    rows = league_rows(5)
    rows[0]["goals_against_avg"] = None
    rows[0]["goals_against"] = "30"
    got = clean_rows(spark, rows)
    assert got[0]["goals_against_avg"] == 3.75  # 30 goals in 8 games
    assert report(spark, rows)["recomputed"] == 1


def test_business_rules_are_reported_not_applied(spark):
    rows = league_rows(5)
    rows[0]["goals_against"] = "-1"
    rows[2]["games_played"] = "0"
    rows[3]["season"] = 1899
    got = clean_rows(spark, rows)
    assert len(got) == 5
    rep = report(spark, rows)
    assert (rep["negative_ga"], rep["zero_games"], rep["unexpected_season"]) == (1, 1, 1)
    rules = {(r["row_id"], r["rule"]) for r in cleaning.rule_violations(cleaning.clean_standings(frame(spark, rows))).collect()}
    assert rules == {(0, "negative_ga"), (2, "zero_games"), (3, "unexpected_season")}


def test_null_season_counts_as_unexpected_and_is_its_own_group(spark):
    rows = league_rows(4) + league_rows(3, season=None, start_id=50)
    for r in rows[4:]:
        r["team_id"] += 100
    got = clean_rows(spark, rows)
    assert len(got) == 7
    assert report(spark, rows)["unexpected_season"] == 3


def scores(rows):
    """Distance of each row's goals against from the mean, in sample standard deviations."""
    values = [int(r["goals_against"]) for r in rows]
    mean, spread = statistics.mean(values), statistics.stdev(values)
    return {r["row_id"]: (v - mean) / spread for r, v in zip(rows, values)}


def test_extreme_goals_against_is_an_outlier(spark):
    rows = league_rows(18)
    rows[0]["goals_against"] = "999"
    got = clean_rows(spark, rows)
    assert [i for i, r in got.items() if r["goals_against_is_outlier"]] == [0]
    assert {i: r["goals_against_zscore"] for i, r in got.items()} == pytest.approx(scores(rows), abs=1e-3)


def test_an_ordinary_season_has_no_outlier(spark):
    rows = league_rows(18)
    got = clean_rows(spark, rows)
    assert not any(r["goals_against_is_outlier"] for r in got.values())
    assert {i: r["goals_against_zscore"] for i, r in got.items()} == pytest.approx(scores(rows), abs=1e-3)


def test_one_row_group_has_zero_zscore(spark):
    got = clean_rows(spark, league_rows(1))
    assert got[0]["goals_against_zscore"] == 0.0


def test_completeness_score_is_a_share(spark):
    rows = league_rows(10)
    rows[1]["points"] = "NaN"
    rows[1]["goals_for"] = "junk"
    got = clean_rows(spark, rows)
    assert got[1]["completeness_score"] == pytest.approx(0.67)
    assert all(0 <= r["completeness_score"] <= 1 for r in got.values())


def test_clean_data_is_untouched(spark):
    rows = league_rows(10)
    rep = report(spark, rows)
    assert rep["rows_dropped"] == 0 and rep["duplicates"] == 0 and rep["outliers"] == 0
    assert cleaning.clean_rejects(frame(spark, rows)).count() == 0


def test_cleaning_is_idempotent_on_its_own_output(spark):
    rows = league_rows(12)
    rows[2]["team_name"] = "  padded  "
    once = cleaning.clean_standings(frame(spark, rows))
    text = once.select(*[F.col(c).cast("string") if c not in ("row_id", "season", "team_id") else F.col(c) for c in once.columns if c in frame(spark, rows).columns])
    twice = cleaning.clean_standings(
        text.withColumns({"source_file": F.lit("x"), "ingest_seq": F.lit(0), "loaded_at": F.lit(dt.datetime(2020, 1, 1))})
    )
    assert sorted(once.select("row_id", "team_name", "goals_against").collect()) == sorted(
        twice.select("row_id", "team_name", "goals_against").collect()
    )
