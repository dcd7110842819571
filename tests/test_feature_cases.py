"""Features, summary and statistics on one league-season with a tie, worked out by hand."""

from __future__ import annotations

import pytest

from factory import frame, league_rows
from touchline.operators import features, summary

# team_id, position, points, wins, goals against; 10 games each.
CASE = [(1, 1, 24, 8, 20), (2, 2, 18, 6, 10), (3, 3, 12, 4, 10), (4, 4, 0, 0, 30)]


def case_frame(spark):
    rows = league_rows(4)
    for r, (team, pos, pts, wins, ga) in zip(rows, CASE):
        r.update(team_id=team, position=str(pos), points=str(pts), wins=str(wins), goals_against=str(ga), games_played="10",
                 goals_against_avg=f"{ga / 10:.3f}")
    return frame(spark, rows)


@pytest.fixture(scope="module")
def feats(spark):
    return features.features_from_raw(case_frame(spark)).cache()


def test_ranks_median_percentile_and_efficiency(feats):
    got = {r["team_id"]: r for r in feats.collect()}
    assert [got[t]["defensive_rank"] for t in (1, 2, 3, 4)] == [3, 1, 1, 4]
    assert [got[t]["is_best_defence"] for t in (1, 2, 3, 4)] == [0, 1, 1, 0]
    assert [got[t]["ga_pct_rank"] for t in (1, 2, 3, 4)] == [0.75, 0.375, 0.375, 1.0]
    assert [got[t]["ga_vs_median"] for t in (1, 2, 3, 4)] == [5.0, -5.0, -5.0, 15.0]
    assert [got[t]["def_efficiency"] for t in (1, 2, 3, 4)] == [0.75, 0.875, 0.75, 0.0]
    assert got[1]["goals_against_zscore"] == pytest.approx(0.261116, abs=1e-6)
    assert all(r["champion_def_rank"] == 3 and r["champion_had_best_def"] == 0 for r in got.values())


def test_summary_of_the_case(feats):
    row = summary.hypothesis_summary(feats).first()
    assert (row["champion_def_rank"], row["had_best_defence"], row["top4_avg_def_rank"]) == (3, 0, 2.25)


def test_year_on_year_spans_gaps_and_skips_teams_without_id(spark):
    a = league_rows(3, season=2019, start_id=0)
    b = league_rows(3, season=2021, start_id=10)
    b[0]["goals_against"] = "35"
    b[2]["team_id"] = None
    got = {(r["season"], r["team_id"]): r["ga_change_yoy"] for r in features.features_from_raw(frame(spark, a + b)).collect()}
    team = a[0]["team_id"]
    assert got[(2019, team)] is None
    assert got[(2021, team)] == 35 - int(a[0]["goals_against"])
    assert got[(2021, None)] is None


def test_a_points_deduction_moves_the_title_but_not_the_defence(spark):
    plain, deducted = (features.features_from_raw(frame(spark, rows)) for rows in (
        league_rows(6), league_rows(6, deducted={league_rows(6)[0]["team_id"]: 50})
    ))
    ranks = [{r["team_id"]: r["defensive_rank"] for r in f.collect()} for f in (plain, deducted)]
    champions = [{r["team_id"] for r in f.where("is_champion = 1").collect()} for f in (plain, deducted)]
    assert ranks[0] == ranks[1] and not champions[0] & champions[1]
