"""Titles, forecasts, team names and payload fields against hand-worked or plain figures."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators import model, names, titles
from touchline.sources import payload_fields

FEATURES = "league_key string, season bigint, team_id bigint, position bigint, defensive_rank bigint, goals_for bigint, loaded_at bigint, row_id bigint"


def _features(spark, rows):
    return spark.createDataFrame([(*row, 0, k) for k, row in enumerate(rows)], FEATURES)


def test_titles_by_best_defence_and_attack(spark):
    rows = [
        ("A", 2001, 1, 1, 1, 50), ("A", 2001, 2, 1, 2, 60), ("A", 2001, 3, 3, 3, 50),  # level champions: the first one counts
        ("A", 2002, 1, 1, 2, 70), ("A", 2002, 2, 2, 1, 60), ("A", 2003, 1, 1, 1, None), ("A", None, 1, 1, 1, 9), ("B", 2001, 9, 2, 1, 9),
    ]
    got = [r.asDict() for r in titles.defence_or_attack(_features(spark, rows)).collect()]
    assert got == [{
        "league_key": "A", "titles": 3, "both_best": 0, "defence_only": 1, "attack_only": 1, "neither": 0, "unknown": 1,
        "avg_def_rank": pytest.approx(4 / 3), "avg_attack_rank": 1.5, "rho_defence": None, "rho_attack": None,
    }]


def _chance_of_at_least(hits: int, chances: list[float]) -> float:
    spread = np.array([1.0])
    for c in chances:
        spread = np.append(spread, 0) * (1 - c) + np.append(0, spread) * c
    return spread[hits:].sum()


def test_best_defences_against_chance(spark):
    """Leagues of any size, with shared best defences, seasons that only a best defence could win, and no hits at all."""
    rng = np.random.default_rng(3)
    rows, won, chances, hits = [], [], {"ALL": []}, {"ALL": 0}
    for league, seasons, luck in (("A", 400, 0.2), ("B", 9, 0.7), ("C", 3, 0.0), ("D", 2, 1.0), ("E", 60, 1.0)):
        chances[league], hits[league] = [], 0
        for season in range(seasons):
            teams = 1 if league == "D" or season % 7 == 5 and luck else int(rng.integers(2, 9))
            shared = int(rng.integers(1, 3)) if teams > 2 else 1
            hit = teams == 1 or rng.random() < luck
            rows += [(league, season, k, k + 1, 1 if k < shared else k + 1, 1) for k in range(teams)]
            won.append((league, season, 1 if hit else 2))
            for scope in (league, "ALL"):
                chances[scope].append(shared / teams)
                hits[scope] += hit
    summary = spark.createDataFrame(won, "league_key string, season bigint, champion_def_rank bigint")
    got = {r["scope"]: r for r in titles.title_chance_test(_features(spark, rows), summary).collect()}
    assert set(got) == set(chances)
    for scope, each in chances.items():
        p = _chance_of_at_least(hits[scope], each)
        assert (got[scope]["titles"], got[scope]["hits"]) == (len(each), hits[scope])
        assert got[scope]["expected"] == pytest.approx(sum(each))
        assert got[scope]["p_value"] == pytest.approx(p if p >= 1e-9 else 0, rel=1e-5)
        assert got[scope]["significant"] == (p < 0.05)


def test_one_team_dominates(spark):
    won = [(2001, 5, 1), (2002, 5, 1), (2004, 5, 2), (2005, 3, 2), (2006, 5, 1), (2007, None, 1), (2008, 4, 1)]
    rows = [("A", season, team, 1, rank, 1) for season, team, rank in won] + [("B", 2001, 8, 1, 3, 1), ("B", 2002, 7, 1, 1, 1), ("C", 2001, 8, 1, 1, 1)]
    got = {tuple(r) for r in titles.title_dominance(_features(spark, rows)).collect()}
    assert got == {("A", 6, 3, 5, 4, 3, 400 / 6, 50.0), ("B", 2, 2, 7, 1, 1, 50.0, 0.0), ("C", 1, 1, 8, 1, 1, 100.0, None)}


def test_names_and_the_current_one(spark):
    rows = [
        (1, " Reds ", 2001, "file", 1), (1, "Reds", 2001, "file", 2), (1, "reds", 2003, "file", 9), (1, "REDS", 2003, "api", 1),
        (1, "Future", 2099, "api", 7), (1, "  ", 2004, "file", 3), (None, "Nobody", 2001, "file", 4),
        (2, "B", None, "api", 5), (2, "A", None, "api", 5), (2, "C", None, "file", 50),
    ]
    merged = spark.createDataFrame(rows, "team_id bigint, team_name string, season bigint, source string, source_id bigint")
    assert {tuple(r) for r in names.team_name_history(merged).collect()} == {
        (1, "Reds", 2, 2001, 2001, False, "REDS"), (1, "reds", 1, 2003, 2003, False, "REDS"), (1, "REDS", 1, 2003, 2003, True, "REDS"),
        (1, "Future", 1, None, None, False, "REDS"), (2, "A", 1, None, None, True, "A"), (2, "B", 1, None, None, False, "A"),
        (2, "C", 1, None, None, False, "A"),
    }


def test_fields_of_answers(spark):
    """Made-up bodies: nested lists, repeated and unexpected keys, other JSON types, and text that is no JSON."""
    bodies = [
        '{"a": [{"b": 1}, {"b": null, "c": "x"}, {}], "n": 1, "n": {"d": true}}', '{"a": [[1.5e400, ' + "9" * 5000 + ']], "\\ud83d": ""}',
        "[7]", "null", "{'a': 1}", '{"a": NaN}', '{"a": 1} 2', "", None,
    ]
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["path"]: tuple(r)[1:] for r in payload_fields.field_inventory(table).collect()}
    assert got == {
        "a": (2, 0, 2, 0, 0, 0, 0, 0), "a[]": (2, 3, 1, 0, 0, 0, 0, 0), "a[][]": (1, 0, 0, 0, 2, 0, 0, 0),
        "a[].b": (1, 0, 0, 0, 1, 0, 1, 1), "a[].c": (1, 0, 0, 1, 0, 0, 0, 2), "n": (1, 1, 0, 0, 0, 0, 0, 1),
        "n.d": (1, 0, 0, 0, 0, 1, 0, 0), "?": (1, 0, 0, 1, 0, 0, 0, 1), "[]": (1, 0, 0, 0, 1, 0, 0, 0),
    }


def test_forecast_learns_from_the_season_before(spark):
    """The forecast equals the classifier fitted on pairs of seasons that are put together here by hand."""
    rng = np.random.default_rng(5)
    table = {(team, season): (*rng.normal(size=4).tolist(), int(rng.random() < 0.4)) for team in range(20) for season in (2001, 2002, 2004, 2005)}
    names_ = ["goals_against", "goals_against_avg", "defensive_rank", "ga_vs_median"]
    figures = ", ".join(f"{c} double" for c in names_) + ", is_top4 bigint"
    rows = [("A", team, season, "T", k, *row) for k, ((team, season), row) in enumerate(table.items())]
    odd = [("A", None, 2005, "T", 900, *rows[0][5:]), ("A", 1, 2099, "T", 901, *rows[0][5:]), ("B", 1, 2003, "T", 902, *rows[0][5:])]
    feats = spark.createDataFrame(rows + odd, f"league_key string, team_id bigint, season bigint, team_name string, row_id bigint, {figures}")
    pairs = [(*row[:4], table[team, season + 1][4]) for (team, season), row in table.items() if (team, season + 1) in table]
    fitted = model.fit_top4(spark.createDataFrame(pairs, figures))
    expected = model.predict_top4(feats.where("row_id = 902 OR season = 2005 AND team_id IS NOT NULL"), fitted)
    got = model.forecast_top4(feats).collect()
    assert {r["row_id"]: r["probability"] for r in got} == pytest.approx({r["row_id"]: r["probability"] for r in expected.collect()})
    assert len(got) == 21 and all(r["forecast_season"] == r["season"] + 1 for r in got)
