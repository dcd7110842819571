"""Rank tables, correlations, resampled intervals, missing goals and forecasts against hand-worked or NumPy figures."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.config import Settings
from touchline.operators import findings, model


def test_finishes_by_defensive_rank(spark):
    rows = [(2001, 1, 1), (2001, 1, 1), (2001, 1, 5), (2001, 2, 4), (None, 1, 1), (2002, 2, 9)]
    got = findings.finish_by_defensive_rank(spark.createDataFrame(rows, "season bigint, defensive_rank bigint, position bigint"))
    assert {tuple(r) for r in got.collect()} == {(1, 3, 2, 2, 200 / 3, 200 / 3, 7 / 3), (2, 2, 0, 1, 0.0, 50.0, 6.5)}


def _average_ranks(values: np.ndarray) -> np.ndarray:
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


def _answer_rows(spark, goals: list[int | None]):
    """A made-up season of four teams that finish in the order of their ids; a missing figure is None."""
    rows = [
        ("L", "League", "Nowhere", 2020, "2020/21", k, f"T{k}", k, 90 - k, int(k == 1), 1, 10, 5, 3, 2, 20, 2.0, g, 1,
         None if g is None else g / 10, 0, 0, 7, k)
        for k, g in enumerate(goals, 1)
    ]
    return spark.createDataFrame(
        rows + [("M", "Other", *rows[1][2:17], 5, 1, 0.5, 0, 0, 8, 1)],
        "league_key string, league_name string, country string, season bigint, season_label string, team_id bigint, team_name string, "
        "position bigint, points bigint, is_champion bigint, is_top4 bigint, games_played bigint, wins bigint, draws bigint, losses bigint, "
        "goals_for bigint, goals_for_avg double, goals_against bigint, goal_diff bigint, goals_against_avg double, "
        "goals_against_home bigint, goals_against_away bigint, payload_id bigint, entry_index bigint",
    )


@pytest.mark.parametrize(
    ("goals", "expected"),
    [
        # Read as none conceded, team 4 has the best defence and pushes the others down.
        ([10, 12, 14, None], (1, "T1", "T1", 2, 1, 2.5, 2.0, True)),
        # Without its figure the champion drops out, and the season with it.
        ([None, 12, 14, 16], (1, "T1", None, 1, None, 2.5, None, True)),
    ],
)
def test_missing_goals_read_both_ways(spark, goals, expected):
    rows = findings.missing_goals_impact(_answer_rows(spark, goals)).collect()
    assert [tuple(r) for r in rows] == [("L", "League", 2020, *expected)]


def test_classifier_is_at_the_optimum(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 4)) * [10, 1, 5, 3] + [50, 1, 10, 0]
    y = (x[:, 0] - 50 + 4 * rng.normal(size=300) < -5).astype(float)
    schema = "goals_against double, goals_against_avg double, defensive_rank double, ga_vs_median double, is_top4 double"
    rows = [(*r, t) for r, t in zip(x.tolist(), y.tolist())]
    table = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0, 1.0)], schema)
    fitted = model.fit_top4(table)
    scaled = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(300)])
    weights = np.array(fitted.weights)
    chance = 1 / (1 + np.exp(-scaled @ weights))
    assert np.abs(scaled.T @ (chance - y) + weights * [1, 1, 1, 1, 0]).max() < 1e-6
    scored = model.predict_top4(table, fitted).collect()
    assert [r["probability"] for r in scored] == pytest.approx(chance.tolist())
    assert [r["predicted"] for r in scored] == (chance > 0.5).astype(int).tolist()


def test_one_class_gives_no_model(spark):
    table = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0)] * 3, ", ".join(f"{c} double" for c in (*Settings().classifier_features, "is_top4")))
    assert model.fit_top4(table) is None
    assert {(r["probability"], r["predicted"]) for r in model.predict_top4(table, None).collect()} == {(None, None)}
