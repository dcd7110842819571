"""The champion grid and the league order, on made-up titles."""

from __future__ import annotations

import pytest

from touchline.operators import charts

TITLES = [("B", "2001/02", 3), ("A", "2001/02", 1), ("A", "2000/01", 2), ("C", "2000/01", 9)]


def summary(spark, rows):
    return spark.createDataFrame(rows, "league_key string, season_label string, champion_def_rank bigint")


def test_grid_has_a_column_for_each_season(spark):
    grid = charts.champion_rank_pivot(summary(spark, TITLES))
    assert grid.columns == ["league_key", "2000/01", "2001/02"]
    assert {tuple(r) for r in grid.collect()} == {("A", 2, 1), ("B", None, 3), ("C", 9, None)}


def test_two_titles_in_one_cell_are_an_error(spark):
    with pytest.raises(Exception, match="two titles"):
        charts.champion_rank_pivot(summary(spark, [*TITLES, TITLES[0]])).collect()


def test_rows_come_in_league_order(spark):
    leagues = spark.createDataFrame([(" A ", 2), ("B", 1)], "league_key string, league_order bigint")
    got = charts.order_by_league(summary(spark, TITLES), leagues).collect()
    assert [(r["league_key"], r["season_label"]) for r in got] == [("B", "2001/02"), ("A", "2000/01"), ("A", "2001/02")]
