"""Preview, findings as figures and as text, and the combined chart tables, on made-up rows."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from factory import frame, league_rows
from touchline.operators import charts, findings, profiling
from touchline.operators.features import features_from_raw
from touchline.operators.summary import hypothesis_summary

SUMMARY = "league_key string, league_name string, season bigint, season_label string, champion_ga bigint, champion_def_rank bigint"
TITLES = [("A", "A", 2001, "x", 20, 1), ("A", "A", 2002, "x", 25, 2), ("B", "B", 2001, "x", 30, 1), ("B", "B", 2002, "x", None, 5)]


def test_preview_shows_the_first_rows_in_load_order(spark):
    table = spark.createDataFrame([(k, None if k == 3 else f"T{k}") for k in (6, 2, 5, 1, 3, 4, 7)], "row_id bigint, team string")
    got = sorted(profiling.preview(table).collect())
    assert [(r["row_index"], json.loads(r["row_json"]).get("team")) for r in got] == [(0, "T1"), (1, "T2"), (2, None), (3, "T4"), (4, "T5")]
    assert {tuple(r)[1:4] for r in got} == {(7, 2, "row_id:bigint, team:string")}


def test_findings_as_text(spark):
    spearman = spark.createDataFrame([("A", 0.5, 0.0123, True)], "league_key string, spearman_rho double, p_value double, significant boolean")
    pearson = spark.createDataFrame([(-0.56789, 1.5e-7)], "r double, p double")
    counts = ("final_rows", "rows_dropped", "duplicates", "bad_position", "negative_ga", "zero_games", "unexpected_season")
    quality = spark.createDataFrame([(90, 10, 7, 0, 0, 2, 0)], ", ".join(f"{c} bigint" for c in counts))
    got = findings.format_findings(spark.createDataFrame(TITLES, SUMMARY), spearman, pearson, quality).collect()
    assert {(r["section"], r["line"]) for r in got} == {
        ("cleaning", "final_rows=90"), ("cleaning", "rows_dropped=10"), ("cleaning", "duplicates=7"), ("cleaning", "zero_games=2"),
        ("titles", "pct_rank1=50.0%"), ("titles", "pct_top3=75.0%"),
        ("leagues", "A             rank1_pct=50.00%  avg_def_rank=1.50  avg_ga=22.50"),
        ("leagues", "B             rank1_pct=50.00%  avg_def_rank=3.00  avg_ga=30.00"),
        ("rank correlation", "A             spearman_rho=0.500  p_value=0.0123  significant=true"),
        ("overall correlation", "r=-0.568"), ("overall correlation", "p=1.5000e-07"),
    }


def test_chart_tables_together(spark):
    """Three seasons of six teams, whose champions get other defensive ranks so that there is a density."""
    raw = frame(spark, [r for k in range(3) for r in league_rows(6, 2001 + k, 100 * k)])
    leagues = spark.createDataFrame([("LAKE", 1)], "league_key string, league_order bigint")
    feats = features_from_raw(raw).cache()
    won = hypothesis_summary(feats).withColumn("champion_def_rank", F.col("season") - 2000)
    found = charts.chart_datasets_long(charts.chart_datasets(feats, won, leagues)).collect()
    assert Counter(r["chart"] for r in found) == {
        "01_ga_box_stats": 1, "02_correlation_matrix": 55, "03_ols_by_league": 1, "03_fitted_line": 2 * 101, "04_champion_rank_cells": 3,
        "05_top4_grid": 3 * 4, "06_champion_ga_trend": 3, "07_top4_profile": 1, "07_normalised_profile": 1, "08_tier_counts": 1,
        "09_spearman_by_league": 1, "10_champion_rank_density": 100, "10_ols_overall": 1, "10_top3_share": 1, "10_avg_champion_ga": 1,
    }
    cells = [json.loads(r["row_json"]) for r in found if r["chart"] == "04_champion_rank_cells"]
    assert {(c["season_label"], c["champion_def_rank"]) for c in cells} == {("2001", 1), ("2002", 2), ("2003", 3)}
