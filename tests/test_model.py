"""Folds and cross-validated accuracy against a brute-force NumPy version."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from conftest import data_root
from touchline.config import DEFAULT
from touchline.plans import jobs
from touchline.operators import model


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def brute_force(spark, sf):
    np = pytest.importorskip("numpy")
    cc = jobs.analysis_complete_cases(spark, sf).toPandas()
    keys = jobs._features(spark, sf).select("row_id", "league_key", "team_id", "season").toPandas()
    d = cc.merge(keys, on="row_id").sort_values(["league_key", "team_id", "season", "row_id"], na_position="last")
    y = d["is_top4"].to_numpy()
    fold = np.empty(len(y), int)
    start = 0
    for c in dict.fromkeys(y):
        idx = np.where(y == c)[0]
        counts = [sum(1 for j in range(start, start + len(idx)) if j % 5 == i) for i in range(5)]
        pos = 0
        for i, n in enumerate(counts):
            fold[idx[pos:pos + n]] = i
            pos += n
        start += len(idx)
    return d, y, fold


def test_folds_and_accuracy_match_numpy(spark, sf):
    np = pytest.importorskip("numpy")
    d, y, fold = brute_force(spark, sf)
    got = {r["row_id"]: r["fold"] for r in jobs.stratified_folds(spark, sf).collect()}
    assert all(got[r] == f for r, f in zip(d["row_id"], fold))
    X = d[["goals_against", "goals_against_avg", "defensive_rank", "ga_vs_median"]].to_numpy()
    accs = []
    for f in range(5):
        tr, te = fold != f, fold == f
        mu, sd = X[tr].mean(0), X[tr].std(0)
        sd[sd == 0] = 1
        A = np.c_[np.ones(tr.sum()), (X[tr] - mu) / sd]
        w = np.zeros(A.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-A @ w))
            g = A.T @ (p - y[tr]) + np.r_[0, w[1:]]
            H = A.T @ (A * (p * (1 - p))[:, None]) + np.diag(np.r_[0, np.ones(4)])
            step = np.linalg.solve(H, g)
            w -= step
            if np.abs(step).max() < 1e-12:
                break
        B = np.c_[np.ones(te.sum()), (X[te] - mu) / sd]
        accs.append(((1 / (1 + np.exp(-B @ w)) > 0.5) == y[te]).mean())
    res = sorted(model.cross_validated_accuracy(jobs._features(spark, sf)).collect(), key=lambda r: r["fold"])
    for r, a in zip(res, accs):
        assert r["accuracy"] == pytest.approx(a, abs=0.005)
    assert res[0]["mean_accuracy"] == pytest.approx(np.mean(accs), abs=0.005)


def test_all_folds_are_fitted_together(spark):
    """Passes over the rows don't grow with the number of folds; weights are checked against NumPy above."""
    rows = spark.range(400).selectExpr(
        "id AS row_id", "concat('L', id % 4) AS league_key", "id AS team_id", "2000L AS season",
        "20 + (id * 37) % 60 AS goals_against", "(20 + (id * 37) % 60) / 38D AS goals_against_avg", "1 + (id * 7) % 20 AS defensive_rank",
        "(id * 11) % 30 - 15D AS ga_vs_median", "CAST((id * 7) % 20 + (id * 13) % 9 < 9 AS BIGINT) AS is_top4",
    )
    used = {}
    for folds in (2, 8):
        spark.sparkContext.setJobGroup(f"fit-{folds}", "cross-validation")
        found = model.cross_validated_accuracy(rows, replace(DEFAULT, folds=folds)).collect()
        used[folds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{folds}"))
        assert [r["n_test"] for r in found] == [400 // folds] * folds and all(r["accuracy"] > 0.7 for r in found)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert used[8] < 2 * used[2]


def test_fits_of_many_rows_settle_in_a_few_passes(spark):
    """Goals against and their average are nearly one feature; rounding must not keep the fits from ending."""
    rows = spark.range(400_000).selectExpr(
        "id AS row_id", "concat('L', id % 4) AS league_key", "id AS team_id", "2000L AS season",
        "20 + (id * 37) % 61 AS goals_against", "round((20 + (id * 37) % 61) / 38D, 3) AS goals_against_avg", "1 + (id * 7) % 20 AS defensive_rank",
        "(id * 37) % 61 - 30D AS ga_vs_median", "CAST((id * 37) % 61 + hash(id) % 20 < 15 AS BIGINT) AS is_top4",
    )
    spark.sparkContext.setJobGroup("fit-many", "cross-validation")
    found = model.cross_validated_accuracy(rows).collect()
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit-many"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(r["accuracy"] > 0.7 for r in found)
    assert jobs_run < 60


def test_a_fold_trained_on_one_class_predicts_it(spark):
    names = "row_id bigint, league_key string, team_id bigint, season bigint, goals_against bigint, goals_against_avg double, defensive_rank bigint, ga_vs_median double, is_top4 bigint"
    rows = spark.createDataFrame([(i, "L", i, 2000, 30 + i, 1.0, i, 0.5, int(i == 0)) for i in range(10)], names)
    found = {r["fold"]: r["accuracy"] for r in model.cross_validated_accuracy(rows).collect()}
    assert found[0] == 0.5 and len(found) == 5


def test_rows_are_not_shuffled_to_find_the_latest_season(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "id AS row_id", "concat('L', id % 4) AS league_key", "2000 + id % 5 AS season", "id div 20 AS team_id", "sha2(string(id), 256) AS team_name",
        "20 + (id * 37) % 61 AS goals_against", "(20 + (id * 37) % 61) / 38D AS goals_against_avg", "1 + (id * 7) % 20 AS defensive_rank",
        "(id * 11) % 30 - 15D AS ga_vs_median", "CAST((id * 7) % 20 < 4 AS BIGINT) AS is_top4",
    ).write.parquet(str(tmp_path / "features"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        found = model.forecast_top4(spark.read.parquet(str(tmp_path / "features")))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r["forecast_season"] for r in found.select("forecast_season").distinct().collect()} == {2005}
