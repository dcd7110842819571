"""Exact quantiles and correlations without one task per group, against NumPy on small made-up columns."""

from __future__ import annotations

import random

import numpy as np
import pytest
from touchline.operators.profiling import QUARTILES, describe_numeric, exact_quantiles
from pyspark.sql import functions as F


def test_quantiles_match_numpy_with_ties_single_values_and_nulls(spark):
    rng = random.Random(7)
    groups = {
        "ties": [3.0] * 5 + [1.0] * 4 + [9.0],
        "one": [42.0],
        "two": [1.0, 2.0],
        "continuous": [rng.gauss(0, 1) for _ in range(997)],
        "negative": [-float(i) for i in range(50)],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("continuous", None), ("nulls_only", None)]
    df = spark.createDataFrame(rows, "k string, v double").filter(F.col("v").isNotNull())
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", QUARTILES).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        for name, p in QUARTILES.items():
            assert got[k][name] == pytest.approx(float(np.quantile(vs, p)), abs=1e-12), (k, name)


def test_describe_keeps_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (3, None), (2, None)], "a bigint, b double")
    got = {r["column_name"]: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 3 and got["a"]["median"] == 2.0 and got["a"]["q25"] == 1.5
    assert got["b"]["count"] == 0 and got["b"]["median"] is None
