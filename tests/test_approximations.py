"""Approximate quartiles and distinct counts stay within their promised error."""

from __future__ import annotations

import math
import os

from conftest import data_root
from touchline.plans import jobs


def test_quartiles_within_one_percent_of_rank(spark):
    sf = os.path.join(data_root(), "sf0.01")
    values = {}
    for r in jobs._features(spark, sf).select("league_key", "goals_against").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_ga_quartiles(spark, sf).collect():
        v = sorted(values[r["league_key"]])
        n = len(v)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(1 for x in v if x < q)
            hi = sum(1 for x in v if x <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_team_counts_within_five_percent(spark):
    sf = os.path.join(data_root(), "sf0.01")
    from touchline.operators.cleaning import type_standings

    exact = {r[0]: r[1] for r in type_standings(jobs.raw_standings(spark, sf)).groupBy("league_key")
             .agg({"team_id": "approx_count_distinct"}).limit(0).collect()}
    typed = type_standings(jobs.raw_standings(spark, sf)).select("league_key", "team_id").collect()
    for k, t in typed:
        if t is not None:
            exact.setdefault(k, set()).add(t)
    for r in jobs.approx_team_counts(spark, sf).collect():
        n = len(exact.get(r["league_key"], ()))
        assert math.isclose(r["teams_est"], n, rel_tol=0.05, abs_tol=0)
