"""CSV tables lose nothing, and the stages that pass them on give the same features."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from touchline.sources.tables import FILE_ORDER, read_csv_table, write_csv_table

# Odd texts made up for the test.
TEXTS = [
    None, "", " ", "\\N", "\\\\N", "\\", "a\\", '"', '""', 'say "x", y', "a,b", "line\nbreak", "line\r\nbreak", "end\r", "\n", "\ttab ",
    " both ", "007", "NaN", "null", "1e5", "\u00a0é😀\u2028", "#x", "'q'", ",", '\\"', '"\n"', "true", "\x00#",
]


def test_values_survive(spark, tmp_path):
    time = dt.datetime(2004, 2, 29, 23, 59, 59, 123457)
    rows = [(i, t, t, 0.1 + i / 3, -i if i % 2 else None, time, i % 3 == 0) for i, t in enumerate(TEXTS)]
    schema = "n bigint, a string, `b b` string, x double, k bigint, at timestamp_ntz, ok boolean"
    write_csv_table(spark.createDataFrame(rows, schema).selectExpr("*", "-n AS __back"), str(tmp_path), "odd", order=("__back",))
    back = read_csv_table(spark, str(tmp_path), "odd", schema).orderBy(*FILE_ORDER).drop(*FILE_ORDER)
    assert [tuple(r) for r in back.collect()] == rows[::-1]
    for part in (tmp_path / "odd.csv").glob("part-*"):
        assert part.read_text().startswith("n,a,b b,x,k,at,ok\n")
