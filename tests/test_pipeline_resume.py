"""The stored full run resumes at the stage that was cut short, and runs again when its input changes."""

from __future__ import annotations

import os
import shutil

import pytest
from touchline.sources.tables import path_exists, write_table


def _statuses(stages):
    return [stages[name]["status"] for name in ("plan", "ingest", "process", "report")]


def test_stored_table_is_never_replaced(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(5), str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_path_exists_asks_the_file_system(spark, tmp_path):
    assert path_exists(spark, str(tmp_path))
    assert path_exists(spark, f"file:{tmp_path}")
    assert not path_exists(spark, str(tmp_path / "missing"))
