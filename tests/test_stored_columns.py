"""Jobs that read feature rows several times store only the columns they need."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from touchline.plans import jobs


class Stored(Exception):
    """Raised with the columns that a job is about to store."""


@pytest.mark.parametrize("name", [
    "defence_or_attack",
    "format_findings",
    "chart_datasets",
    "forecast_top4",
    "findings_report",
    "title_chance_test",
])
def test_only_needed_columns_are_stored(spark, monkeypatch, name):
    def stop(table, table_name):
        raise Stored(table.columns)

    monkeypatch.setattr(jobs, "stored", stop)
    with pytest.raises(Stored) as found:
        getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    columns = found.value.args[0]
    assert len(columns) < 24 and "country" not in columns
