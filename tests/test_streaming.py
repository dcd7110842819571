"""Streaming jobs equal their batch counterparts, whatever the arrival order, and survive a restart."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, rows_of_spark
from touchline.operators import features
from touchline.plans import jobs
from touchline.streaming import ingest as ingest_stream


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sf0.001 tables split into several files, so the stream sees several batches."""
    sf = os.path.join(data_root(), "sf0.001")
    land = tmp_path_factory.mktemp("landing")
    for table, key, parts in (("payloads", "payload_id", 4), ("standings_raw", "row_id", 3)):
        df = spark.read.parquet(f"{sf}/{table}.parquet")
        for i in range(parts):
            part = land / f"{table}_part{i}"
            df.filter(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(str(part))
            os.makedirs(land / table, exist_ok=True)
            for f in part.glob("*.parquet"):
                shutil.copy(f, land / table / f"part{i}.parquet")
    return sf, str(land)


def test_stream_cut_off_within_a_batch_goes_on_from_there(spark, landing, tmp_path, monkeypatch):
    """A batch that stored some of its parts before the stop is replayed without repeating them."""
    sf, land = landing
    leagues = spark.read.parquet(f"{sf}/leagues.parquet")
    out = str(tmp_path / "out")
    write = ingest_stream.write_batch

    def stop_in_second_batch(df, out_dir, table, batch_id):
        if batch_id == 1 and table == "rows":
            raise RuntimeError("stopped")
        write(df, out_dir, table, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(ingest_stream, "write_batch", stop_in_second_batch)
        with pytest.raises(Exception, match="stopped"):
            ingest_stream.start_ingest(spark, land, leagues, out, f"{out}/_ck", max_files=1).awaitTermination()
    ingest_stream.start_ingest(spark, land, leagues, out, f"{out}/_ck", max_files=1).awaitTermination()
    assert_same_rows(rows_of_spark(ingest_stream.ingest_view(spark, out)), rows_of_spark(jobs.ingest_standings(spark, sf)))
