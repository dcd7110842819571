"""Session-level helpers: where shared scratch and checkpoint data goes."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage and keep streaming state there so that a lost executor
    never loses data. Where the setting is absent, a folder inside the
    session's warehouse is used and recorded. On a cluster that only works if
    the warehouse is shared storage, so a local warehouse is refused there
    instead of scattering files over the executors' own disks.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        warehouse = spark.conf.get(WAREHOUSE_KEY).rstrip("/")
        on_this_machine = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        if not on_this_machine and warehouse.startswith(("file:", "/")):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = f"{warehouse}/_scratch"
        spark.conf.set(CHECKPOINT_KEY, current)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder under the shared folder where a resumable job over ``data_dir`` keeps its state."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def join_in_place(spark: SparkSession) -> None:
    """Let joins in this session use rows as they are dealt out, if both sides are dealt out by one of the join's keys.

    By default Spark shuffles both sides again unless they are dealt out by all keys.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not executor-local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
