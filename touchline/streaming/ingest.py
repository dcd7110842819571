"""Streaming ingest of landed payloads, and the streamed title summary.

Payloads are read as a file stream. Each micro-batch is written to its own
folder (``batch_id=N``) exactly once, also if it is replayed after a restart:
nothing is lost (the checkpoint
records what was read) and nothing is repeated. The raw table is the
*current view* of the folders: for each payload key only the payload with the
largest ``fetched_at`` (then ``payload_id``) counts, whichever batch brought
it. A re-fetch therefore replaces all rows of its league-season, an exact
twin adds nothing, and payloads may arrive in any order.

The title summary of a league-season depends on that league-season's rows
only, so each batch recomputes just the league-seasons it touched and stores
them as a new version; the summary view keeps each league-season's latest
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline import config as C
from touchline.config import DEFAULT, Settings
from touchline.operators import features as feature_ops
from touchline.operators import summary as summary_ops
from touchline.operators.ingest import INGEST_COLUMNS
from touchline.sources import payloads as P
from touchline.streaming.files import read_batches, read_stream, versioned_view, write_batch

# Load order of streamed rows: when the answer landed, then its id and entry.
STREAM_ORDER = ("fetched_at", "payload_id", "entry_index")
GROUP = ["league_key", "season"]


def _requests(leagues: DataFrame, settings: Settings) -> DataFrame:
    return P.tracked_requests(leagues, settings.request_seasons).select(
        "league_id", "season", "league_key", "league_name", "country"
    )


def ingest_batch(batch: DataFrame, leagues: DataFrame, out_dir: str, batch_id: int, settings: Settings = DEFAULT) -> DataFrame:
    """Store one micro-batch: every counted landing, and the rows of its accepted payloads.

    Returns the league-seasons the batch touched.
    """
    counted = batch.join(_requests(leagues, settings), ["league_id", "season"], "inner")
    landed = counted.select("payload_key", "fetched_at", "payload_id", "league_key", "season")
    write_batch(landed, out_dir, "landed", batch_id)
    write_batch(P.flatten_entries(P.accepted_bodies(counted)), out_dir, "rows", batch_id)
    return landed.select(*GROUP).distinct()


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw table: rows of the current payload of every key landed so far."""
    landed = read_batches(spark, out_dir, "landed")
    winners = landed.groupBy("payload_key").agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("__w")
    ).select(F.col("__w.payload_id").alias("payload_id"))
    rows = read_batches(spark, out_dir, "rows")
    return rows.join(winners, "payload_id", "left_semi")


def start_ingest(
    spark: SparkSession,
    data_dir: str,
    leagues: DataFrame,
    out_dir: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    with_summary: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the payload stream; with ``with_summary`` also keep the title summary current."""
    source = read_stream(spark, data_dir, "payloads", max_files=max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            touched = ingest_batch(batch, leagues, out_dir, batch_id, settings)
            if with_summary:
                summarise_touched(spark, out_dir, touched, batch_id, settings)
        finally:
            batch.unpersist()

    return (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed raw table in the published column order."""
    return current_rows(spark, out_dir).select(*INGEST_COLUMNS)


def summarise_touched(
    spark: SparkSession, out_dir: str, touched: DataFrame, batch_id: int, settings: Settings = DEFAULT
) -> None:
    """Recompute the title summary of the league-seasons a batch touched and store it as a version."""
    rows = current_rows(spark, out_dir).join(touched, GROUP, "left_semi")
    ordered = rows.withColumn("row_id", F.xxhash64("payload_id", "entry_index"))
    feats = feature_ops.features_from_raw(ordered, settings, STREAM_ORDER)
    summ = summary_ops.hypothesis_summary(feats, settings.top_n, STREAM_ORDER)
    write_batch(summ, out_dir, "summary_versions", batch_id)
    write_batch(touched, out_dir, "summary_groups", batch_id)


def summary_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed title summary: each league-season's latest recomputed version."""
    return versioned_view(spark, out_dir, "summary_versions", "summary_groups", GROUP).select(*C.SUMMARY_COLUMNS)
