"""From raw documents to token ids: the stages of a training corpus.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
data_dir), where ``docs`` is what the stage before kept; every stage but the
last returns the columns of ``documents``. ``run`` writes each stage's result
as Parquet in the cluster's shared folder and reads it back for the next one,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe
from touchline.llm.decontamination import benchmark_leaks
from touchline.llm.jobs import table
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.quality_rules import good_documents
from touchline.llm.secret_scan import redacted
from touchline.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all without a partner."""
    return docs.join(near_duplicates(docs).where("not kept"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return docs.join(benchmark_leaks(docs, table(spark, data_dir, "benchmark")), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and their number."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
