"""The corpus jobs as functions of ``(spark, data_dir)`` over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_bpe, line_quality, toxicity
from touchline.llm.chat_perspectives import rotate_perspectives
from touchline.llm.decontamination import benchmark_leaks
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.quality_rules import quality_verdicts
from touchline.llm.repeated_passages import without_repeats
from touchline.llm.secret_scan import KINDS, find_secrets, listed
from touchline.llm.suffix_dedup import without_recurring_strings
from touchline.llm.token_counts import section_token_counts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near-duplicates over two-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2, percent=80)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality_verdicts(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the plain spans, and all spans as text."""
    found = find_secrets(table(spark, data_dir, "documents"))
    count = {f"n_{name}": F.expr(f"size(filter(base, s -> s.kind = {k}))") for k, name in enumerate(KINDS[:3])}
    return found.select(
        "doc_id",
        *(c.cast("long").alias(name) for name, c in count.items()),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("all_spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the 13-word passages that an earlier document holds: counts and a digest of the rest."""
    rest = without_repeats(table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_recurring_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less all 400-byte strings that occur more than once: counts and a digest of the rest."""
    rest = without_recurring_strings(table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other numbers and names."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(table(spark, data_dir, "documents"), byte_bpe.read_ranks())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return toxicity.toxic_severity(docs, toxicity.fit_model(docs, labels))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the ids is held out from fitting."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = line_quality.fit_model(docs, labels.where(~held_out))
    scored = line_quality.document_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once from the side of each participant."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
