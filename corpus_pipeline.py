"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns. Each handles nulls in any column, empty and
very long texts, and duplicate rows as documented by its operator, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import queries
from starcube.llm.decontamination import drop_contaminated
from starcube.llm.frames import settled
from starcube.llm.quality_classifier import drop_low_quality, train_quality_model
from starcube.llm.secret_scan import PLACEHOLDER, redact_secrets
from starcube.llm.simhash import drop_near_duplicates
from starcube.operators.tuning import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. All documents are kept if there are no training labels."""
    model = train_quality_model(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(spread(docs, "doc_id"), model, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap with the benchmark. Texts with no words are kept."""
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        window_words=queries.WINDOW_WORDS,
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for redacted rows. All other rows pass through unchanged."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_redacted = F.col("text").contains(PLACEHOLDER)
    return redacted.withColumn(
        "n_chars", F.when(is_redacted, text_length).otherwise(F.col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks packed into training sequences. A text with no tokens yields only its separator."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""

    @settled
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
