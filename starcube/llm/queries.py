"""Predefined jobs that run each operator on a data folder's ``documents`` table and return per-document summaries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import quality_rules
from starcube.llm.decontamination import compute_benchmark_overlap
from starcube.llm.frames import text_or_empty
from starcube.llm.language_id import identify_languages, train_byte_cnn
from starcube.llm.lexicon_learning import learn_lexicon
from starcube.llm.packing import pack_documents
from starcube.llm.quality_classifier import score_quality, train_quality_model
from starcube.llm.secret_scan import BASE_KINDS, find_secrets
from starcube.llm.sharding import assign_shards
from starcube.llm.simhash import find_near_duplicate_groups
from starcube.llm.substring_dedup import remove_duplicate_spans
from starcube.llm.toxicity import score_toxicity
from starcube.operators.tuning import spread

N_SHARDS = 24
WINDOW_WORDS = 13
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_TOXICITY, MIN_QUALITY = 0.7, 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"), "doc_id")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    """Read ``label_column`` from the ``labels`` table as ``label``, excluding the one-third holdout set."""
    return (
        read_table(spark, folder, "labels")
        .where(~_in_fold(3, 1))
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating exact duplicates."""
    assignments = assign_shards(read_table(spark, folder, "documents"), N_SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and a hash of the remaining words."""
    deduplicated = remove_duplicate_spans(
        _read_documents(spark, folder), min_words=WINDOW_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    lexicon = learn_lexicon(
        read_table(spark, folder, "documents"),
        read_training_labels(spark, folder, "toxic"),
    )
    return _to_predictions(
        score_toxicity(_read_documents(spark, folder), lexicon), MIN_TOXICITY
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a byte-level CNN, holding out a quarter of the documents from training."""
    held_out = _in_fold(4, 2)
    model = train_byte_cnn(read_table(spark, folder, "documents").where(~held_out))
    predictions = identify_languages(_read_documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask, and results under the base and current policies."""
    evaluated = quality_rules.apply_policy(
        quality_rules.build_metrics_table(_read_documents(spark, folder))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = (
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
    return evaluated.select("doc_id", *metric_columns, *result_columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table and a hash of the matched item ids."""
    benchmark = read_table(spark, folder, "benchmark")
    overlap = compute_benchmark_overlap(
        _read_documents(spark, folder), benchmark, window_words=WINDOW_WORDS
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def build_packed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack ``docs`` and checksum each piece's token ids. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(
        docs, tokenizer_file, separator_id=SEPARATOR_ID, window=SEQUENCE_TOKENS
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, placing lexically similar documents together."""
    return build_packed_pieces(_read_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the regex-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, folder), whole_assignments=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = _read_documents(spark, folder)
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier fitted to the training labels."""
    model = train_quality_model(
        read_table(spark, folder, "documents"),
        read_training_labels(spark, folder, "quality"),
    )
    return _to_predictions(
        score_quality(_read_documents(spark, folder), model), MIN_QUALITY
    )
