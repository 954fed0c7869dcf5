"""Quality classifier using a support vector machine with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each document is represented by binary features for its hashed word and word-shape n-grams. Features are scaled by their
good-to-bad log-count ratio, and a linear model is trained on the L2-normalized vectors with hinge loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import splitmix64, find_runs, sigmoid, top_bits
from starcube.llm.batches import map_chunks, apply_text_udf
from starcube.llm.frames import sample_per_class, materialize, select_id_and_text
from starcube.llm.optimizers import dual_coordinate_descent
from starcube.llm.words import WordBatch, hash_ngrams
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURE_BITS = 20
WORD_GRAMS, SHAPE_GRAMS = (1, 2), (1, 2, 3)
MIN_DOCUMENTS = 3
_N_FEATURES = 1 << FEATURE_BITS
_SCORE_SLOPE = 3.0

# Map each byte to a character class: lowercase or non-ASCII, uppercase, or digit. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _hash_word_shapes(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, and whether it repeats the prior word."""
    raw_bytes = np.frombuffer(words.written, np.uint8)
    shapes = np.append(hashes == np.roll(hashes, 1), False).astype(np.uint64)
    shapes[words.bounds] = 0
    shapes = shapes[:-1]
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[raw_bytes[positions]]
    return splitmix64(shapes)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and feature ID of each document's distinct n-grams, sorted by document."""
    words = WordBatch(texts, lower=True)
    hashes, pairs = words.hashes(), []
    windows = {n: words.windows(n) for n in {*WORD_GRAMS, *SHAPE_GRAMS}}
    for tokens, ngram_sizes in (
        (hashes, WORD_GRAMS),
        (_hash_word_shapes(words, hashes), SHAPE_GRAMS),
    ):
        for n in ngram_sizes:
            doc_idx, starts = windows[n]
            pairs.append(
                doc_idx << FEATURE_BITS
                | top_bits(hash_ngrams(tokens, n)[starts], FEATURE_BITS)
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> FEATURE_BITS, pairs & (_N_FEATURES - 1)


def log_count_ratios(bad_counts: np.ndarray, good_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad documents, or 0 for rare features.

    Both frequencies use the same smoothing term, so features unseen in the minority class are not biased towards it.
    """
    is_frequent = bad_counts + good_counts >= MIN_DOCUMENTS
    bad_total = max(bad_counts[is_frequent].sum(), 1)
    good_total = max(good_counts[is_frequent].sum(), 1)
    smoothing = 1 / min(bad_total, good_total)
    ratios = np.log(
        (good_counts / good_total + smoothing) / (bad_counts / bad_total + smoothing)
    )
    return np.where(is_frequent, ratios, 0).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        doc_idx, feature_ids = extract_ngram_features(texts)
        values = self.ratios[feature_ids]
        dot_products = np.bincount(
            doc_idx, values * self.weights[feature_ids], len(texts)
        )
        norms = np.sqrt(np.bincount(doc_idx, values * values, len(texts)))
        return pa.array(
            sigmoid(_SCORE_SLOPE * (dot_products / np.maximum(norms, 1e-9) + self.bias))
        )

    def score(self, text: Column) -> Column:
        """Return a score from 0 (bad) to 1 (good) that increases with the margin. The decision boundary is 0.5."""
        return apply_text_udf(self._scores, "double", text)


def _featurize_batch(batch: pa.RecordBatch) -> list:
    doc_idx, feature_ids = extract_ngram_features(batch["text"])
    feature_lists = pa.LargeListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(len(batch) + 1)), feature_ids
    )
    return [batch["draw"], batch["label"], feature_lists]


def _collect_training_data(
    sample: DataFrame, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels, taking documents from each class until it reaches ``max_indicators`` n-grams."""
    features_df = materialize(
        map_chunks(
            sample, _featurize_batch, "draw long, label int, features array<int>"
        )
    )
    sizes = (
        features_df.select("draw", "label", F.size("features").alias("n"))
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    selected = sizes[sizes.groupby("label")["n"].cumsum() - sizes["n"] < max_indicators]
    within_budget = F.lit(False)
    for label, cutoff in selected.groupby("label")["draw"].max().items():
        within_budget |= (F.col("label") == label) & (F.col("draw") <= cutoff)
    table = features_df.where(within_budget).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    features = [row.values.to_numpy() for row in table["features"]]
    return [features[i] for i in order], table["label"].to_numpy()[order]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    per_class: int = 5000,
    max_indicators: int = 4_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train the model on ``labels`` (``doc_id``, ``label``; 1 is good) with balanced class weights.

    Samples up to ``per_class`` full documents per class, stopping once a class reaches ``max_indicators`` n-grams.
    Label rows with nulls or unmatched IDs are ignored, and duplicate IDs count once. If only one class is present,
    the model always predicts it. With no training examples, every document scores 0.5.
    """
    features, targets = _collect_training_data(
        sample_per_class(docs, labels, per_class), max_indicators
    )
    counts = np.zeros((2, _N_FEATURES), np.int32)
    class_sizes = np.bincount(targets, minlength=2)
    if not class_sizes.all():
        zeros = np.zeros(_N_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, float(np.sign(class_sizes[1] - class_sizes[0]))
        )
    for feature_ids, label in zip(features, targets, strict=True):
        counts[label, feature_ids] += 1
    ratios = log_count_ratios(*counts)

    def scale_features(feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonzero_ids = feature_ids[ratios[feature_ids] != 0]
        values = ratios[nonzero_ids] / max(np.linalg.norm(ratios[nonzero_ids]), 1e-9)
        return np.append(nonzero_ids, np.int32(_N_FEATURES)), np.append(
            values, np.float32(1)
        )

    costs = cost * len(targets) / (2 * class_sizes[targets])
    weights = dual_coordinate_descent(
        list(map(scale_features, features)), 2.0 * targets - 1, costs, _N_FEATURES + 1
    )
    return QualityModel(ratios, weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, scoring the full text without a shuffle.

    Null and empty texts have no n-grams, so their score depends only on the bias. IDs may be null or duplicated.
    Empty input produces an empty result.
    """
    return select_id_and_text(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.where(model.score(F.col("text")) >= min_score)
