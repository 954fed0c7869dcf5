"""Detect benchmark passages in training documents using winnowing (Schleimer et al., 2003).

On both sides, each word window is fingerprinted by its minimum n-gram hash. Identical windows have the same
fingerprint, so joining on fingerprints has no false negatives. Each candidate match is then expanded to its
surrounding windows and verified by exact text comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.batches import map_chunks
from starcube.llm.frames import (
    document_join_condition,
    materialize,
    text_key,
    select_id_and_text,
)
from starcube.llm.words import ALPHANUMERIC, WordBatch
from starcube.operators.skew import salted_join
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_FILTER_BITS = 1 << 27
_FILTER_SHIFTS = (0, 18, 36)
_PASSAGE = "struct<width: int, fingerprint: long, start: int, passage: binary>"


class FingerprintBloomFilter:
    """Bloom filter (at most 16 MB) that prunes non-matching fingerprints before the shuffle. No false negatives."""

    def __init__(self, fingerprints: DataFrame, n_fingerprints: int):
        self.mask = (
            min(1 << (64 * n_fingerprints + 63).bit_length(), MAX_FILTER_BITS) - 1
        )
        bit_indices = [
            F.shiftright("fingerprint", shift).bitwiseAND(self.mask)
            for shift in _FILTER_SHIFTS
        ]
        set_bits = fingerprints.select(F.explode(F.array(*bit_indices)).alias("slot"))
        blocks = (
            set_bits.groupBy(F.shiftright("slot", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))"))
            .toArrow()
        )
        self.bits = np.zeros((self.mask + 1) // 64, np.int64)
        self.bits[blocks[0].to_numpy()] = blocks[1].to_numpy()

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that the filter might contain."""
        indices = np.arange(len(fingerprints))
        for shift in _FILTER_SHIFTS:
            bit_indices = (fingerprints[indices] >> shift) & self.mask
            indices = indices[
                (self.bits[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        return indices


def _fingerprint_benchmark_items(batch: pa.RecordBatch, window_words: int) -> list:
    """Return each item's fingerprints, each with the passage spanning the windows that selected it.

    An item shorter than ``window_words`` is treated as a single, narrower window.
    """
    words = WordBatch(batch["text"], ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    widths = np.minimum(words.counts, window_words)
    passages = [[] for _ in range(len(batch))]
    for width in np.unique(widths[widths > 0]).tolist():
        fingerprints = words.winnow(hashes, width)
        _add_passages(
            passages,
            words,
            width,
            [column[widths[fingerprints.text] == width] for column in fingerprints],
        )
    return [batch["item_id"], passages]


def _fingerprint_documents(
    batch: pa.RecordBatch, widths: list[int], bloom_filter: FingerprintBloomFilter
) -> list:
    words = WordBatch(batch["text"], ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    passages = [[] for _ in range(len(batch))]
    for width in widths:
        fingerprints = words.winnow(hashes, width)
        candidate_indices = bloom_filter.passing(fingerprints.value)
        _add_passages(
            passages,
            words,
            width,
            [column[candidate_indices] for column in fingerprints],
        )
    return [batch["doc_id"], batch["text_key"], words.counts, passages]


def _add_passages(
    passages: list[list], words: WordBatch, width: int, fingerprints: list[np.ndarray]
) -> None:
    for row, start, n_windows, value in zip(
        *(column.tolist() for column in fingerprints), strict=True
    ):
        passages[row].append(
            (
                width,
                value,
                start - words.bounds[row],
                words.phrase(start, n_windows + width - 1),
            )
        )


def _expand_to_windows(passages: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint's passage into one row per window that selected the fingerprint."""
    tokenized = passages.withColumn(
        "words", F.split(F.col("passage").cast("string"), " ")
    )
    exploded = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    window = F.array_join(F.slice("words", F.col("shift") + 1, F.col("width")), " ")
    return exploded.select(
        id_column,
        "fingerprint",
        "width",
        F.expr("start + shift AS start"),
        window.alias("window"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the (``start``, ``end``) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return F.struct(
            (acc.n + end - F.greatest(acc.end, span.start)).alias("n"), end.alias("end")
        )

    return F.aggregate(
        F.sort_array(spans), F.expr("struct(0L AS n, 0 AS end)"), merge_span
    ).n


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids`` and a ``contaminated`` flag for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if shorter.
    ``n_hit`` counts the document's words covered by any matching window, and ``item_ids`` lists the matched items,
    sorted as strings. A document is contaminated if it has matches covering at least ``min_percent`` of its words.

    The corpus is scanned once without splitting texts, and only passages around candidate matches are shuffled.
    Null and empty texts have no words on either side. Rows are evaluated independently, regardless of ID. Duplicate
    items are listed once, and items with a null ID match but are not listed. An empty benchmark produces no matches,
    and an empty corpus produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = map_chunks(
        benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")),
        lambda batch: _fingerprint_benchmark_items(batch, window_words),
        f"item_id string, passages array<{_PASSAGE}>",
    )
    item_passages = materialize(items.select("item_id", F.inline("passages")))
    counts_by_width = dict(item_passages.groupBy("width").count().take(window_words))
    bloom_filter = FingerprintBloomFilter(item_passages, sum(counts_by_width.values()))
    doc_passages = map_chunks(
        select_id_and_text(docs).withColumn("text_key", text_key(F.col("text"))),
        lambda batch: _fingerprint_documents(
            batch, sorted(counts_by_width), bloom_filter
        ),
        f"doc_id long, text_key long, n_words long, passages array<{_PASSAGE}>",
    )
    doc_passages = materialize(
        doc_passages.withColumn("row", F.monotonically_increasing_id())
    )

    join_keys = ["fingerprint", "width"]
    candidates = salted_join(
        doc_passages.select("row", F.inline("passages")),
        item_passages.select(join_keys).distinct(),
        join_keys,
        "row",
    )
    item_windows = (
        _expand_to_windows(item_passages, "item_id")
        .select("window", "item_id")
        .distinct()
    )
    matches = salted_join(
        _expand_to_windows(candidates, "row"), item_windows, ["window"], "row"
    )
    overlap = matches.groupBy("row").agg(
        _count_covered_words(
            F.collect_set(F.struct("start", F.expr("start + width AS end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.zeroifnull("n_hit")
    return doc_passages.join(overlap, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap = compute_benchmark_overlap(
        docs, benchmark, window_words=window_words, min_percent=min_percent
    )
    contaminated = materialize(
        overlap.where("contaminated").select("doc_id", "text_key")
    )
    return docs.join(
        contaminated, document_join_condition(docs, contaminated), "left_anti"
    )
