"""Pack lexically similar documents into training sequences.

The first pass computes corpus-level BM25 statistics. The second partitions the documents into evenly sized shards,
co-locating those with similar vocabulary. Each shard is indexed independently, and its context windows are filled by
querying the index with a seed document. A document that overflows one window seeds the next, so only the last window
of a shard can be partially filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    top_bits,
)
from starcube.llm.batches import (
    ddl_to_arrow_schema,
    iter_chunk_slices,
    aggregate_counters,
    map_chunks,
    build_record_batch,
)
from starcube.llm.frames import select_id_and_text
from starcube.llm.tokens import WordCache, supports_per_word_encoding
from starcube.llm.words import ALPHANUMERIC, WordBatch
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75
TERM_BITS = 20
_LANGUAGE_BITS, _TOPIC_BITS = 8, 10
_N_TERMS = 1 << TERM_BITS
_N_CELLS = 1 << (_LANGUAGE_BITS + _TOPIC_BITS)
_ROW_BYTES = 256
_TASK_BYTES = 48 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def _count_terms(
    words: WordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term ID and term frequency, sorted by document."""
    pairs, counts = np.unique(
        counts_to_group_ids(words.counts) << TERM_BITS | top_bits(hashes, TERM_BITS),
        return_counts=True,
    )
    return pairs >> TERM_BITS, pairs & (_N_TERMS - 1), counts


def _cells(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Bucket each document by two MinHashes: short words as a proxy for language, and all words for topic."""

    def min_hash(values: np.ndarray, n_bits: int) -> np.ndarray:
        min_values = np.zeros(len(words.counts), np.uint64)
        min_values[words.counts > 0] = np.minimum.reduceat(
            values, words.bounds[:-1][words.counts > 0]
        )
        return top_bits(splitmix64(min_values), n_bits)

    short_word_hashes = np.where(words.ends - words.starts <= 3, hashes, ~np.uint64(0))
    return min_hash(short_word_hashes, _LANGUAGE_BITS) << _TOPIC_BITS | min_hash(
        hashes, _TOPIC_BITS
    )


def _accumulate_corpus_stats(counters: np.ndarray, batch: pa.RecordBatch) -> None:
    doc_freqs, bucket_bytes, totals = np.split(
        counters, [_N_TERMS, _N_TERMS + _N_CELLS]
    )
    for chunk in iter_chunk_slices(batch["text"]):
        words = WordBatch(batch["text"][chunk], ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        np.add.at(doc_freqs, _count_terms(words, hashes)[1], 1)
        np.add.at(
            bucket_bytes, _cells(words, hashes), np.diff(words.offsets) + _ROW_BYTES
        )
        totals += len(words.counts), len(hashes)


class InvertedIndex:
    """BM25 inverted index for one shard, weighted using corpus-level statistics."""

    def __init__(self, texts: pa.Array, idf: np.ndarray, mean_words: float):
        words = WordBatch(texts, ALPHANUMERIC, lower=True)
        doc_idx, term_ids, tf = _count_terms(words, words.hashes())
        n_postings = np.bincount(term_ids, minlength=_N_TERMS)
        is_shared = n_postings[term_ids] > 1
        doc_idx = doc_idx[is_shared]
        term_ids = term_ids[is_shared]
        tf = tf[is_shared]
        weights = (
            idf[term_ids]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * words.counts[doc_idx] / mean_words))
        )
        self.size = len(texts)
        self._terms, self._weights, self._bounds = (
            term_ids,
            weights,
            np.searchsorted(doc_idx, np.arange(self.size + 1)),
        )
        term_order = np.sort(term_ids << 40 | np.arange(len(term_ids))) & (
            (1 << 40) - 1
        )
        self._posted_text = doc_idx[term_order]
        self._posted_weight = weights[term_order]
        self._n_postings = np.where(n_postings > 1, n_postings, 0)
        self._first_posting = counts_to_offsets(self._n_postings)

    def scores(self, seed_idx: int, query_terms: int) -> np.ndarray:
        """Score every document against a query built from the seed document's highest-weighted terms."""
        seed_slice = slice(self._bounds[seed_idx], self._bounds[seed_idx + 1])
        query = self._terms[seed_slice]
        if len(query) > query_terms:
            query = query[
                np.argpartition(self._weights[seed_slice], -query_terms)[-query_terms:]
            ]
        postings = concat_ranges(self._first_posting[query], self._n_postings[query])
        return np.bincount(
            self._posted_text[postings], self._posted_weight[postings], self.size
        )


def order_by_retrieval(
    index: InvertedIndex, n_tokens: np.ndarray, window: int, query_terms: int
) -> np.ndarray:
    """Return document indices in packing order, with each seed followed by its top-scoring unused neighbours."""
    unused = np.ones(index.size, bool)
    order = []
    position = 0
    scores = np.zeros(index.size)
    for _ in range(index.size):
        best_idx = int(scores.argmax())
        order.append(best_idx)
        unused[best_idx], scores[best_idx] = False, -1
        offset = position % window
        position += n_tokens[best_idx]
        if offset == 0 or offset + n_tokens[best_idx] > window:
            scores = np.where(unused, index.scores(best_idx, query_terms), -1.0)
    return np.array(order)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    order: np.ndarray,
    window: int,
    first_sequence_id: int,
) -> list:
    """Concatenate documents in ``order`` and split at window boundaries, numbering from ``first_sequence_id``."""
    lengths = np.diff(bounds)[order]
    doc_offsets = counts_to_offsets(lengths)
    split_points = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    starts = split_points[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer(4 * split_points),
        pa.py_buffer(token_ids[concat_ranges(bounds[order], lengths)].astype("<u4")),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    sequence_idx, offset = np.divmod(starts, window)
    return [
        doc_ids.take(order[doc_idx]),
        starts - doc_offsets[doc_idx],
        np.diff(split_points),
        token_bytes,
        lengths[doc_idx],
        first_sequence_id + sequence_idx,
        offset,
    ]


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard ID, rows) from a partition sorted by shard, splitting shards that exceed ``max_bytes``."""
    slices = (
        (rows["shard"][0].as_py(), rows[chunk])
        for batch in batches
        for rows in map(batch.slice, *find_runs(batch["shard"].to_numpy()))
        for chunk in iter_chunk_slices(rows["text"])
    )
    for shard_id, parts in groupby(slices, key=lambda pair: pair[0]):
        buffer = []
        for _, part in parts:
            if sum(rows.nbytes + _ROW_BYTES * len(rows) for rows in buffer) > max_bytes:
                yield shard_id, pa.concat_batches(buffer)
                buffer = []
            buffer.append(part)
        yield shard_id, pa.concat_batches(buffer)


def _assign_shards(
    texts: DataFrame, bucket_bytes: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Range-partition documents into shards by the cumulative size of their MinHash buckets.

    A document's offset within its bucket comes from a hash of its ID and text.
    """
    bucket_offsets = counts_to_offsets(bucket_bytes)
    total_bytes = max(int(bucket_offsets[-1]), 1)
    n_shards = math.ceil(total_bytes / shard_bytes)

    def add_shard_id(batch: pa.RecordBatch) -> list:
        words = WordBatch(batch["text"], ALPHANUMERIC, lower=True)
        bucket = _cells(words, words.hashes())
        byte_offset = bucket_offsets[bucket] + batch["draw"].to_numpy() % np.maximum(
            bucket_offsets[bucket + 1] - bucket_offsets[bucket], 1
        )
        return [byte_offset // math.ceil(total_bytes / n_shards), *batch.columns]

    hashed_df = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    sharded_df = map_chunks(
        hashed_df, add_shard_id, "shard long, doc_id long, text string, draw long"
    )
    n_tasks = min(
        n_shards,
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _TASK_BYTES),
        ),
    )
    # Adjacent shards share most of their vocabulary, so each task gets consecutive shards and tokenizes each word once.
    partition_id = F.expr(f"int(shard * {n_tasks} DIV {n_shards})")
    return sharded_df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "shard", "draw"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    separator_id: int,
    window: int = 2048,
    query_terms: int = 64,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and pack into sequences, returning one row per document piece.

    Each piece covers ``length`` of the ``doc_tokens`` tokens in document ``doc_id``, beginning at ``start``, and stores
    them in ``token_ids`` as little-endian 32-bit integers. ``offset`` is its position in sequence ``sequence_id``,
    which holds at most ``window`` tokens. ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver.

    Null and empty texts produce only the separator, and long texts span multiple sequences. Every row is packed,
    including those with null or duplicate IDs. Ties between neighbours are broken by a hash of ID and text. Empty
    input produces an empty result.
    """
    if min(window, query_terms, shard_bytes) < 1:
        raise ValueError("window, query_terms and shard_bytes must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode_per_word = supports_per_word_encoding(tokenizer_json)
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)
    texts = select_id_and_text(docs)
    counters = aggregate_counters(
        texts.select("text"), _accumulate_corpus_stats, _N_TERMS + _N_CELLS + 2
    )
    doc_freqs, bucket_bytes, (n_docs, n_words) = np.split(
        counters, [_N_TERMS, _N_TERMS + _N_CELLS]
    )
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    mean_words = max(n_words, 1) / max(n_docs, 1)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordCache(tokenizer_json, encode_per_word)
        next_sequence_id = 0
        for shard_id, rows in _iter_shards(batches, 2 * shard_bytes):
            token_ids, bounds = tokenizer.encode(rows["text"])
            token_ids = np.insert(token_ids, bounds[1:], separator_id)
            bounds = bounds + np.arange(len(bounds))
            order = order_by_retrieval(
                InvertedIndex(rows["text"], idf, mean_words),
                np.diff(bounds),
                window,
                query_terms,
            )
            next_sequence_id = max(next_sequence_id, shard_id << 32)
            yield build_record_batch(
                _split_into_pieces(
                    rows["doc_id"], token_ids, bounds, order, window, next_sequence_id
                ),
                schema,
            )
            next_sequence_id += math.ceil(len(token_ids) / window)

    return _assign_shards(texts, bucket_bytes, shard_bytes).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, padding_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``length`` and ``token_ids`` padded to ``window`` tokens."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(padding_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), padded.alias("token_ids")
    )
