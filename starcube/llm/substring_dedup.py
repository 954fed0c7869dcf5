"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

1. Use winnowed seeds to find candidate ranges that may occur in another document. Only these can be part of a factor.
2. Split the candidate ranges into blocks and index every window of every block.
3. Use the index to pair each block with the blocks of earlier documents that contain its windows.
4. Greedily factorize the block against each of those, word by word. The long factors are its duplicate spans.

Hashes only select candidates for comparison, so a collision never removes a word. In steps 1 and 3, each task resolves
duplicates within its chunk and shuffles one document per hash, so even a passage in a third of all texts does not
create a hot key. In step 4, the block those texts duplicate is replicated to every task to distribute the parsing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.arrays import splitmix64, find_runs
from starcube.llm.batches import map_chunks
from starcube.llm.frames import (
    materialize,
    settled,
    text_key,
    select_id_and_text,
    salt_hot_keys,
)
from starcube.llm.words import WordBatch, hash_ngrams
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def factorize(
    block: bytes, base: bytes, min_words: int, starts: range
) -> Iterator[tuple[int, int, int]]:
    """Yield (first word, end, first word in ``base``) for each greedy factor of ``block`` that begins in ``starts``.

    Both inputs are words joined by single spaces. A factor is the longest run of at least ``min_words`` words that
    also occurs in ``base``. Standard greedy parsing would resume at the factor's end and miss matches spanning that
    boundary, so parsing resumes at the first window that crosses it.
    """
    block, base = b" " + block + b" ", b" " + base + b" "
    spaces = np.flatnonzero(np.frombuffer(block, np.uint8) == ord(" ")).tolist()

    def find_in_base(first: int, end: int) -> int:
        return base.find(block[spaces[first] : spaces[end] + 1])

    first = starts.start
    while first < min(starts.stop, len(spaces) - min_words):
        if find_in_base(first, first + min_words) < 0:
            first += 1
            continue
        end = (
            bisect_left(
                range(len(spaces)),
                True,
                first + min_words + 1,
                key=lambda end: find_in_base(first, end) < 0,
            )
            - 1
        )
        yield first, end, base.count(b" ", 0, find_in_base(first, end))
        first = end - min_words + 1


def _merge_spans(
    spans: pa.ListArray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans and return (text index, first word, end) arrays, using batch-level word indices."""
    text_idx, flat = spans.value_parent_indices().to_numpy(), spans.flatten()
    first, end = (
        words.bounds[text_idx]
        + np.minimum(flat.field(n).to_numpy(), words.counts[text_idx])
        for n in (0, 1)
    )
    order = np.lexsort((first, text_idx))
    text_idx, first, end = (
        text_idx[order],
        first[order],
        np.maximum.accumulate(end[order]),
    )
    starts, lengths = find_runs(text_idx, np.cumsum(first > np.roll(end, 1)))
    return text_idx[starts], first[starts], end[starts + lengths - 1]


def _extract_seeds(batch: pa.RecordBatch, min_words: int) -> list:
    """Return one row per text and seed, with the range of windows that selected the seed."""
    words = WordBatch(batch["text"])
    fingerprints = words.winnow(words.hashes(), min_words)
    order = np.argsort(fingerprints.value, kind="stable")
    text_idx, first, n_windows, seed = (column[order] for column in fingerprints)
    first = first - words.bounds[text_idx]
    starts, lengths = find_runs(seed, text_idx)
    seed, text_idx, first, end = (
        seed[starts],
        text_idx[starts],
        first[starts],
        (first + n_windows)[starts + lengths - 1],
    )
    seed_starts, n_texts = find_runs(seed)
    is_representative = np.zeros(len(seed), bool)
    is_representative[seed_starts] = True
    return [
        seed,
        batch["doc_id"].to_numpy()[text_idx],
        first,
        end,
        np.repeat(n_texts > 1, n_texts),
        is_representative,
    ]


@settled
def _shared_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's window ranges whose seed also occurs in another document."""
    schema = "seed long, doc_id long, first int, end int, shared boolean, leads boolean"
    seeds = materialize(
        map_chunks(texts, lambda batch: _extract_seeds(batch, min_words), schema)
    )
    representatives = seeds.where("leads").withColumn(
        "n_chunks", F.count("*").over(Window.partitionBy("seed"))
    )
    shared = seeds.where("shared").unionByName(
        representatives.where("n_chunks > 1").drop("n_chunks")
    )
    return (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    )


def _split_into_blocks(
    batch: pa.RecordBatch, min_words: int, block_windows: int
) -> list:
    """Split candidate ranges into blocks that overlap so every window is fully contained in one block."""
    words = WordBatch(batch["text"])
    text_indices, starts, block_texts = [], [], []
    for text_idx, first, end in zip(*_merge_spans(batch["spans"], words), strict=True):
        end = min(end, words.bounds[text_idx + 1] - min_words + 1)
        for start in range(first, end, block_windows):
            last = min(start + block_windows, end) + min_words - 2
            text_indices.append(text_idx)
            starts.append(start - words.bounds[text_idx])
            block_texts.append(
                b" ".join(words.data[words.starts[start] : words.ends[last]].split())
            )
    row_indices = np.array(text_indices, np.int64)
    return [
        batch["doc_id"].take(row_indices),
        batch["text_key"].take(row_indices),
        starts,
        block_texts,
    ]


def _build_index_entries(batch: pa.RecordBatch, min_words: int) -> list:
    """Return one row per window not seen in an earlier document of the chunk, and one per matching block pair in it."""
    batch = batch.sort_by("doc_id")
    doc_id = batch["doc_id"].to_numpy()
    start = batch["start"].to_numpy()
    words = WordBatch(batch["text"])
    block, first_word = words.windows(min_words)
    key = hash_ngrams(words.hashes(), min_words)[first_word]
    offset = first_word - words.bounds[block]
    _, first_occurrence, inverse = np.unique(
        key, return_index=True, return_inverse=True
    )
    base = block[first_occurrence][inverse]
    is_duplicate = doc_id[base] < doc_id[block]
    new_idx = np.flatnonzero(~is_duplicate)
    duplicate_idx = np.flatnonzero(is_duplicate)
    starts, lengths = find_runs(block[duplicate_idx], base[duplicate_idx])
    first = np.append(new_idx, duplicate_idx[starts])
    last = np.append(new_idx, duplicate_idx[starts + lengths - 1])
    # Matched pairs need no lookup, so rehash their keys to spread them across shuffle partitions.
    key[duplicate_idx] = splitmix64(
        key[duplicate_idx] + doc_id[block[duplicate_idx]].view(np.uint64)
    )
    base_cols = [
        pa.array(column[base[first]], mask=~is_duplicate[first])
        for column in (doc_id, start)
    ]
    return [
        key[first].view(np.int64),
        doc_id[block[first]],
        start[block[first]],
        offset[first],
        offset[last],
        *base_cols,
    ]


def _find_block_pairs(blocks: DataFrame, min_words: int) -> DataFrame:
    """Pair each block with an earlier block for each duplicated window, and return the window range of each pair."""
    schema = "key long, doc_id long, start int, first int, last int, base_id long, base_start int"
    entries = map_chunks(
        blocks.drop("text_key"),
        lambda batch: _build_index_entries(batch, min_words),
        schema,
    )
    key_window = (
        Window.partitionBy("key")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    paired = entries.withColumns(
        {
            "base_id": F.coalesce("base_id", F.first("doc_id").over(key_window)),
            "base_start": F.coalesce("base_start", F.first("start").over(key_window)),
        }
    )
    pairs = paired.where("base_id < doc_id").groupBy(
        "doc_id", "start", "base_id", "base_start"
    )
    return pairs.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _join_block_texts(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each pair to the text of its block (``text``) and of its base block (``base``)."""
    base_key = ["base_id", "base_start"]
    pairs = materialize(salt_hot_keys(pairs, base_key, "doc_id"))
    bases = blocks.selectExpr(
        "doc_id AS base_id", "start AS base_start", "text AS base"
    )
    salted_bases = pairs.select(*base_key, "salt").distinct().join(bases, base_key)
    return pairs.join(blocks, ["doc_id", "start"]).join(
        salted_bases, [*base_key, "salt"]
    )


def _factorize_batch(batch: pa.RecordBatch, min_words: int) -> np.ndarray:
    factors = []
    for pair in batch.to_pylist():
        for first, end, base_offset in factorize(
            pair["text"],
            pair["base"],
            min_words,
            range(pair["first"], pair["last"] + 1),
        ):
            span = (pair["start"] + first, pair["start"] + end)
            source = (pair["base_id"], pair["base_start"] + base_offset)
            factors.append((pair["doc_id"], pair["text_key"], *span, *source))
    return np.array(factors, np.int64).reshape(-1, 6).T


@settled
def duplicate_factors(
    docs: DataFrame, *, min_words: int = 13, block_windows: int = 512
) -> DataFrame:
    """Return word spans that together cover every window of ``min_words`` words also found in a smaller ``doc_id``.

    Each row maps words [``first_word``, ``end_word``) of the text (``doc_id``, ``text_key``) to a match in document
    ``source_id`` starting at ``source_word``. Factors may overlap. Their union is deterministic, but which of several
    earlier documents they reference depends on the input partitioning.
    """
    if min(min_words, block_windows) < 1:
        raise ValueError("min_words and block_windows must be positive")
    texts = select_id_and_text(docs).dropna()
    candidates = texts.join(_shared_stretches(texts, min_words), "doc_id").withColumn(
        "text_key", text_key(F.col("text"))
    )
    blocks = materialize(
        map_chunks(
            candidates.dropDuplicates(["doc_id", "text_key"]),
            lambda batch: _split_into_blocks(batch, min_words, block_windows),
            "doc_id long, text_key long, start int, text binary",
        )
    )
    return map_chunks(
        _join_block_texts(_find_block_pairs(blocks, min_words), blocks),
        lambda batch: _factorize_batch(batch, min_words),
        "doc_id long, text_key long, first_word long, end_word long, source_id long, source_word long",
    )


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = WordBatch(batch["text"])
    text_idx, first, end = _merge_spans(batch["spans"], words)
    # Remove each span with its trailing whitespace, up to the next word or the end of the text.
    byte_starts = words.starts[first]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.offsets[text_idx + 1]
    )
    remaining = b"".join(
        words.data[a:b]
        for a, b in zip([0, *byte_ends], [*byte_starts, len(words.data)], strict=True)
    )
    n_removed, n_bytes = (
        np.bincount(text_idx, n, len(batch)).astype(np.int64)
        for n in (end - first, byte_ends - byte_starts)
    )
    offsets = words.offsets - np.append(0, np.cumsum(n_bytes))
    validity_bitmap = np.packbits(
        batch["text"].is_valid().to_numpy(zero_copy_only=False), bitorder="little"
    )
    texts = pa.LargeStringArray.from_buffers(
        len(batch), *map(pa.py_buffer, (offsets, remaining, validity_bitmap))
    )
    return [batch["doc_id"], texts, words.counts, n_removed]


def remove_duplicate_spans(
    docs: DataFrame, *, min_words: int = 13, block_windows: int = 512
) -> DataFrame:
    """Remove each row's ``duplicate_factors`` and return ``doc_id``, ``text``, original ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared exactly; the remaining text keeps its formatting. Repeats within
    one id are not removed, so duplicate rows get the same result. Null texts stay null and, like empty texts, have no
    words. Rows with a null id have no ordering relative to other rows and are left unchanged. Long texts are parsed
    block by block. Empty input produces empty output.
    """
    factors = duplicate_factors(docs, min_words=min_words, block_windows=block_windows)
    spans = factors.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("spans")
    )
    texts = select_id_and_text(docs).withColumn("text_key", text_key(F.col("text")))
    with_spans = texts.join(spans, ["doc_id", "text_key"], "left")
    return map_chunks(
        with_spans,
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long",
    )
