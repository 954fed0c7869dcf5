"""Vectorized word splitting and hashing on Arrow buffers, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from starcube.llm.arrays import (
    splitmix64,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Lookup tables by byte value: true if the byte is part of a word. This includes all bytes of non-ASCII characters.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

MAX_RUN_LENGTH = 256
_VECTORIZED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive hashes into an n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= _GOLDEN_RATIO
    return ngram_hashes


class Fingerprints(NamedTuple):
    """Runs of consecutive windows that share the same minimum n-gram hash."""

    text: np.ndarray
    first_word: np.ndarray
    n_windows: np.ndarray
    value: np.ndarray


class WordBatch:
    """Word spans indexed across a batch of texts. Text ``i`` contains words ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, *, lower: bool = False
    ):
        self.written, self.offsets = to_utf8_buffer(texts)
        self.data = self.written.lower() if lower else self.written
        in_word = np.frombuffer(b"\0" + self.data.translate(alphabet) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(prefixes + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORIZED_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(counts), concat_ranges(self.bounds[:-1], counts)

    def winnow(self, hashes: np.ndarray, width: int) -> Fingerprints:
        """Fingerprint each window of ``width`` words by its minimum n-gram hash, where n is half the width.

        Identical windows get the same fingerprint regardless of position. A run has at most ``MAX_RUN_LENGTH`` windows.
        """
        ngram_size = (width + 1) // 2
        min_hashes = hash_ngrams(hashes, ngram_size)
        for _ in range(width - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        text_ids, first_word = self.windows(width)
        min_hashes = min_hashes[first_word]
        starts, lengths = find_runs(text_ids, min_hashes, first_word // MAX_RUN_LENGTH)
        return Fingerprints(
            text_ids[starts],
            first_word[starts],
            lengths,
            splitmix64(min_hashes[starts]).view(np.int64),
        )

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` words from word index ``start``, joined by single spaces."""
        spans = map(
            slice,
            self.starts[start : start + count].tolist(),
            self.ends[start : start + count].tolist(),
        )
        return b" ".join(map(self.data.__getitem__, spans))
