"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starcube.llm.arrays import counts_to_offsets
from starcube.llm.batches import iter_chunk_slices
from starcube.llm.words import to_utf8_buffer
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 128

# Lookup table by byte value: true if a character starting with that byte cannot be Unicode whitespace.
_IS_DEFINITELY_NON_WHITESPACE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is byte-level and never uses context across ``WordCache`` split points."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[^!-~]|[.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


class WordCache:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    With ``by_word``, texts are split before a word's leading space and between a letter and a period or comma.
    Otherwise they are encoded whole.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and data:
            byte_values = np.frombuffer(data, np.uint8)
            is_non_whitespace, is_letter = (
                np.frombuffer(data.translate(table), bool)
                for table in (_IS_DEFINITELY_NON_WHITESPACE, _ASCII_LETTER)
            )
            is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & is_non_whitespace[1:]
            is_boundary[1:-1] |= is_letter[:-1] & (
                (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_between(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(boundaries.tolist())
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return counts_to_offsets(list(map(len, ids))), np.fromiter(
            chain.from_iterable(ids), np.uint32
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. Space-prefixed words are encoded together, then split by token byte lengths."""
        data, offsets = to_utf8_buffer(words)
        if self._by_word:
            byte_values = np.frombuffer(data + bytes(2), np.uint8)
            can_merge = (byte_values[offsets] == ord(" ")) & np.frombuffer(
                _IS_DEFINITELY_NON_WHITESPACE, bool
            )[byte_values[offsets + 1]]
            can_merge &= np.diff(offsets, append=0) > 1
            can_merge[::_WORDS_PER_CALL] = False
            _, ids = self._ids_between(data, offsets[~can_merge])
            token_offsets = counts_to_offsets(self._token_bytes[ids])
            # The byte counts differ only if the text is not valid UTF-8.
            if token_offsets[-1] == len(data):
                return pa.LargeListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets), ids
                )
        return pa.LargeListArray.from_arrays(*self._ids_between(data, offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        data, offsets = to_utf8_buffer(texts)
        boundaries = self._cuts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._tokenize(uncached[chunk])
                    for chunk in iter_chunk_slices(uncached)
                ),
            ]
        )
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        # Growing the cache copies it, and Arrow's allocator would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
