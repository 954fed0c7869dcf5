import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcube.llm import queries
from starcube.llm.packing import (
    TERM_BITS,
    InvertedIndex,
    assemble_sequences,
    pack_documents,
)
from starcube.llm.tokens import WordCache, supports_per_word_encoding
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x1c\x85\xa0\u1680\u2003\u3000.,'sa1é😀",
        "  ",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cache(tokenizer_file):
    return WordCache(Path(tokenizer_file).read_text(encoding="utf-8"), by_word=True)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_matches_full_text_encoding(cache, ids_of, texts):
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_detects_per_word_encoding_support(tokenizer_file):
    assert supports_per_word_encoding(Path(tokenizer_file).read_text(encoding="utf-8"))
    assert not supports_per_word_encoding(
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )


def test_scores_match_bm25():
    index = InvertedIndex(
        pa.array(["a b", "A a c d", "b", "e"]),
        np.full(1 << TERM_BITS, 2.0),
        mean_words=2,
    )
    assert index.scores(0, 64)[1:] == pytest.approx(
        [2 * 2 * 2.2 / (2 + 1.2 * 1.75), 2 * 2.2 / (1 + 1.2 * 0.625), 0]
    )


def sequence_lengths(chunks, max_length):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= max_length
    return lengths


def test_packs_all_sample_tokens_with_minimal_padding(
    spark, sample_folder, sample_rows, ids_of
):
    chunks = queries.retrieval_packing(spark, sample_folder).collect()
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in sample_rows
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(sequence_lengths(chunks, 2048))


def test_edge_cases_and_duplicates_round_trip_across_shards(
    spark, tokenizer_file, ids_of
):
    rows = (
        make_edge_case_rows()
        + [(n, random_text(n if n % 3 else "hot", 30)) for n in range(150)]
        + [(7777, random_text("same", 400))] * 500
    )
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        tokenizer_file,
        separator_id=1,
        window=512,
        shard_bytes=20_000,
    )
    chunks = packed_df.collect()
    expected = Counter()
    actual = Counter()
    bytes_by_sequence = defaultdict(bytes)
    for (doc_id, text), count in Counter(rows).items():
        expected.update(
            {
                (doc_id, position, token): count
                for position, token in enumerate([*ids_of(text), 1])
            }
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        tokens = np.frombuffer(chunk.token_ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, position, token)
            for position, token in enumerate(tokens, chunk.start)
        )
        bytes_by_sequence[chunk.sequence_id] += chunk.token_ids
    assert actual == expected
    assert (
        len(
            {
                chunk.sequence_id >> 32
                for chunk in chunks
                if chunk.doc_id in range(0, 150, 3)
            }
        )
        > 1
    )
    sequences = assemble_sequences(packed_df, padding_id=7, window=512).collect()
    assert {
        row.sequence_id: (row.length, bytes(row.token_ids)) for row in sequences
    } == {
        sequence_id: (
            length,
            bytes_by_sequence[sequence_id] + b"\7\0\0\0" * (512 - length),
        )
        for sequence_id, length in sequence_lengths(chunks, 512).items()
    }


def test_packing_groups_documents_by_topic(spark, tokenizer_file):
    rows = [
        (n, f"the {random_text(n, 6)} {random_text(f'topic {n % 10}', 10)}")
        for n in range(200)
    ]
    chunks = pack_documents(
        make_documents_df(spark, rows), tokenizer_file, separator_id=1, window=256
    ).collect()
    topics = [
        chunk.doc_id % 10
        for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    ]
    # A random ordering would have about 180 topic changes.
    assert np.count_nonzero(np.diff(topics)) < 45


def test_empty_input(spark, tokenizer_file):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file, separator_id=1
        ).collect()
        == []
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(cache, ids_of):
    # The input is deliberately invalid UTF-8.
    ids, _ = cache.encode(pa.array([b"sound \xff broken words"]).view(pa.string()))
    assert ids.tolist() == ids_of("sound \N{REPLACEMENT CHARACTER} broken words")
