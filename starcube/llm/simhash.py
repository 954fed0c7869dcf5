"""Near-duplicate detection by SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.arrays import counts_to_group_ids
from starcube.llm.batches import apply_text_udf
from starcube.llm.components import connected_components
from starcube.llm.frames import (
    document_join_condition,
    materialize,
    settled,
    text_key,
    select_id_and_text,
    with_group_minimum,
)
from starcube.llm.hamming import build_hamming_edges
from starcube.operators.skew import salted_join
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _hash_shingles(text or b"", shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_shingles = np.array([len(text_hashes) for text_hashes in hashes])
    histogram_offsets = 256 * counts_to_group_ids(n_shingles)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits that are set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    Returns zero for a null text or one with no words.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


@settled
def _component_ids(prints: DataFrame, max_distance: int) -> DataFrame:
    codes = materialize(
        prints.groupBy(F.col("fingerprint").alias("code")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    roots = connected_components(
        build_hamming_edges(codes.select("code"), max_distance)
    )
    with_roots = codes.join(roots, F.col("code") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "code")
    )
    components = with_group_minimum(with_roots, ["root"], "first_id", "component_id")
    return components.selectExpr(
        "code AS fingerprint", "root AS group_key", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``group_key`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and ``group_key`` is its smallest fingerprint. Fingerprints are deduplicated before the
    search, and no text is shuffled.

    Texts are never truncated. Null and empty texts have fingerprint zero and are linked as usual. Duplicate rows
    produce duplicate results. A row with a null id joins its group but does not determine ``component_id``, which is
    null if no member has an id. Empty input produces empty output.
    """
    text = F.col("text")
    columns = text_key(text).alias("text_key"), fingerprint(text, shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(select_id_and_text(docs).select("doc_id", *columns))
    grouped = salted_join(
        fingerprints,
        _component_ids(fingerprints, max_distance),
        ["fingerprint"],
        "doc_id",
    )
    return grouped.select(
        "doc_id", "text_key", "fingerprint", "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, with all columns."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    candidates = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical = candidates.groupBy("group_key", "doc_id").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("n")
    )
    keep_keys = materialize(canonical.drop("group_key"))
    rows = docs.join(
        keep_keys, document_join_condition(docs, keep_keys), "left_semi"
    ).select(F.struct("*").alias("row"))
    if not keep_keys.where("n > 1").isEmpty():
        dedup_window = Window.partitionBy(
            "row.doc_id", text_key(F.col("row.text"))
        ).orderBy(F.to_json("row"))
        rows = rows.withColumn("copy", F.row_number().over(dedup_window)).where(
            "copy = 1"
        )
    return rows.select("row.*")
