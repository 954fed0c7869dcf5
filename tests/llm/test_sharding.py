import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from starcube.llm import queries
from starcube.llm.sharding import assign_shards, select_feasible_moves, write_shards
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    to_sorted_tuples,
)


def assert_balanced_and_contiguous(assignments, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / n_shards
    assert set(shard_sizes) <= set(range(n_shards))
    assert max(shard_sizes.values()) <= mean_size + max(
        0.01 * mean_size, *(row.size for row in assignments)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_folder, sample_rows
):
    assignments = queries.balanced_shards(spark, sample_folder).collect()
    texts = dict(sample_rows)
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in assignments
    ) == sorted(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_rows
    )
    shard_sizes = assert_balanced_and_contiguous(assignments, 24)
    assert len(shard_sizes) == 24 and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_oversized_duplicate_group_is_split_to_keep_shards_balanced(spark):
    rows = [
        (doc_id, random_text(doc_id if doc_id % 3 else "hot", 20))
        for doc_id in range(1200)
    ]
    assert_balanced_and_contiguous(
        assign_shards(make_documents_df(spark, rows), 8, max_rounds=2).collect(), 8
    )


def test_label_propagation_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (a, b) for a in range(1200) for b in range(a - a % 6, a) if rng.random() < 0.8
    ]
    dirty_edges = [(1, None), (None, 2), (3, 3), (4, 99_999), edges[0]]
    docs_df = make_documents_df(
        spark, [(doc_id, f"{doc_id:05}") for doc_id in range(1200)]
    )
    edges_df = spark.createDataFrame(edges + dirty_edges, "doc_id int, neighbour long")
    assignments = assign_shards(docs_df, 4, edges_df, max_rounds=4).collect()
    assert (
        min(assert_balanced_and_contiguous(assignments, 4).values()) >= 0.99 * 13 * 300
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    # A random assignment would cut about 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_selects_highest_gain_swap_between_full_shards():
    candidate_moves = pd.DataFrame(
        {
            "shard": [0, 0, 1],
            "target": [1, 1, 0],
            "gain": [0, 2, 0],
            "lot": [0, 1, 2],
            "size": 5,
        }
    )
    assert sorted(
        select_feasible_moves(candidate_moves, np.array([50, 50]), 50, 50)["lot"]
    ) == [1, 2]
    assert select_feasible_moves(candidate_moves[:2], np.array([50, 50]), 0, 54).empty


def test_edge_case_rows_are_written_to_their_assigned_slots(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assignments_df = assign_shards(docs_df, 3, max_rounds=1)
    assignments = assignments_df.collect()
    assert_balanced_and_contiguous(assignments, 3)
    assert [
        (row.size, row.text_crc32) for row in assignments if row.doc_id == 9001
    ] == [(8, 0)]
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"), rows_per_file=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df.select("doc_id", "text")) == to_sorted_tuples(
        make_edge_case_rows()
    )
    expected = [(row.doc_id, row.shard, row.slot) for row in assignments]
    assert to_sorted_tuples(
        written_df.select("doc_id", "shard", "slot")
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
