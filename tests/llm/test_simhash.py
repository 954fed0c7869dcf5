import random
from itertools import pairwise, product

import numpy as np
import pytest

from starcube.llm import queries
from starcube.llm.components import connected_components
from starcube.llm.hamming import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    build_hamming_edges,
)
from starcube.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.brute_force import components, hamming_components, simhash_groups
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    to_sorted_tuples,
)


def test_thresholds_minimize_cost_under_the_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 4, 50)).cumsum(axis=1)
    valid_choices = [
        choice for choice in product(range(-1, 3), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for code_idx, thresholds in enumerate(allocate_thresholds(costs, 4).T):
        assert tuple(thresholds) == min(
            valid_choices,
            key=lambda choice: costs[range(3), np.add(choice, 1), code_idx].sum(),
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2000, 64))
    bits[:1500, ::4] = bits[:1500, :1]
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4)) and sorted(
        np.concatenate(partitions)
    ) == list(range(64))


def test_partition_count_decreases_as_code_count_grows():
    assert [choose_partition_count(n, 4) for n in (10**4, 10**7, 10**10)] == [4, 3, 2]


@pytest.mark.parametrize(
    ("distance", "n_partitions", "tile_rows"),
    [(4, 2, 1 << 16), (4, 3, 100), (7, None, 200)],
)
def test_hamming_edges_preserve_connectivity_in_dense_clusters(
    spark, distance, n_partitions, tile_rows
):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(200)]
    codes = {
        (
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
        )
        - 2**63
        for centre in centres * 3 + centres[:1] * 400
    }
    codes_df = spark.createDataFrame([(code,) for code in codes], "code long")
    edges = build_hamming_edges(
        codes_df, distance, n_partitions=n_partitions, tile_rows=tile_rows
    ).collect()
    assert components(codes, edges) == hamming_components(codes, distance)


def test_connected_components_of_chain_and_star_graphs_spanning_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    chain = random.Random(8).sample(range(60), 60)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 160)), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(expected.items())


def test_sample_matches_brute_force(spark, sample_folder, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in simhash_groups(sample_rows)
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_folder)
    ) == to_sorted_tuples(expected)


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = [
        (n, f"{random_text('base', 600)} {random_text(n, n % 20)}") for n in range(60)
    ] + [(None, "alone"), *make_edge_case_rows()]
    groups = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert to_sorted_tuples(actual) == to_sorted_tuples(simhash_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, "a b c"),
        (1, "same id"),
        (4, None),
        (None, "alone"),
        (None, "also alone"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (1, "a b c"),
            (1, "A b c"),
            (2, "A\nB  c"),
            (None, "a b c"),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = [
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs_df.columns and to_sorted_tuples(
        actual
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
