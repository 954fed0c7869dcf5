"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.operators.clustering import assign_clusters
from starcube.operators.counting import count_distinct_ids_by_bucket
from starcube.operators.hierarchy import find_ancestors
from starcube.operators.history import build_version_history
from starcube.operators.neighbours import find_nearest_neighbours
from starcube.operators.ordered import (
    bottom_k,
    exact_median,
    rank_first_k,
    rank_descending,
    top_k,
)
from starcube.operators.skew import salted_join
from starcube.operators.upsert import upsert
from tests.comparison import sort_rows, collect_sorted


@pytest.mark.parametrize("updated", [None, ["a"], []])
def test_upsert_matches_row_by_row_merge(spark, updated):
    rng = random.Random(2)
    target_rows = [(key, "old", key) for key in range(0, 40, 2)]
    source_rows = [
        (rng.randrange(30), rng.choice([None, "x", "y"]), rng.choice([None, 1]), n)
        for n in range(200)
    ]
    expected = {key: {"a": a, "b": b} for key, a, b in target_rows}
    for key, a, b, _ in source_rows:
        values = {"a": a, "b": b}
        updates = (
            values if updated is None else {name: values[name] for name in updated}
        )
        expected.setdefault(key, values).update(updates)

    schema = "key int, a string, b int"
    source_df = spark.createDataFrame(
        rng.sample(source_rows * 2, 400), f"{schema}, n int"
    )
    merged_df = upsert(
        spark.createDataFrame(target_rows, schema), source_df, ["key"], ["n"], updated
    )
    assert collect_sorted(merged_df) == sort_rows(
        (key, *values.values()) for key, values in expected.items()
    )


def test_upsert_rejects_updates_to_key_columns(spark):
    df = spark.sql("SELECT 1 AS key, 2 AS value")
    with pytest.raises(ValueError, match="non-key columns"):
        upsert(df, df, ["key"], ["value"], update_columns=["key"])


def test_bucket_counts_sum_to_distinct_id_count(spark):
    groups = {
        "dense": list(range(-130, 130)),
        "extreme": [-(2**63), -1, 63, 64, 2**63 - 1],
        "copies": [7] * 50,
    }
    df = spark.createDataFrame(
        [(g, n) for g in groups for n in groups[g] * 2], "g string, id bigint"
    )
    assert collect_sorted(
        count_distinct_ids_by_bucket(df, ["g"], "id", "n").groupBy("g").sum("n")
    ) == sort_rows((g, len(set(ids))) for g, ids in groups.items())


def test_ranking_treats_null_as_largest_and_breaks_ties_by_name(spark):
    totals_df = spark.sql(
        "VALUES ('d', 1), ('c', 5), ('b', 5), ('a', NULL) AS totals(name, total)"
    )
    assert [
        row.name for row in top_k(totals_df, "total", 2, ties=["name"]).collect()
    ] == ["a", "b"]
    assert [
        row.name for row in bottom_k(totals_df, "total", 2, ties=["name"]).collect()
    ] == ["d", "b"]
    assert collect_sorted(
        rank_first_k(totals_df.dropna(), [F.negative("total"), "name"], 2)
    ) == [("b", 5, 1), ("c", 5, 2)]


def test_ranks_and_medians_are_exact_across_value_buckets(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randint(-5_000_000, 5_000_000)) / 100 for _ in range(40)]
    groups = {size: rng.choices(values, k=size) for size in (1, 2, 3, 4, 101, 300)}
    df = spark.createDataFrame(
        [(g, value) for g in groups for value in groups[g]],
        "g int, value decimal(12,2)",
    )

    assert collect_sorted(exact_median(df, ["g"], "value", "m")) == [
        (g, g, statistics.median(groups[g])) for g in groups
    ]
    expected_ranks = (
        (g, value, 1 + sum(other > value for other in groups[g]))
        for g in groups
        for value in groups[g]
    )
    assert collect_sorted(rank_descending(df, ["g"], "value", "rank")) == sort_rows(
        expected_ranks
    )


@pytest.mark.parametrize("rows_per_task", [None, 60])
def test_version_history_matches_reference_with_and_without_hot_key_splitting(
    spark, rows_per_task
):
    rng = random.Random(4)
    keys = rng.choices(["hot"] * 6 + ["steady"] * 3 + list("abcd"), k=600)
    states = [
        (key, n, 1 if key == "steady" else rng.choice([None, 1, 1]), n)
        for n, key in enumerate(keys)
    ]
    expected = defaultdict(list)
    for key, _, value, valid_from in states:
        versions = expected[key]
        if not versions or versions[-1][2] != value:
            if versions:
                versions[-1][4] = valid_from
            versions.append([key, len(versions) + 1, value, valid_from, None])

    duplicates = [states[7]] * 300
    df = spark.createDataFrame(
        rng.sample(states + duplicates, 900),
        "key string, n int, value int, valid_from int",
    )
    history_df = build_version_history(df, ["key"], ["n"], ["value"], rows_per_task)
    assert collect_sorted(history_df) == sort_rows(
        tuple(version) for versions in expected.values() for version in versions
    )


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 40)}
    cycle_with_tail = {100 + node: 100 + (node + 1) % 5 for node in range(5)} | {
        105: 100,
        106: 105,
    }
    parents = chain | cycle_with_tail | {200: 200, 201: 200, 300: None}
    expected = []
    for node in parents:
        path = [node]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, depth) for depth, ancestor in enumerate(path) if depth
        ]
    assert collect_sorted(
        find_ancestors(spark.createDataFrame(parents.items(), "node int, parent int"))
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_key_across_partitions(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr("id div 2 AS key", "id AS value")
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "id", how)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert collect_sorted(joined, "key", "id", "value") == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in collect_sorted(joined, "key", "task")
        if key == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def create_points_df(spark, groups):
    points = [
        (name, n, vector.tolist())
        for name, vectors in groups.items()
        for n, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(points, "group string, id int, vector array<double>")


def test_nearest_neighbours_recall_when_groups_exceed_leaf_size(spark):
    groups = {
        "spread": np.random.default_rng(5).dirichlet(np.ones(8), 3_000),
        "identical": np.full((700, 8), 0.125),
        "few": np.eye(8)[:3],
        "alone": np.eye(8)[:1],
    }
    actual = defaultdict(dict)
    for group, point_id, neighbour_id, distance in find_nearest_neighbours(
        create_points_df(spark, groups), k=5, leaf_size=300
    ).collect():
        actual[group, point_id][neighbour_id] = distance

    for group, vectors in groups.items():
        hits = []
        for point_id, vector in enumerate(vectors):
            distances, neighbours = (
                np.linalg.norm(vectors - vector, axis=1),
                actual[group, point_id],
            )
            assert point_id not in neighbours and len(neighbours) == min(
                5, len(vectors) - 1
            )
            assert list(neighbours.values()) == pytest.approx(
                distances[list(neighbours)]
            )
            hits += [
                distance <= np.sort(distances)[:6][-1] + 1e-12
                for distance in neighbours.values()
            ]
        assert sum(hits) >= 0.9 * len(hits)


def test_assign_clusters_recovers_well_separated_imbalanced_clusters(spark):
    sizes = [900, 60, 5, 1]
    true_labels = np.repeat(np.arange(4), sizes)
    vectors = np.eye(4)[true_labels] + np.random.default_rng(6).normal(
        scale=0.001, size=(len(true_labels), 4)
    )
    clustered_df = assign_clusters(create_points_df(spark, {"all": vectors}), 4)
    _, clusters, distances = zip(
        *collect_sorted(clustered_df, "id", "cluster_id", "centre_distance")
    )

    assert len(set(clusters)) == len(set(zip(clusters, true_labels))) == 4
    centroids = np.array(
        [vectors[true_labels == label].mean(axis=0) for label in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids[true_labels], axis=1)
    )


def test_identical_points_share_a_cluster_even_if_other_clusters_are_empty(spark):
    clustered_df = assign_clusters(
        create_points_df(spark, {"all": np.eye(2)[[0, 0, 0, 1, 1]]}), 4
    )
    assert sorted(
        count for _, count in clustered_df.groupBy("cluster_id").count().collect()
    ) == [2, 3]
