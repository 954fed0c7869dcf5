"""Approximate nearest neighbours using a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree recursively splits a group at the quantiles of a random projection until every leaf fits in one task.
An exact search runs within each leaf, and each point keeps its nearest neighbours across all trees.
The cost is proportional to the number of points times the tree depth.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.scratch import materialize
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_KEYS = ["group", "tree", "leaf"]
_SPLIT_QUANTILES = [1 / 3, 2 / 3]


def find_nearest_neighbours(
    points: DataFrame, k: int, leaf_size: int = 3_000, n_trees: int = 8
) -> DataFrame:
    """Return up to ``k`` same-group neighbours (``peer``, ``distance``) per point (``group``, ``id``, ``vector``).

    Distances are exact and Euclidean. No task searches more than ``leaf_size`` points at a time.
    """
    if leaf_size < 4 * (k + 1):
        raise ValueError("leaf_size is too small to give every point k neighbours")
    points = materialize(points.select("group", "id", "vector"), "points")
    schema = points.selectExpr(
        "group", "id", "id AS peer", "double(NULL) AS distance"
    ).schema
    candidates = (
        _assign_leaves(points, leaf_size, n_trees)
        .groupBy(*_LEAF_KEYS)
        .applyInPandas(lambda leaf: _search_leaf(leaf, k), schema)
    )
    distance_window = Window.partitionBy("group", "id").orderBy("distance", "peer")
    return (
        candidates.repartition("group", "id")
        .groupBy("group", "id", "peer")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= k)
        .drop("place")
    )


def _assign_leaves(points: DataFrame, leaf_size: int, n_trees: int) -> DataFrame:
    n_dimensions = points.agg(F.max(F.size("vector"))).first()[0] or 1
    assignments = points.selectExpr(
        "*", f"explode(sequence(0, {n_trees - 1})) AS tree", "0L AS leaf"
    )
    for level in itertools.count():
        assignments = assignments.withColumn(
            "height", _project_onto_direction(level, n_trees, n_dimensions)
        )
        oversized_leaves = materialize(
            assignments.groupBy(*_LEAF_KEYS)
            .agg(
                F.count("*").alias("n"),
                F.percentile_approx("height", _SPLIT_QUANTILES, 200).alias("cuts"),
            )
            .where(F.col("n") > leaf_size)
        )
        if oversized_leaves.isEmpty():
            break
        branch = "size(filter(coalesce(cuts, array()), cut -> height > cut))"
        assignments = materialize(
            assignments.join(oversized_leaves, _LEAF_KEYS, "left").selectExpr(
                *points.columns,
                "tree",
                f"leaf * {len(_SPLIT_QUANTILES) + 1} + {branch} AS leaf",
            )
        )
    return assignments.drop("height")


def _project_onto_direction(level: int, n_trees: int, n_dimensions: int) -> Column:
    """Project each point onto its tree's random direction for this level. Successive directions are orthogonal."""
    rotation_index, axis = divmod(level, n_dimensions)
    directions = []
    for tree in range(n_trees):
        rotation, _ = np.linalg.qr(
            np.random.default_rng([tree, rotation_index]).normal(
                size=(n_dimensions, n_dimensions)
            )
        )
        directions.append(rotation[:, axis].tolist())
    products = F.zip_with(
        "vector", F.get(F.lit(directions), "tree"), lambda value, weight: value * weight
    )
    # Jitter breaks ties so that many identical points can be split. Each leaf still has neighbours at distance zero.
    jitter = F.expr(f"hash(id, tree, {level}) * 1e-19")
    return F.aggregate(products, jitter, lambda acc, x: acc + x)


def _search_leaf(leaf: pd.DataFrame, k: int) -> pd.DataFrame:
    vectors = np.stack(leaf["vector"])
    k = min(k, len(leaf) - 1)
    centred = vectors - vectors.mean(axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    neighbour_indices = np.argpartition(distance_scores, k, axis=1)[:, :k].ravel()
    query_indices = np.repeat(np.arange(len(leaf)), k)
    ids = leaf["id"].to_numpy()
    return pd.DataFrame(
        {
            "group": leaf["group"].to_numpy()[query_indices],
            "id": ids[query_indices],
            "peer": ids[neighbour_indices],
            "distance": np.linalg.norm(
                vectors[query_indices] - vectors[neighbour_indices], axis=1
            ),
        }
    )
