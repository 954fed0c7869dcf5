"""Transitive closure of a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.skew import salted_join
from starcube.scratch import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return each ``node``, ``ancestor`` and ``depth``, given edges from a ``node`` to at most one ``parent``.

    Each iteration doubles the depth covered, so a chain of a thousand nodes takes ten iterations.
    A node is never its own ancestor, and a cycle yields each pair once. The join is salted to handle skewed parents.
    """
    paths = materialize(
        edges.where("node <> parent").selectExpr(
            "node", "parent AS ancestor", "1 AS depth"
        ),
        "paths",
    )
    max_depth = 1
    while not (frontier := paths.where(F.col("depth") == max_depth)).isEmpty():
        suffixes = paths.selectExpr(
            "node AS via", "ancestor", f"depth + {max_depth} AS depth"
        )
        extended = salted_join(
            frontier.selectExpr("node", "ancestor AS via"), suffixes, ["via"], "node"
        ).drop("via")
        shortest = (
            paths.unionByName(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("depth").alias("depth"))
        )
        paths = materialize(shortest.where("node <> ancestor"), "paths")
        max_depth *= 2
    return paths
