"""Compute the connected components of a graph from a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.frames import materialize, with_group_minimum
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Task-local union-find that reduces any number of edges to a forest with fewer edges than nodes."""

    def __init__(self, *nodes: np.ndarray):
        self.nodes = np.unique(np.concatenate(nodes))
        self.root = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = np.searchsorted(self.nodes, left)
        right = np.searchsorted(self.nodes, right)
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its tree."""
        roots = self.nodes[self.root]
        is_leaf = roots != self.nodes
        return pa.record_batch({"node": self.nodes[is_leaf], "root": roots[is_leaf]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = batch["node"].to_numpy(), batch["root"].to_numpy()
        union_find = UnionFind(*endpoints)
        union_find.link(*endpoints)
        yield union_find.stars()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    neighbours = with_group_minimum(
        _symmetrize_edges(links), ["centre"], "neighbour", "smallest"
    )
    return neighbours.where("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_minimum(links, ["node"], "root", "smallest")
    return smaller_neighbours.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    bounds = (
        _symmetrize_edges(links)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
    )
    return bounds.where("low < centre AND low < high").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    ``links`` is an edge list with the same two columns, in either direction and without nulls. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star. Each batch of edges is
    contracted locally within its task, which eliminates most iterations.
    """
    step, next_step = _large_star, _small_star
    links = materialize(links.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA))
    while not _has_converged(links):
        links = materialize(step(links).mapInArrow(_contract_edges, EDGE_SCHEMA))
        step, next_step = next_step, step
    return links.distinct()
