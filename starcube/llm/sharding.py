"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are first distributed evenly. Each round joins them to their neighbours' shards and proposes moving
each to the shard with the most neighbours. Moves are accepted in descending order of gain, subject to shard capacity.
Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.frames import (
    document_join_condition,
    materialize,
    text_key,
    text_or_empty,
    select_id_and_text,
    with_group_minimum,
    with_prefix_sum,
)
from starcube.operators.skew import salted_join

RECORD_OVERHEAD = 8
MAX_SHARDS = 1024
_GAIN_CLASSES = 4
_MAX_MOVE_GROUPS = 100_000
_MOVE_GROUP_KEYS = ["shard", "target", "gain", "lot"]


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``text_crc32`` and stored ``size`` for every row. Null texts count as empty."""
    return select_id_and_text(docs).select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
    )


def link_exact_duplicates(doc_stats: DataFrame, shard_bytes: float) -> DataFrame:
    """Return links (``doc_id``, ``neighbour``) from each exact duplicate to the smallest id in its group.

    A group too large for one shard is split into subgroups of about a quarter shard, so each can be co-located.
    """
    group_key = F.when(F.col("size") > RECORD_OVERHEAD, F.col("text_key")).otherwise(0)
    rows = doc_stats.select("doc_id", "size", group_key.alias("text")).dropna()
    groups = (
        rows.groupBy("text")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .where("n > 1")
    )
    n_parts = F.when(
        F.col("bytes") > shard_bytes, F.ceil(4 * F.col("bytes") / shard_bytes)
    ).otherwise(1)
    duplicates = salted_join(rows, groups, ["text"], "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), n_parts)
    )
    return with_group_minimum(
        materialize(duplicates), ["text", "part"], "doc_id", "neighbour"
    ).select("doc_id", "neighbour")


def _get_shard_loads(assignments: DataFrame, n_shards: int) -> np.ndarray:
    loads = np.zeros(n_shards)
    for shard, size in assignments.groupBy("shard").sum("size").take(n_shards):
        loads[shard] = size
    return loads


def _fill_shards(rows: DataFrame, total_bytes: float, loads: np.ndarray) -> DataFrame:
    """Assign rows totalling ``total_bytes`` in ``draw`` order, equalizing the least loaded shards (water-filling)."""
    target_load = (
        (np.sort(loads).cumsum() + total_bytes) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = F.lit(np.maximum(target_load - loads, 0).cumsum()[:-1].tolist()).cast(
        "array<double>"
    )
    with_offsets = with_prefix_sum(rows, [], "draw", F.col("size"), "before")
    midpoint = F.col("before") + F.col("size") / 2
    return materialize(
        with_offsets.withColumn(
            "shard", F.size(F.filter(bounds, lambda b: b <= midpoint))
        ).drop("before")
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, round_no: int, n_buckets: int
) -> DataFrame:
    """Return each node with a ``cut`` edge flag and, if a move has positive gain, its ``target`` and move group.

    Rounds alternate between following neighbours with smaller and larger ids, so that pairs do not just swap shards.
    """
    labels = nodes.selectExpr("doc_id AS neighbour", "shard")
    is_eligible = F.expr("neighbour > doc_id" if round_no % 2 else "neighbour < doc_id")
    votes = salted_join(edges, labels, ["neighbour"], "doc_id").groupBy(
        "doc_id", "shard"
    )
    votes = votes.agg(F.count("*").alias("n"), F.bool_or(is_eligible).alias("open"))
    vote = F.struct(
        "n",
        F.xxhash64("doc_id", "shard", F.lit(round_no)).alias("tie"),
        "shard",
        "open",
    )
    node_votes = nodes.join(
        votes.groupBy("doc_id").agg(F.collect_list(vote).alias("votes")), "doc_id"
    )
    current_shard_votes = F.zeroifnull(
        F.get(F.filter("votes", lambda vote: vote.shard == F.col("shard")), 0).n
    )
    best = F.array_max(F.filter("votes", lambda vote: vote.open))
    gain = F.when(best.n > current_shard_votes, best.n - current_shard_votes)
    return node_votes.select(
        "doc_id",
        "size",
        "shard",
        F.exists("votes", lambda vote: vote.shard != F.col("shard")).alias("cut"),
        F.when(gain > 0, best.shard).otherwise(F.col("shard")).alias("target"),
        F.least(F.floor(F.log2(gain)), F.lit(_GAIN_CLASSES - 1)).alias("gain"),
        F.pmod(F.xxhash64("doc_id", F.lit(round_no)), F.lit(n_buckets)).alias("lot"),
    )


def select_feasible_moves(
    moves: pd.DataFrame, loads: np.ndarray, min_load: float, max_load: float
) -> pd.DataFrame:
    """Select move groups (``shard``, ``target``, ``gain``, ``size``) that jointly keep shards within their load limits.

    Outgoing moves free capacity for incoming ones, so full shards can still exchange documents. The lowest-gain
    groups are rejected until the rest fit. A shard that already violates a limit is only required not to get worse.
    """
    moves = moves.sort_values(
        ["gain", "size", "shard", "target", "lot"],
        ascending=[False, True, True, True, True],
    )
    while True:
        outflow, inflow = (
            np.bincount(moves[column], moves["size"], len(loads))
            for column in ("shard", "target")
        )
        max_inflow = np.maximum(max_load - loads, 0) + outflow
        max_outflow = np.maximum(loads - min_load, 0) + inflow
        fits = moves.groupby("target")["size"].cumsum() <= max_inflow[moves["target"]]
        fits &= moves.groupby("shard")["size"].cumsum() <= max_outflow[moves["shard"]]
        if fits.all():
            return moves
        moves = moves[fits]


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, limits: tuple, max_rounds: int
) -> DataFrame:
    """Refine shard assignments with up to ``max_rounds`` rounds of label propagation.

    Only move group totals are collected and broadcast. Their number depends on the shard count, not the node count.
    """
    n_buckets = max(1, _MAX_MOVE_GROUPS // (n_shards**2 * _GAIN_CLASSES))
    idle_rounds = 0
    for round_no in range(max_rounds):
        proposals = materialize(_propose_moves(nodes, edges, round_no, n_buckets))
        totals = proposals.groupBy(_MOVE_GROUP_KEYS).agg(
            F.sum("size").alias("size"), F.bool_or("cut").alias("cut")
        )
        move_groups = totals.toArrow().to_pandas()
        loads = np.bincount(move_groups["shard"], move_groups["size"], n_shards)
        accepted = select_feasible_moves(
            move_groups[move_groups["target"] != move_groups["shard"]], loads, *limits
        )
        if len(accepted):
            moves = F.broadcast(
                nodes.sparkSession.createDataFrame(
                    accepted[_MOVE_GROUP_KEYS].assign(moves=True)
                )
            )
            proposals = proposals.join(moves, _MOVE_GROUP_KEYS, "left").withColumn(
                "shard", F.expr("if(moves, target, shard)")
            )
        nodes = proposals.select("doc_id", "size", "shard")
        idle_rounds = 0 if len(accepted) else idle_rounds + 1
        if idle_rounds == 2 or not move_groups["cut"].any():
            break
    return nodes


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    *,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Return each row's ``measure_documents`` columns, ``shard`` and ``slot`` (consecutive from 0 within the shard).

    ``links`` (``doc_id``, ``neighbour``) specifies which documents to co-locate and defaults to exact duplicates.
    Shards are balanced by bytes: none exceeds the mean by more than the fraction ``slack`` or one document, whichever
    is larger.

    Null texts count as empty, and documents are never split. Every row gets its own slot, including duplicates.
    Linked rows with the same id move together, and rows with a null id have no links. Duplicate links count once;
    links to null or unknown ids are ignored. Empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"n_shards must be from 1 to {MAX_SHARDS}; write_shards cuts a shard into any number of files"
        )
    rows = materialize(
        measure_documents(docs).withColumn("draw", F.xxhash64("doc_id", "text_key"))
    )
    total_bytes, mean_size = rows.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()
    target_load = max(total_bytes / n_shards, 1)

    links = (
        link_exact_duplicates(rows, target_load) if links is None else links
    ).where("doc_id <> neighbour")
    symmetrize_expr = "stack(2, bigint(doc_id), bigint(neighbour), bigint(neighbour), bigint(doc_id)) AS (doc_id, neighbour)"
    known_neighbours = rows.selectExpr("doc_id AS neighbour").distinct()
    edges = materialize(
        salted_join(
            links.selectExpr(symmetrize_expr), known_neighbours, ["neighbour"], "doc_id"
        ).distinct()
    )
    linked = rows.join(edges.select("doc_id").distinct(), "doc_id")
    nodes = materialize(
        linked.groupBy("doc_id").agg(
            F.sum("size").alias("size"), F.min("draw").alias("draw")
        )
    )
    linked_bytes = nodes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    limits = target_load * (1 - slack) - (total_bytes - linked_bytes), target_load * (
        1 + slack
    )
    nodes = _propagate_labels(
        _fill_shards(nodes, linked_bytes, np.zeros(n_shards)),
        edges,
        n_shards,
        limits,
        max_rounds,
    )

    rows = materialize(rows.join(nodes.drop("size"), "doc_id", "left"))
    assigned = rows.where("shard IS NOT NULL")
    unassigned = rows.where("shard IS NULL").drop("shard")
    is_large = F.col("size") > mean_size
    # Assign large documents first so the small ones can correct the remaining imbalance.
    for large, size in sorted(
        unassigned.groupBy(is_large).sum("size").take(2), reverse=True
    ):
        assigned = assigned.unionByName(
            _fill_shards(
                unassigned.where(is_large == large),
                size,
                _get_shard_loads(assigned, n_shards),
            )
        )
    return with_prefix_sum(assigned, ["shard"], "draw", F.lit(1), "slot").drop("draw")


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by the shards from ``assign_shards``, with each file sorted by slot."""
    texts = select_id_and_text(docs).distinct()
    rows = texts.join(assignments, document_join_condition(texts, assignments)).select(
        "shard", "slot", texts["doc_id"], "text"
    )
    sorted_rows = rows.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
