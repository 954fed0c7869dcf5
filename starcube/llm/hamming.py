"""Hamming distance search over 64-bit codes using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two codes within ``distance`` then differ by no more than the threshold in at least one
partition. This holds for any valid allocation, so each code uses the thresholds that minimize its estimated
candidate count and skips (-1) partitions in which its value is frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import concat_ranges, slice_by_size
from starcube.llm.batches import (
    ddl_to_arrow_schema,
    aggregate_counters,
    build_record_batch,
)
from starcube.llm.components import EDGE_SCHEMA, UnionFind
from starcube.llm.frames import materialize
from starcube.operators.skew import get_shuffle_partitions
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_THRESHOLD = 2
_HISTOGRAM_BITS = 16
_PROBE_COST = 4  # relative to the cost of verifying one candidate
_PAIR_BATCH_SIZE = 1 << 20
_INDEX_ENTRY_MARKER = (
    -1
)  # sentinel radius that marks a row as an index entry rather than a probe


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _project_bits(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Extract the bits at ``positions`` from each code and pack them into an integer."""
    values = np.zeros(len(codes), np.int64)
    for target_bit, source_bit in enumerate(positions):
        values |= ((codes >> source_bit) & 1) << target_bit
    return values


def _flip_masks(n_bits: int, n_flipped: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(n_bits), n_flipped)
    ]


def _count_probes(n_bits: int, threshold: int) -> int:
    return sum(math.comb(n_bits, n_flipped) for n_flipped in range(threshold + 1))


def choose_partition_count(n_codes: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated search cost.

    Fewer, wider partitions need more probes but produce fewer false positives, which pays off on larger inputs.
    """

    def estimate_cost(count: int) -> float:
        thresholds = [
            len(allocation) - 1
            for allocation in np.array_split(range(distance + 1), count)
        ]
        return sum(_count_probes(64 // count, t) for t in thresholds) * (
            _PROBE_COST + n_codes / 2 ** (64 // count)
        )

    min_partitions = max(2, math.ceil((distance + 1) / (MAX_THRESHOLD + 1)))
    return min(
        range(min_partitions, max(min_partitions, distance) + 1), key=estimate_cost
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, n_codes: int, n_partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into partitions of near-equal width.

    Each partition starts from the most correlated unassigned pair and repeatedly adds the bit most correlated with
    its members. This concentrates data skew in a few partitions, which the affected codes can then skip.
    """
    mean = np.diag(cooccurrence) / n_codes
    stddev = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(cooccurrence / n_codes - np.outer(mean, mean)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(64)), []
    for width in map(len, np.array_split(range(64), n_partitions)):
        members = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Find the minimum-cost valid thresholds for each code by dynamic programming over the partitions.

    ``costs[partition, threshold + 1, code]`` is the cost of one choice; the result is indexed by partition and code.
    """
    n_partitions, n_choices, n_codes = costs.shape
    budget = distance + 1
    min_costs = np.full((budget + 1, n_codes), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs:
        choice_costs = np.full((n_choices, budget + 1, n_codes), np.inf)
        for allocated in range(min(n_choices, budget + 1)):
            choice_costs[allocated, allocated:] = (
                min_costs[: budget + 1 - allocated] + partition_costs[allocated]
            )
        choices.append(choice_costs.argmin(axis=0))
        min_costs = choice_costs.min(axis=0)
    remaining = np.full(n_codes, budget)
    thresholds = np.empty((n_partitions, n_codes), np.int64)
    for part_id in reversed(range(n_partitions)):
        allocated = choices[part_id][remaining, np.arange(n_codes)]
        thresholds[part_id], remaining = allocated - 1, remaining - allocated
    return thresholds


class CandidateEstimator:
    """Estimate the number of candidates per probe from histograms over all codes.

    A partition too wide for one histogram is split into segments, which are assumed to be independent.
    """

    def __init__(self, codes: DataFrame, n_codes: int, partitions: list[np.ndarray]):
        self.n_codes = n_codes
        self.partitions = partitions
        segments = [
            (part_id, segment)
            for part_id, partition in enumerate(partitions)
            for segment in np.array_split(
                partition, math.ceil(len(partition) / _HISTOGRAM_BITS)
            )
        ]

        def update_counts(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            for histogram, (_, segment) in zip(
                counters.reshape(len(segments), -1), segments, strict=True
            ):
                np.add.at(
                    histogram, _project_bits(batch["code"].to_numpy(), segment), 1
                )

        histograms = aggregate_counters(
            codes, update_counts, len(segments) << _HISTOGRAM_BITS
        ).reshape(len(segments), -1)
        self.pieces = [
            (
                part_id,
                segment,
                self._shares_by_distance(histogram[: 1 << len(segment)] / n_codes),
            )
            for (part_id, segment), histogram in zip(segments, histograms, strict=True)
        ]

    @staticmethod
    def _shares_by_distance(fractions: np.ndarray) -> np.ndarray:
        """Return the fraction of codes at each exact distance, up to ``MAX_THRESHOLD``, from each value."""
        table = np.zeros((MAX_THRESHOLD + 1, len(fractions)), np.float32)
        values = np.arange(len(fractions))
        table[0] = fractions
        for bit in range(len(fractions).bit_length() - 1):
            table[1:] += table[:-1, values ^ (1 << bit)]
        return table

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the combined candidate and probe cost of each threshold, shaped for ``allocate_thresholds``."""
        distances = range(MAX_THRESHOLD + 1)
        counts = np.zeros((len(self.partitions), len(distances), len(codes)))
        counts[:, 0] = self.n_codes
        for part_id, segment, table in self.pieces:
            fractions = table[:, _project_bits(codes, segment)]
            counts[part_id] = [
                sum(counts[part_id, d - k] * fractions[k] for k in range(d + 1))
                for d in distances
            ]
        n_probes = np.array(
            [
                [_count_probes(len(partition), d) for d in distances]
                for partition in self.partitions
            ]
        )
        return np.pad(
            counts.cumsum(axis=1) + _PROBE_COST * n_probes[:, :, None],
            ((0, 0), (1, 0), (0, 0)),
        )


def _count_bit_pairs(counters: np.ndarray, batch: pa.RecordBatch) -> None:
    bits = _unpack_bits(batch["code"].to_numpy()).astype(np.float64)
    counters += (bits.T @ bits).astype(np.int64).ravel()


def _route_to_cells(
    codes: DataFrame, estimator: CandidateEstimator, distance: int, cell_bits: int
) -> DataFrame:
    """Route index entries and probes to cells keyed by the last ``cell_bits`` bits of each partition.

    Only flips of those bits emit extra rows. Flips of the remaining bits are enumerated within the cell, up to the
    row's ``radius``.
    """
    ddl = "part byte, cell long, radius byte, code long"
    schema = ddl_to_arrow_schema(ddl)

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch["code"].to_numpy()
            thresholds = allocate_thresholds(estimator.costs(code), distance)
            for part_id, partition in enumerate(estimator.partitions):
                part = np.full(len(code), part_id)
                cell = _project_bits(code, partition[-cell_bits:])
                yield build_record_batch(
                    [part, cell, np.full(len(code), _INDEX_ENTRY_MARKER), code], schema
                )
                for n_flipped in range(thresholds[part_id].max() + 1):
                    masks = np.array(_flip_masks(cell_bits, n_flipped), np.int64)
                    radius = thresholds[part_id] - n_flipped
                    indices = np.repeat(np.flatnonzero(radius >= 0), len(masks))
                    target_cell = cell[indices] ^ np.resize(masks, len(indices))
                    yield build_record_batch(
                        [part[indices], target_cell, radius[indices], code[indices]],
                        schema,
                    )

    return codes.mapInArrow(route_batches, ddl)


def _tile_skewed_cells(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed cell into a grid of tiles that pairs every block of index entries with every probe block."""
    is_entry = F.col("radius") == _INDEX_ENTRY_MARKER
    grid_sizes = routed.groupBy("part", "cell").agg(
        F.ceil(F.count_if(is_entry) / tile_rows).alias("n_across"),
        F.ceil(F.count_if(~is_entry) / tile_rows).alias("n_down"),
    )
    # Replicate each skewed cell's grid size per salt, so that the join that attaches it is not itself skewed.
    n_salts = min(get_shuffle_partitions(routed), tile_rows)
    skewed = grid_sizes.where("n_across > 1 OR n_down > 1").selectExpr(
        "*", f"explode(sequence(0L, {n_salts - 1})) AS salt"
    )
    tiled = routed.withColumn("salt", F.pmod(F.xxhash64("code"), F.lit(n_salts)))
    tiled = tiled.join(materialize(skewed), ["part", "cell", "salt"], "left")
    for axis, is_hashed in (("across", is_entry), ("down", ~is_entry)):
        count = F.greatest(f"n_{axis}", F.lit(1))
        block_ids = F.when(
            is_hashed, F.array(F.pmod(F.xxhash64("code"), count))
        ).otherwise(F.sequence(F.lit(0), count - 1))
        tiled = tiled.withColumn(axis, F.explode(block_ids))
    return tiled.select("part", "cell", "across", "down", "radius", "code")


def _probe_tile(tile: pa.Table, key_bits: np.ndarray, distance: int) -> pa.Table:
    """Probe a tile's index entries, verify the candidates, and return a forest with the matches' connectivity."""
    code = tile["code"].to_numpy()
    radius = tile["radius"].to_numpy()
    key = _project_bits(code, key_bits)
    order = np.argsort(key)
    code = code[order]
    radius = radius[order]
    key = key[order]
    entries = code[radius == _INDEX_ENTRY_MARKER]
    entry_keys = key[radius == _INDEX_ENTRY_MARKER]
    union_find = UnionFind(code)
    for n_flipped in range(radius.max() + 1):
        probes = code[radius >= n_flipped]
        probe_keys = key[radius >= n_flipped]
        masks = np.array(_flip_masks(len(key_bits), n_flipped), np.int64)
        for mask_chunk in slice_by_size(
            np.full(len(masks), len(probes)), _PAIR_BATCH_SIZE
        ):
            query_keys = (masks[mask_chunk, None] ^ probe_keys).ravel()
            queries = np.resize(probes, len(query_keys))
            starts = np.searchsorted(entry_keys, query_keys)
            counts = np.searchsorted(entry_keys, query_keys, side="right") - starts
            for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
                left = np.repeat(queries[chunk], counts[chunk])
                right = entries[concat_ranges(starts[chunk], counts[chunk])]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= distance
                ) & (left > right)
                union_find.link(left[is_match], right[is_match])
    return pa.Table.from_batches([union_find.stars()])


def build_hamming_edges(
    codes: DataFrame,
    distance: int,
    *,
    n_partitions: int | None = None,
    tile_rows: int = 1 << 16,
) -> DataFrame:
    """Build edges (``node``, ``root``) with the same connected components as all code pairs within ``distance``.

    ``codes`` is a materialized table with a single ``code`` column of distinct values. Each task holds about
    ``tile_rows`` index entries and as many probes at a time. Neither ``tile_rows`` nor ``n_partitions`` affects
    connectivity.
    """
    if not 0 <= distance <= 32:
        raise ValueError("distance must be from 0 to 32")
    n_codes = max(codes.count(), 1)
    n_partitions = n_partitions or choose_partition_count(n_codes, distance)
    if not 2 <= n_partitions <= 32 or n_partitions * (MAX_THRESHOLD + 1) <= distance:
        raise ValueError(
            f"{n_partitions} partitions do not suit a distance of {distance}"
        )
    cooccurrence = aggregate_counters(codes, _count_bit_pairs, 64 * 64).reshape(64, 64)
    partitions = group_correlated_bits(cooccurrence, n_codes, n_partitions)
    n_cells = max(get_shuffle_partitions(codes), 16 * n_codes // tile_rows, 2)
    cell_bits = min(n_cells.bit_length() - 1, 64 // n_partitions)
    routed = materialize(
        _route_to_cells(
            codes, CandidateEstimator(codes, n_codes, partitions), distance, cell_bits
        )
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _probe_tile(
            tile, partitions[tile["part"][0].as_py()][:-cell_bits], distance
        )

    return (
        _tile_skewed_cells(routed, tile_rows)
        .groupBy("part", "cell", "across", "down")
        .applyInArrow(process_tile, EDGE_SCHEMA)
    )
