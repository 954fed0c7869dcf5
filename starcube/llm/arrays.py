"""Small numpy building blocks for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, the group of every element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one range after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``budget``. A larger element gets a slice of its own."""
    bounds, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + budget, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The leading bits of 64-bit hashes, as indexes into a table."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
