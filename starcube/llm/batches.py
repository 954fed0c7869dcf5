"""Run NumPy code over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcube.llm.arrays import slice_by_size
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Processing a chunk uses tens of times its size in memory, and is fastest when that working set fits in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64
_COUNTERS_PER_ROW = 1 << 12


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` each. A longer text gets its own chunk and is never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, CHUNK_BYTES
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists, casting each to its type in ``schema``."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)(text.cast("string"))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Split ``df`` into chunks by ``text`` size and map each chunk to the output columns returned by ``func``."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield build_record_batch(func(batch[chunk]), schema)

    return df.mapInArrow(process_partition, ddl)


def aggregate_counters(
    df: DataFrame, update: Callable[[np.ndarray, pa.RecordBatch], None], n_counters: int
) -> np.ndarray:
    """Aggregate all rows into a fixed-size counter array. ``update`` adds a batch to its task's counters in place.

    Per-task counters are summed block by block in a shuffle, so only one copy is collected to the driver.
    """
    ddl = "start long, counts binary"
    schema = ddl_to_arrow_schema(ddl)

    def serialize(counters: np.ndarray) -> pa.RecordBatch:
        starts = range(0, n_counters, _COUNTERS_PER_ROW)
        blocks = zip(starts, np.split(counters, starts[1:]), strict=True)
        nonzero_blocks = {
            start: block.tobytes() for start, block in blocks if block.any()
        }
        return build_record_batch(
            [list(nonzero_blocks), list(nonzero_blocks.values())], schema
        )

    def merge(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for start, block_bytes in zip(
            batch["start"].to_pylist(), batch["counts"], strict=True
        ):
            counters[start : start + _COUNTERS_PER_ROW] += np.frombuffer(
                block_bytes.as_py(), np.int64
            )

    def accumulate(
        add_batch: Callable, batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        counters = np.zeros(n_counters, np.int64)
        for batch in batches:
            add_batch(counters, batch)
        return counters

    partials = df.mapInArrow(
        lambda batches: iter([serialize(accumulate(update, batches))]), ddl
    )
    totals = partials.repartition("start").mapInArrow(
        lambda batches: iter([serialize(accumulate(merge, batches))]), ddl
    )
    return accumulate(merge, totals.toArrow().to_batches())
