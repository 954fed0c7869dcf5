"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.filesystem import Folder, TemporaryFolder
from starcube.operators.tuning import bounded_tasks
from starcube.session import is_local

MAX_LOOKUP_BYTES = 4 * 1024 * 1024

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, valid until the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(
        spark, get_scratch_root(spark), f"starcube-{uuid.uuid4().hex}"
    )
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return f"{folder.uri}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running session."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: a later join broadcasts the table
    if it is below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it, splitting skewed partitions.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, name))


def materialize_large(df: DataFrame, name: str = "rows") -> DataFrame:
    """Materialize a step that processes all facts, using ``bounded_tasks`` and zstd for better compression."""
    with bounded_tasks(df.sparkSession, df):
        return _write_and_read_back(df, scratch_path(df.sparkSession, name), "zstd")


def materialize_with_size(df: DataFrame, name: str = "rows") -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its size on disk in bytes."""
    path = scratch_path(df.sparkSession, name)
    return _write_and_read_back(df, path), Folder(df.sparkSession, path).size_of(".")


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame, name: str = "lookup") -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size on disk is at most ``MAX_LOOKUP_BYTES``."""
    lookup_df, size_bytes = materialize_with_size(df, name)
    return F.broadcast(lookup_df) if size_bytes <= MAX_LOOKUP_BYTES else lookup_df
