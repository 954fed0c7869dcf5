"""A Parquet table with a primary key and upsert support."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from starcube.model import LOAD_ORDER, build_schema
from starcube.operators.natural_key import NaturalKey
from starcube.operators.reshape import union_all
from starcube.operators.sieve import split_candidates
from starcube.operators.tuning import (
    bounded_shuffle_reads,
    bounded_tasks,
    estimate_size_bytes,
)
from starcube.operators.upsert import apply_changes, deduplicate_by_key
from starcube.scratch import materialize, materialize_with_size
from starcube.sinks.versions import VersionedTable, empty_table, version_number

# Per-row lineage: the delivery that last set the row, that write's version and its record count for the key.
LINEAGE_SCHEMA = build_schema(
    issued_at=TimestampType(),
    source_id=LongType(),
    version=LongType(),
    n_records=LongType(),
)
_RECENCY_COLUMNS = ("issued_at", "source_id")
_CHANGES = "changes"
_MERGED = "merged"
_EDITED = "edited-merged"
_HASHED, _MISFILED = "md5-", "-misfiled"
_MAX_BUCKETS = 1024
# An initial delivery up to this multiple of the base size is not counted when choosing the number of buckets.
_MAX_UNCOUNTED_RATIO = 4


class Partition(NamedTuple):
    """The location of the merged rows for one partition value. ``bucket`` is None if the table is not bucketed."""

    value: str
    bucket: str | None
    location: str


class KeyedTable(VersionedTable):
    """A table that keeps the latest row per key by load order, regardless of write order.

    An upsert deduplicates its input into a change set with one row per key and joins it to the affected
    partitions. Other partitions are not read and remain in earlier version folders. Streams can ``enqueue`` change
    sets and merge them in batches; pending change sets are merged on read.

    ``base`` returns the initial rows. The first write copies them, after which the base is no longer needed.
    ``bucket_by`` is the column used to hash each partition into ``n_buckets``, which defaults to a count based on
    the size of the first write. ``natural_key`` derives a single key from columns that include the partition and
    bucket columns. A row whose key differs from the derived key is called misfiled.
    """

    # Broadcast the keys of change sets up to this size on disk to avoid shuffling the existing rows.
    max_broadcast_bytes = 8 * 1024 * 1024
    # Merge the base and initial delivery in one job up to this combined size, since staging would cost more.
    max_unstaged_bytes = 64 * 1024 * 1024
    # Also skip staging for an initial delivery above this size, since it has too many keys to broadcast.
    max_staged_bytes = 16 * 1024 * 1024
    rows_per_bucket = 10_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        update_columns: Sequence[str],
        partition_by: str,
        base: Callable[[], DataFrame] | None = None,
        bucket_by: str | None = None,
        n_buckets: int | None = None,
        natural_key: NaturalKey | None = None,
    ):
        super().__init__(spark, path, StructType([*schema, *LINEAGE_SCHEMA]))
        self.columns = schema.names
        self._keys = list(keys)
        self._updated = [*update_columns, *_RECENCY_COLUMNS, "version"]
        self._fixed = [
            column for column in self.columns if column not in (*keys, *update_columns)
        ]
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._n_buckets = n_buckets
        self._base = base
        self._natural_key = natural_key
        self._is_misfiled = (
            None if natural_key is None else F.col(self._keys[0]) != natural_key.hashed
        )

    def read(self) -> DataFrame:
        return self.read_with_lineage().drop(*LINEAGE_SCHEMA.names)

    def read_with_lineage(self) -> DataFrame:
        merged, pending = self._state()
        existing_df = (
            self._read(self._partition_folders(merged).values())
            if merged
            else self._base_rows()
        )
        return self._apply_pending(existing_df, pending) if pending else existing_df

    def read_partitions(self, values: Iterable[str]) -> dict[str, DataFrame]:
        """Read each partition from its own files, so Spark knows its size. ``values`` must be unhashed partition names."""
        merged, pending = self._state()
        if merged and not pending:
            folders = self._partition_folders(merged).items()
            folders_by_value = {
                value: [
                    folder for name, folder in folders if name.split(".")[0] == value
                ]
                for value in values
            }
            return {
                value: self._read(paths).drop(*LINEAGE_SCHEMA.names)
                for value, paths in folders_by_value.items()
            }
        table_df = self.read()
        partitions = {
            value: table_df.where(F.col(self._partition_by) == value)
            for value in values
        }
        return {
            value: materialize(df, value) if pending else df
            for value, df in partitions.items()
        }

    def written_since(self, version: int) -> DataFrame | None:
        """The rows written after that version, read from the partitions concerned; None if rows were also removed."""
        merged, pending = self._state()
        if any(
            commit.endswith(_EDITED) and version_number(commit) > version
            for commit in merged
        ):
            return None
        updated_folders = [
            folder
            for folder in self._partition_folders(merged).values()
            if version_number(folder) > version
        ]
        return (
            self.read_with_lineage() if pending else self._read(updated_folders)
        ).where(F.col("version") > version)

    def read_around_writes(self, version: int, columns: Sequence[str]) -> DataFrame:
        """The partitions that can hold a row with the same ``columns`` as one written after that version.

        The folder names tell which these are. While change sets are pending, it is the whole table.
        """
        merged, pending = self._state()
        if pending:
            return self.read_with_lineage()

        def get_pruning_key(name: str) -> tuple[str, ...]:
            parts = zip(
                (self._partition_by, self._bucket_by), name.split("."), strict=False
            )
            return tuple(part for column, part in parts if column in columns)

        folders = self._partition_folders(merged)
        pruning_keys = {
            get_pruning_key(name)
            for name, folder in folders.items()
            if version_number(folder) > version
        }
        return self._read(
            folder
            for name, folder in folders.items()
            if get_pruning_key(name) in pruning_keys
        )

    def is_merged(self) -> bool:
        """Return whether the table is fully merged, so the folders listed by ``partitions`` contain all its rows."""
        merged, pending = self._state()
        return not pending and (bool(merged) or self._base is None)

    def upsert(self, df: DataFrame, derive_keys: bool = False) -> DataFrame:
        """Upsert ``df``, which must have the table and load order columns, and return the change set.

        With ``derive_keys``, keys are recomputed from the ``natural_key`` after the shuffle.
        """
        changes_df = self.enqueue(df, derive_keys)
        self.merge_pending()
        return changes_df

    def copy_from(self, df: DataFrame) -> None:
        """Upsert another table's rows, treating them as older than any delivery. Their keys must be unique."""
        df = df.selectExpr(
            *self.columns, "timestamp(NULL) AS issued_at", "bigint(NULL) AS source_id"
        )
        if self._base or self.versions():
            self.upsert(df.withColumn("record_no", F.lit(0)))
        else:
            self._write_merged(self._as_written_now(df), self._bucket_count(df))

    def enqueue(self, df: DataFrame, derive_keys: bool = False) -> DataFrame:
        """Like ``upsert``, but defer the merge unless the base still needs to be copied."""
        with bounded_shuffle_reads(self.spark) if derive_keys else nullcontext():
            return self._enqueue(df, derive_keys)

    def _enqueue(self, df: DataFrame, derive_keys: bool) -> DataFrame:
        changes_df = (
            self._natural_key.restore(self._spelled_out_changes(df))
            if derive_keys
            else self._change_set(df)
        )
        if self.versions() or self._base is None:
            return self._read([self._write(changes_df, _CHANGES)])
        base_df = self._base_rows()
        base_bytes = estimate_size_bytes(base_df)
        new_bytes = estimate_size_bytes(df)
        is_small = base_bytes + new_bytes <= self.max_unstaged_bytes
        if (
            is_small
            or self.max_staged_bytes < new_bytes <= _MAX_UNCOUNTED_RATIO * base_bytes
        ):
            merged_df = self._merge(base_df, changes_df)
            n_existing = None
            if derive_keys:
                natural_key = self._natural_key
                n_existing, n_restorable = base_df.agg(
                    F.count("*"), F.count_if(natural_key.is_restorable())
                ).first()
                # An existing row whose key cannot be recomputed can only be joined on its stored key.
                if n_restorable == n_existing:
                    merged_df = natural_key.restore(
                        self._merge(
                            natural_key.spell_out(base_df),
                            self._spelled_out_changes(df),
                        )
                    )
            self._write_merged(
                merged_df,
                (
                    self._bucket_count()
                    if is_small
                    else self._bucket_count(base_df, n_rows=n_existing)
                ),
            )
            return self.written_since(0)
        with bounded_tasks(changes_df.sparkSession, changes_df):
            changes_df, change_bytes = materialize_with_size(changes_df, _CHANGES)
        self._write_merged(
            self._apply(base_df, changes_df, change_bytes),
            self._bucket_count(base_df, changes_df),
        )
        return changes_df

    def merge_pending(self, at_least: int = 1) -> bool:
        """Merge pending change sets once their count reaches ``at_least``, along with any base not yet copied."""
        merged, pending = self._state()
        if self.is_merged() or 0 < len(pending) < at_least:
            return False
        changes_df = self._read(pending)
        existing_df = (
            self._to_rewrite(self._touched_folders(merged, changes_df))
            if merged
            else self._base_rows()
        )
        merged_df = (
            self._apply_pending(existing_df, pending) if pending else existing_df
        )
        self._write_merged(merged_df, self._bucket_count(existing_df, changes_df))
        return True

    def replace(
        self, deletes_df: DataFrame, inserts_df: DataFrame | None = None
    ) -> None:
        """Atomically delete the existing rows in ``deletes_df`` and insert those in ``inserts_df``.

        Inserted rows may include load order columns. Their keys must not collide with those of the remaining rows.
        """
        self.merge_pending()
        empty_df = empty_table(self.spark, self.schema)
        inserts_df = (
            empty_df
            if inserts_df is None
            else self._as_written_now(union_all([empty_df, inserts_df]))
        )
        affected_folders = self._folders_of(
            union_all([deletes_df, inserts_df]),
            self._partition_folders(self._state()[0]),
        )
        candidates_df, unchanged_df = split_candidates(
            self._to_rewrite(affected_folders), deletes_df, self._keys
        )
        df = candidates_df.join(
            deletes_df.select(*self._keys), self._keys, "left_anti"
        ).unionByName(inserts_df)
        self._write_merged(
            df,
            self._bucket_count(inserts_df),
            _EDITED,
            [folder.split("/")[1] for folder in affected_folders],
            unchanged_df,
        )

    def partitions(self) -> list[Partition]:
        """List the merged partitions with their current locations."""
        folders = self._partition_folders(self._state()[0])
        values = self._partition_values(folders.values())
        partitions = []
        for name, folder in folders.items():
            stem, _, bucket = name.partition(".")
            if stem in values:
                partitions.append(
                    Partition(
                        values[stem], bucket or None, f"{self.folder.uri}/{folder}"
                    )
                )
        return partitions

    def superseded_locations(self) -> list[str]:
        """List the folders that new reads no longer use. A retention job may delete them once in-flight reads finish."""
        merged, pending = self._state()
        partitions = [
            folder
            for folder in self.folder.glob("*/partition=*")
            if folder.split("/")[0] in merged
        ]
        change_sets = [
            version for version in self.versions() if version.endswith(_CHANGES)
        ]
        latest_folders = self._partition_folders(merged).values()
        active_folders = {
            *latest_folders,
            *self._misfiled_folders(latest_folders),
            *pending,
        }
        return [
            f"{self.folder.uri}/{folder}"
            for folder in sorted({*partitions, *change_sets} - active_folders)
        ]

    def _state(self) -> tuple[list[str], list[str]]:
        """Return the committed merge versions and the change sets pending since the last merge."""
        versions = self.versions()
        merged = [version for version in versions if version.endswith(_MERGED)]
        return merged, [
            version for version in versions if not merged or version > merged[-1]
        ]

    def _partition_folders(self, merged: Sequence[str]) -> dict[str, str]:
        """Map each partition name to its latest folder."""
        latest_folders = {}
        for folder in self.folder.glob(f"*-{_MERGED}/partition=*"):
            version, name = folder.split("/partition=")
            if version in merged and name != _MISFILED:
                latest_folders[name] = folder
        return latest_folders

    def _partition_values(self, folders: Iterable[str]) -> dict[str, str]:
        """Map partition names to column values. A hashed name is resolved by reading a row, if the partition has one."""
        values = {}
        for folder in folders:
            stem = folder.split("/partition=")[1].partition(".")[0]
            if not stem.startswith(_HASHED):
                values[stem] = stem
            elif stem not in values and (
                row := self._read([folder]).select(self._partition_by).dropna().first()
            ):
                values[stem] = row[0]
        return values

    def _misfiled_folders(self, partitions: Iterable[str]) -> list[str]:
        """List the folders that contain copies of these partitions' misfiled rows."""
        versions = {folder.split("/")[0] for folder in partitions}
        return [
            folder
            for folder in self.folder.glob(f"*/partition={_MISFILED}")
            if folder.split("/")[0] in versions
        ]

    def _folders_of(self, df: DataFrame, folders: dict[str, str]) -> list[str]:
        names_df = df.select(
            self._partition_name(self._bucket_count(df)).alias("name")
        ).distinct()
        return [
            folders[row.name]
            for row in names_df.where(F.col("name").isin(*folders)).take(len(folders))
        ]

    def _touched_folders(
        self, merged: Sequence[str], changes_df: DataFrame
    ) -> set[str]:
        """Return the existing partition folders affected by the inserts and updates in ``changes_df``."""
        folders = self._partition_folders(merged)
        affected_folders = set(self._folders_of(changes_df, folders))
        other_folders = set(folders.values()) - affected_folders
        if not other_folders or self._partition_by in self._keys:
            return affected_folders
        # An existing row keeps its partition even if its update has a different one. Either row must then be misfiled.
        if (
            self._is_misfiled is not None
            and changes_df.where(self._is_misfiled).isEmpty()
        ):
            other_folders = self._misfiled_folders(other_folders)
        return affected_folders.union(
            self._folders_of(
                self._read(other_folders).join(changes_df, self._keys, "left_semi"),
                folders,
            )
        )

    def _to_rewrite(self, folders: Iterable[str]) -> DataFrame:
        """Read these partitions, backfilling the partition column that is missing from rows inserted via SQL."""
        df = self._read(folders := list(folders))
        values_by_hash = {
            stem: value
            for stem, value in self._partition_values(folders).items()
            if stem != value
        }
        stem = F.regexp_extract(
            "_metadata.file_path", r"/partition=([^./]*)[^/]*/[^/]*\z", 1
        )
        value = (
            F.coalesce(
                F.create_map(*map(F.lit, chain(*values_by_hash.items())))[stem], stem
            )
            if values_by_hash
            else stem
        )
        return (
            df.withColumn(self._partition_by, F.coalesce(self._partition_by, value))
            if folders
            else df
        )

    def _bucket_count(self, *initial_dfs: DataFrame, n_rows: int | None = None) -> int:
        """Parse the bucket count from existing folder names or, if there are none, compute it for ``initial_dfs``.

        Pass ``n_rows`` to avoid counting the rows.
        """
        if self._bucket_by is None:
            return 1
        if name := next(iter(self._partition_folders(self._state()[0])), None):
            return int(name.rpartition("of")[2]) if "." in name else 1
        if n_rows is None:
            n_rows = (
                union_all(initial_dfs).count()
                if initial_dfs and not self._n_buckets
                else 0
            )
        return min(
            max(self._n_buckets or math.ceil(n_rows / self.rows_per_bucket), 1),
            _MAX_BUCKETS,
        )

    def _partition_name(self, n_buckets: int) -> Column:
        # Hash values that are unsafe as folder names, including the empty string.
        value = F.col(self._partition_by)
        name = F.when(value.rlike(r"\A[A-Za-z0-9]\w{0,63}\z"), value).otherwise(
            F.concat(F.lit(_HASHED), F.md5(value))
        )
        if n_buckets == 1:
            return name
        return F.concat(
            name,
            F.expr(
                f"concat('.', pmod(xxhash64({self._bucket_by}), {n_buckets}), 'of{n_buckets}')"
            ),
        )

    def _base_rows(self) -> DataFrame:
        empty_df = empty_table(self.spark, self.schema)
        return (
            empty_df
            if self._base is None
            else empty_df.unionByName(self._base(), allowMissingColumns=True)
        )

    def _as_written_now(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *self.columns,
            *_RECENCY_COLUMNS,
            f"{self._next_number()}L AS version",
            "1L AS n_records",
        )

    def _change_set(self, df: DataFrame) -> DataFrame:
        versioned_df = df.withColumn("version", F.expr(f"{self._next_number()}L"))
        return deduplicate_by_key(
            versioned_df, self._keys, LOAD_ORDER, [*self._fixed, *self._updated]
        )

    def _spelled_out_changes(self, df: DataFrame) -> DataFrame:
        return self._change_set(self._natural_key.spell_out(df))

    def _apply_pending(
        self, existing_df: DataFrame, pending: Sequence[str]
    ) -> DataFrame:
        changes_df = self._read(pending)
        if len(pending) > 1:
            changes_df = deduplicate_by_key(
                changes_df,
                self._keys,
                [*_RECENCY_COLUMNS, "version"],
                [*self._fixed, *self._updated],
            )
        return self._apply(
            existing_df, changes_df, sum(map(self.folder.size_of, pending))
        )

    def _apply(
        self, existing_df: DataFrame, changes_df: DataFrame, change_bytes: int
    ) -> DataFrame:
        if change_bytes > self.max_broadcast_bytes:
            return self._merge(existing_df, changes_df)
        changed_keys_df = F.broadcast(changes_df.select(*self._keys))
        upserted_df = self._merge(
            existing_df.join(changed_keys_df, self._keys, "left_semi"), changes_df
        )
        return upserted_df.unionByName(
            existing_df.join(changed_keys_df, self._keys, "left_anti")
        )

    def _merge(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return apply_changes(
            existing_df,
            changes_df,
            self._keys,
            [*self._updated, "n_records"],
            unless_older=_RECENCY_COLUMNS,
        )

    def _write_merged(
        self,
        df: DataFrame,
        n_buckets: int,
        kind: str = _MERGED,
        rewritten_partitions: Iterable[str] = (),
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Write ``df`` along with ``unchanged_df``, which comes directly from its partition files and is not shuffled."""
        df = self._placed(df, n_buckets)
        # Rebalance so that tasks do not each write a file for every bucket.
        df = self._gathered(df) if n_buckets > 1 else df
        df = (
            df
            if unchanged_df is None
            else df.unionByName(self._placed(unchanged_df, n_buckets))
        )
        self._write(df.drop("_misfiled"), kind, "partition", rewritten_partitions)

    def _placed(self, df: DataFrame, n_buckets: int) -> DataFrame:
        name = self._partition_name(n_buckets)
        if self._is_misfiled is None:
            return df.withColumn("partition", name)
        names = F.when(F.col("_misfiled"), F.array(name, F.lit(_MISFILED))).otherwise(
            F.array(name)
        )
        return df.withColumn("_misfiled", self._is_misfiled).withColumn(
            "partition", F.explode(names)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition. Derivable keys are recomputed after the shuffle because hashes do not compress."""
        if self._natural_key is None:
            return df.hint("rebalance", "partition")
        key = self._keys[0]
        is_derived = F.col("_misfiled").eqNullSafe(False)
        rebalanced_df = df.withColumn(key, F.when(~is_derived, F.col(key))).hint(
            "rebalance", "partition"
        )
        return rebalanced_df.withColumn(
            key, F.when(is_derived, self._natural_key.hashed).otherwise(F.col(key))
        )
