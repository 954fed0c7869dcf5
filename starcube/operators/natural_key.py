"""Match rows on natural keys, which compress well in a shuffle, unlike hashed surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.text import surrogate_key


class NaturalKey:
    """A natural key made of the string ``columns`` whose ``surrogate_key`` is stored in the ``key`` column.

    The concatenated key starts with the ``leading`` columns, so that sorting by it clusters similar rows.
    """

    def __init__(self, key: str, columns: Sequence[str], leading: Sequence[str] = ()):
        self.hashed = surrogate_key(columns)
        self._key = key
        self._parts = list(dict.fromkeys([*leading, *columns]))

    def is_restorable(self) -> Column:
        """Return whether all natural key columns are non-null and their hash matches the stored key. Never null."""
        return F.concat(*self._parts).isNotNull() & self.hashed.eqNullSafe(
            F.col(self._key)
        )

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Pack the natural key columns, which must be non-null, into the key column. Keys match when their hashes do.

        Values containing the ``|`` delimiter can cause hash collisions, so those rows keep both hash and columns.
        """
        has_delimiter = F.col("_has_bar")
        key = F.when(has_delimiter, self.hashed).otherwise(
            F.concat_ws("|", *self._parts)
        )
        retained_columns = {
            name: F.when(has_delimiter, F.col(name)) for name in self._parts
        }
        flagged_df = df.withColumn("_has_bar", F.concat(*self._parts).contains("|"))
        return flagged_df.withColumns({self._key: key, **retained_columns}).drop(
            "_has_bar"
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Unpack the natural key columns from the concatenated key and recompute the surrogate key."""
        columns = {
            name: F.coalesce(name, F.get("_parts", index))
            for index, name in enumerate(self._parts)
        }
        split_df = df.withColumn("_parts", F.split(self._key, r"\|"))
        return (
            split_df.withColumns(columns)
            .withColumn(self._key, self.hashed)
            .drop("_parts")
        )
