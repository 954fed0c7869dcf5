"""Deduplication and upsert operators for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, taking ``last`` columns from its latest row and ``first`` columns from its earliest.

    Rows are ordered by ``order``, and ``n_records`` is the row count per key. This uses an aggregate rather than
    a window, so skewed keys are partially aggregated in each task before the shuffle.
    """
    agg_columns = {
        func: columns
        for func, columns in {"max_by": last, "min_by": first}.items()
        if columns
    }
    aggs = (
        F.expr(f"{func}({_struct_sql(columns)}, {_struct_sql(order)}) AS _{func}")
        for func, columns in agg_columns.items()
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS n_records"), *aggs)
        .select(*keys, *(f"_{func}.*" for func in agg_columns), "n_records")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``, as if rows were applied sequentially in ``order``.

    New keys are inserted. Existing keys have their ``update_columns`` (by default all non-key columns) overwritten,
    even by nulls. No rows are deleted. Keys must be non-null, and unique in ``target``.
    """
    value_columns = [column for column in target.columns if column not in keys]
    to_update = value_columns if update_columns is None else list(update_columns)
    if invalid_columns := sorted(set(to_update) - set(value_columns)):
        raise ValueError(
            f"update columns must be non-key columns of the target: {invalid_columns}"
        )
    changes = deduplicate_by_key(
        source,
        keys,
        order,
        last=to_update,
        first=[name for name in value_columns if name not in to_update],
    )
    return apply_changes(target, changes, keys, to_update)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    unless_older: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes``, which must have one row per key, into ``target``.

    If ``unless_older`` is given, changes that sort before the matching target row on those columns are ignored.
    """
    value_columns = [column for column in target.columns if column not in keys]
    old_df = target.select(*keys, F.expr(f"{_struct_sql(value_columns)} AS _old"))
    new_df = changes.select(*keys, F.expr(f"{_struct_sql(value_columns)} AS _new"))
    update_condition = "_new IS NOT NULL"
    if unless_older:
        update_condition += f" AND {_struct_sql(unless_older, '_new.')} >= {_struct_sql(unless_older, '_old.')}"

    def build_merge_expr(column: str) -> str:
        if column in keys:
            return f"`{column}`"
        use_new_value = update_condition if column in update_columns else "_old IS NULL"
        return f"if({use_new_value}, _new.`{column}`, _old.`{column}`) AS `{column}`"

    return old_df.join(new_df, list(keys), "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def _struct_sql(columns: Sequence[str], prefix: str = "") -> str:
    return f"struct({', '.join(f'{prefix}`{column}`' for column in columns)})"
