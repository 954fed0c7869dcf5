"""Union DataFrames, unpivot columns into rows and expand arrays into columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def with_elements(df: DataFrame, values: Column, names: Iterable[str]) -> DataFrame:
    """Add or replace one column per name with the corresponding element of the array ``values``."""
    elements = {name: F.expr(f"_values[{index}]") for index, name in enumerate(names)}
    return df.withColumn("_values", values).withColumns(elements).drop("_values")


def explode_variants(variants: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator for ``select`` that emits one row per variant. A variant maps output names to columns."""
    structs = (
        F.named_struct(
            *(arg for name, value in variant.items() for arg in (F.lit(name), value))
        )
        for variant in variants
    )
    return F.inline(F.array(*structs))
