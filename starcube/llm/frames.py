"""DataFrame steps that several operators share. They use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.operators.skew import get_shuffle_partitions, with_salt
from starcube.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with a working one."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id or have none."""
    return F.xxhash64(text.cast("string"))


def document_join_condition(docs: DataFrame, verdicts: DataFrame) -> Column:
    """The condition that joins documents to rows about them, which have ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(verdicts["doc_id"]) & (
        text_key(docs["text"]) == verdicts["text_key"]
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where it is mentioned inside a loop over an array."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` into a table in the shared checkpoint folder, and free the shuffle files that this took."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step so that its result is settled and the tables that it settled on the way are removed."""

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(rows.sparkSession, step.__name__.strip("_"))
        with scratch_scope():
            return _write_and_read(step(rows, *args, **kwargs), path)

    return run


def salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str, crowd: int = 8
) -> DataFrame:
    """Add a ``salt`` that deals the rows of a hot key over all tasks, and is 0 for the rows of other keys.

    Any other salt is shared by at least ``crowd`` rows of its key, so a wide row that is copied to each salt of a key
    is copied far less often than the key occurs.
    """
    is_crowded = F.count("*").over(Window.partitionBy(*keys, "_salt")) >= crowd
    salt = F.when(is_crowded, F.col("_salt")).otherwise(0)
    return with_salt(rows, spread_by).withColumn("salt", salt).drop("_salt")


def with_group_minimum(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the smallest ``value`` of each row's group, without bringing a group's rows together."""
    salted = with_salt(rows, value)
    per_salt = salted.groupBy(*keys, "_salt").agg(F.min(value).alias(name))
    per_group = per_salt.withColumn(name, F.min(name).over(Window.partitionBy(*keys)))
    return salted.join(per_group, [*keys, "_salt"]).drop("_salt")


def with_prefix_sum(
    rows: DataFrame, groups: Sequence[str], draw: str, weight: Column, name: str
) -> DataFrame:
    """Add the ``weight`` of all rows of the group that come earlier by ``draw``, an evenly spread 64-bit number.

    The range of draws is cut into slices that are summed apart, so only the slices' totals meet in one task.
    """
    sliced = rows.withColumn(
        "_slice", F.shiftright(draw, 61 - get_shuffle_partitions(rows).bit_length())
    )
    keys = [*groups, "_slice"]
    earlier_slices = (
        Window.partitionBy(*groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_rows = (
        Window.partitionBy(*keys)
        .orderBy(draw)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy(*keys).agg(F.sum(weight).alias("_weight"))
    offsets = totals.select(
        *keys, F.sum("_weight").over(earlier_slices).alias("_offset")
    )
    before = F.zeroifnull("_offset") + F.zeroifnull(F.sum(weight).over(earlier_rows))
    return sliced.join(offsets, keys).withColumn(name, before).drop("_slice", "_offset")


def sample_per_class(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``draw``, ``label`` and ``text`` of at most ``per_class`` documents of each label 0 and 1, drawn by id.

    Labels with a null are ignored. An id counts once, with its highest label and its first text in sort order.
    """
    known = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).dropna()
    drawn = (
        known.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    negatives, positives = (
        drawn.where(F.col("label") == label).orderBy("draw").limit(per_class)
        for label in (0, 1)
    )
    chosen = F.broadcast(materialize(negatives.unionByName(positives)))
    sample = select_id_and_text(docs).join(chosen, "doc_id")
    return materialize(sample.groupBy("draw", "label").agg(F.min("text").alias("text")))
