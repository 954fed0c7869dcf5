"""Collect stage metrics from the Spark driver's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_read: int
    rows_shuffled: int
    rows_written: int
    bytes_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_metrics = []

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield stage_metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        row_counts = (
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        stage_metrics.append(
            StageMetrics(
                stage.numCompleteTasks(), *row_counts, stage.shuffleWriteBytes()
            )
        )
