"""Impute missing yearly trips from the published cells.

The model is multiplicative. It starts from a baseline, the mean per motive and mode, and sequentially applies
observed-to-expected correction factors for population, year and region.
Each factor is a single aggregation over the training rows, kept as a DataFrame so it scales to any number of regions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcube.model import MODE, MOTIVE, PERIOD, POPULATION, REGION
from starcube.scratch import materialize
from starcube.sources.tables import StarSchema

log = logging.getLogger(__name__)

_FACTORS = ((POPULATION, MOTIVE), (PERIOD, MODE), (REGION, MODE), (REGION, MOTIVE))
# Additive smoothing for each factor's numerator and denominator, which shrinks factors with little data towards 1.
_PRIOR_TRIPS = 5
# Cap observations at this multiple of the expected value so that a misplaced decimal point cannot distort a factor.
_MAX_OBSERVED_TO_EXPECTED_RATIO = 4


def impute_trips(star: StarSchema) -> DataFrame:
    """Return ``predicted_trips`` and ``baseline_trips`` for ``missing`` estimates and ``held_out`` test rows.

    The holdout set (one eighth) is selected by the first digit of ``fact_id`` and excluded from training.
    """
    role_sql = """CASE WHEN trips_yearly IS NULL THEN 'missing'
                   WHEN left(fact_id, 1) IN ('0', '1') THEN 'held_out'
                   ELSE 'training' END AS row_role"""
    cells = star.estimates.selectExpr("*", role_sql)
    is_training = "row_role = 'training'"

    baseline_keys = [MOTIVE.column, MODE.column]
    baseline_stats = materialize(
        cells.where(is_training)
        .groupBy(*baseline_keys)
        .agg(F.sum("trips_yearly").alias("trips"), F.count("*").alias("n"))
    )
    overall_mean = baseline_stats.selectExpr("double(sum(trips)) / sum(n)").scalar()
    cells = (
        cells.join(baseline_stats, baseline_keys, "left")
        .withColumn(
            "baseline_trips",
            F.coalesce(F.expr("double(trips) / n"), overall_mean, F.lit(0.0)),
        )
        .withColumn("expected", F.expr("greatest(baseline_trips, 0)"))
    )

    # Sum integer thousandths so that the factors do not depend on summation order.
    observed_sum_sql = f"sum(bigint(1000 * least(greatest(double(trips_yearly), 0), {_MAX_OBSERVED_TO_EXPECTED_RATIO} * expected + 1)))"
    prior = 1000 * _PRIOR_TRIPS
    factor = F.expr(
        f"({observed_sum_sql} + {prior}) / (sum(bigint(1000 * expected)) + {prior}) AS factor"
    )
    for dimensions in _FACTORS:
        keys = [dimension.column for dimension in dimensions]
        factors = materialize(
            cells.where(is_training).groupBy(*keys).agg(factor), "factors"
        )
        cells = cells.join(factors, keys, "left").withColumn(
            "expected", F.expr("expected * coalesce(factor, 1)")
        )
        cells = cells.drop("factor")

    return cells.where(f"NOT {is_training}").selectExpr(
        "fact_id",
        "row_role",
        "trips_yearly AS actual_trips",
        "expected AS predicted_trips",
        "baseline_trips",
    )


def evaluate_holdout(predictions: DataFrame) -> Row:
    """Log and return the holdout size (``n_rows``) and mean absolute errors (``model`` and ``baseline``)."""
    metrics = (
        predictions.where("row_role = 'held_out'")
        .selectExpr(
            "count(*) AS n_rows",
            "avg(abs(actual_trips - predicted_trips)) AS model",
            "avg(abs(actual_trips - baseline_trips)) AS baseline",
        )
        .first()
    )
    log.info(
        "mean absolute error on %d held-out cells: model %s, baseline %s", *metrics
    )
    return metrics
