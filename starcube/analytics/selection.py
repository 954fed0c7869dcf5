"""Helpers for filtering facts by dimension member title, cohort or year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.text import contains_any
from starcube.model import PERIOD, SEGMENT_COLUMNS, Dimension
from starcube.sources.tables import StarSchema

# Keywords that the business queries match against dimension member titles.
SHOPPING_KEYWORDS = ("groceries", "shopping")
WEST_KEYWORDS = ("west",)
CYCLING_KEYWORDS = ("bike", "bicycle")
COMMUTING_KEYWORDS = ("work", "commut")
EDUCATION_KEYWORDS = ("education", "course", "school")


def filter_by_title(
    facts: DataFrame, star: StarSchema, dimension: Dimension, keywords: Iterable[str]
) -> DataFrame:
    """Keep facts whose member title in ``dimension`` contains any of the keywords."""
    members = star.titles(dimension, "title").where(contains_any("title", keywords))
    return facts.join(members, dimension.column, "left_semi")


def with_titles(
    facts: DataFrame, star: StarSchema, **title_columns: Dimension
) -> DataFrame:
    """Add each dimension's title as a column named after its keyword argument. Unmatched facts are dropped."""
    for name, dimension in title_columns.items():
        facts = facts.join(star.titles(dimension, name), dimension.column)
    return facts


def filter_matched_facts(
    facts: DataFrame, star: StarSchema, *dimensions: Dimension
) -> DataFrame:
    """Keep facts that have a matching member in every given dimension."""
    for dimension in dimensions:
        facts = facts.join(star.keys(dimension), dimension.column, "left_semi")
    return facts


def filter_by_cohort(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep facts for the segments in ``cohort``, which must be a top-k result so it is always safe to broadcast."""
    return facts.join(
        F.broadcast(cohort.select(*SEGMENT_COLUMNS)), list(SEGMENT_COLUMNS), "left_semi"
    )


def with_year(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Keep facts whose period is a calendar year and add a ``year`` column."""
    pattern = star.codes.year_pattern
    yearly_facts = facts.where(F.col(PERIOD.column).rlike(pattern))
    return yearly_facts.withColumn(
        "year", F.regexp_extract(PERIOD.column, pattern, 1).try_cast("int")
    )


def total(column: str, alias: str) -> Column:
    """Return an aggregate expression that sums a measure or its subtotals, cast to ``decimal(22,2)``."""
    return F.expr(f"CAST(sum({column}) AS decimal(22, 2)) AS {alias}")
