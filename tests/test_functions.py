"""Test column functions against Python reference implementations. Malformed measure values are synthetic."""

import hashlib
import math
import random
import re
import sys
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starcube.functions.figures import (
    overflows_type,
    extract_numeric_strings,
    rounded_mean,
    classify_symbol,
)
from starcube.functions.text import (
    contains_any,
    build_padded_pattern,
    sql_text,
    strip,
    surrogate_key,
)
from tests.awkward_data import VALID_MEASURE_VALUES, OVERFLOW_MEASURE_VALUES
from tests.comparison import collect_sorted


def parse_number(text):
    text = (text or "").strip()
    is_numeric = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_numeric and math.isfinite(float(text)) else None


def rounded(text):
    if not parse_number(text):
        return parse_number(text)
    with localcontext(prec=400):
        return Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)


def kind(text):
    text = (text or "").strip()
    if parse_number(text) is not None:
        return "number"
    if (provisional_match := re.fullmatch(r"([^*\s]+)\*\*?", text)) and parse_number(
        provisional_match[1]
    ) is not None:
        return "provisional"
    return {"": "empty", ".": "withheld"}.get(text, "junk")


@pytest.fixture(
    scope="module",
    params=["1", "-1"],
    ids=["beside a plain figure", "beside another kind"],
)
def figures(spark, request):
    rng = random.Random(1)
    tokens = [
        "0",
        "1",
        "5",
        "99999999",
        "995",
        ".",
        ".",
        "e",
        "E",
        "-",
        "+",
        " ",
        "\u2009",
        "*",
        "d",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(30_000)}
    texts |= {
        *VALID_MEASURE_VALUES,
        *OVERFLOW_MEASURE_VALUES,
        "1e-999999999",
        "0e99999999999",
        "9" * 400,
        "0" * 60 + "1." + "5" * 60,
    }
    raw_df = spark.createDataFrame(
        [(text, request.param) for text in texts], "text string, other string"
    )
    numbers_df = raw_df.withColumn(
        "number", extract_numeric_strings(["text", "other"])[0]
    )
    value = F.col("number").try_cast("double")
    return numbers_df.select(
        "text",
        value.alias("clean"),
        F.col("number").try_cast("decimal(18,2)").alias("rounded"),
        overflows_type("number", DecimalType(10, 2)).alias("oversize"),
        F.when(value.isNull(), classify_symbol(strip("text")))
        .otherwise("number")
        .alias("kind"),
    ).collect()


def test_parses_only_finite_numeric_strings(figures):
    assert [row for row in figures if row.clean != parse_number(row.text)] == []


def test_rounding_uses_exact_decimal_value(figures):
    in_range = [row for row in figures if abs(rounded(row.text) or 0) < 10**16]
    assert [row for row in in_range if row.rounded != rounded(row.text)] == []


def test_overflow_is_checked_after_rounding(figures):
    assert [
        row for row in figures if row.oversize != (abs(rounded(row.text) or 0) >= 10**8)
    ] == []


def test_value_classification_matches_reference(figures):
    assert [row for row in figures if row.kind != kind(row.text)] == []
    assert len({row.kind for row in figures}) == 5


def test_whitespace_handling_matches_python_strip(spark):
    code_points = [*range(0x3100), 0xFEFF, 0x1F600, sys.maxunicode]
    padded_df = spark.createDataFrame(
        [(f"{chr(code)} a b {chr(code)}",) for code in code_points], "text string"
    )
    results = padded_df.select(
        "text", strip("text"), F.col("text").rlike(build_padded_pattern("a b"))
    ).collect()
    assert [
        text
        for text, *actual in results
        if actual != [text.strip(), text.strip() == "a b"]
    ] == []


def test_surrogate_key_hashes_concatenated_codes_with_null_placeholder(spark):
    codes_df = spark.createDataFrame([("é", None), (None, "é")], "a string, b string")
    expected = [hashlib.md5(text.encode()).hexdigest() for text in ("é|nan", "nan|é")]
    assert [
        key for (key,) in codes_df.select(surrogate_key(["a", "b"])).collect()
    ] == expected


def test_contains_any_matches_literals_case_insensitively(spark):
    titles_df = spark.sql(
        "VALUES ('E-BIKE'), ('Preschool'), ('100%'), ('Walking') AS titles(title)"
    )
    matched_df = titles_df.where(contains_any("title", ["Bike", "school", "%"]))
    assert collect_sorted(matched_df) == [("100%",), ("E-BIKE",), ("Preschool",)]
    assert titles_df.where(contains_any("title", [])).isEmpty()


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's a \\' \\n ${x} \n"
    assert spark.range(1).select(F.expr(sql_text(text))).first()[0] == text


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [("100", 20_001, "0.00"), ("100", 20_000, "0.01"), ("-0.03", 2, "-0.02")],
)
def test_rounded_mean_rounds_once_with_ties_away_from_zero(spark, total, count, mean):
    values_df = spark.range(count).selectExpr(
        f"CAST(if(id = 0, {total}, 0) AS decimal(12, 2)) AS value"
    )
    assert values_df.agg(rounded_mean("value")).first()[0] == Decimal(mean)
