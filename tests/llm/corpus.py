"""Small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke li mo nu pra sto tel vin dor é ßu ña".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label size shard draw text_key row spans start fingerprint n_words kept _salt count copy".split()


def random_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blanks, unusual characters, very long words and texts, duplicates and boundary IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (
            9005,
            "no\u00a0break\u2003em \u0085 İstanbul K ǅ 😀😀 \x00 \x1f e\u0301 it's  <|endoftext|> a.b, c\n\n d ",
        ),
        (9006, "x" * 5000 + " " + "é" * 41),
        (9007, random_text("long", 90_000)),
        (9008, random_text("twice", 40)),
        (9008, random_text("twice", 40)),
        (9008, random_text("same id", 30)),
        (None, random_text("no id", 30)),
        (None, None),
        (2**63 - 1, random_text("no id", 30)),
        (-(2**63), random_text("smallest", 20)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose column name collisions."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
