import hashlib
import random

import pytest

from starcube.llm import decontamination, queries
from starcube.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.brute_force import find_overlaps
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    to_sorted_tuples,
)

SCHEMA = "item_id long, text string"
ITEMS = [
    (2, random_text("a", 40)),
    (10, random_text("a", 20)),
    (10, random_text("a", 20)),
    (None, random_text("b", 15)),
    (4, None),
    (5, "?!"),
]
ITEMS += [
    (6, "One!"),
    (7, random_text("c", 5)),
    (8, random_text("d", 12)),
    (9, "z " * 14),
    (11, random_text("twice", 13)),
]


def make_contaminated_rows() -> list[tuple]:
    rows = [
        (
            n,
            f"{random_text(n, n % 17)} {random_text('a', n % 45).replace('k', 'K').replace(' ', ', ')}",
        )
        for n in range(90)
    ]
    rows += [
        (100, random_text("a", 13) + " y" * 247),
        (101, random_text("a", 13) + " y" * 248),
        (102, "z_" * 700),
    ]
    rows += [
        (103, random_text("b", 15)),
        (104, random_text("c", 5) + " " + random_text("d", 12)),
        (105, random_text("d", 11)),
    ]
    return [
        *rows,
        (106, random_text("long", 90_000) + " " + random_text("a", 14)),
        *make_edge_case_rows(),
    ]


def test_sample_matches_brute_force(spark, sample_folder, sample_rows, sample_column):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in find_overlaps(
            sample_rows, sample_column("benchmark", "text").items()
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        queries.benchmark_contamination(spark, sample_folder)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_edge_cases_and_short_items_match_brute_force(
    spark, configure, monkeypatch, huge_benchmark
):
    if huge_benchmark:
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(4)
    rows = make_contaminated_rows() + [
        (n, " ".join(rng.choices("pq", k=200))) for n in range(200, 220)
    ]
    items = [*ITEMS, (12, " ".join(rng.choices("pq", k=200)))]
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, rows), make_documents_df(spark, items, SCHEMA)
    )
    assert to_sorted_tuples(overlap_df.drop("text_key")) == to_sorted_tuples(
        find_overlaps(rows, items)
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = make_contaminated_rows()
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_contaminated(docs_df, spark.createDataFrame(ITEMS, SCHEMA))
    expected = [
        row
        for row, overlap in zip(rows, find_overlaps(rows, ITEMS), strict=True)
        if not overlap[-1]
    ]
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_tables(spark):
    assert (
        compute_benchmark_overlap(
            make_documents_df(spark, []), spark.createDataFrame(ITEMS, SCHEMA)
        ).collect()
        == []
    )
    overlap_df = compute_benchmark_overlap(
        make_documents_df(spark, [(1, "a b")]), spark.createDataFrame([], SCHEMA)
    )
    assert to_sorted_tuples(overlap_df.drop("text_key")) == [(1, 2, 0, [], False)]
