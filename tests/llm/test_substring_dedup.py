import hashlib
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from starcube.llm import queries
from starcube.llm.substring_dedup import (
    _join_block_texts,
    duplicate_factors,
    factorize,
    remove_duplicate_spans,
)
from tests.llm.brute_force import windows, remove_previously_seen_spans
from tests.llm.corpus import (
    split_on_whitespace,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    to_sorted_tuples,
)

SMALL_VOCAB_WORD_LISTS = st.lists(
    st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=25
)


@given(SMALL_VOCAB_WORD_LISTS, SMALL_VOCAB_WORD_LISTS, st.integers(1, 5))
def test_factors_cover_all_shared_windows_including_across_factor_boundaries(
    block, base, width
):
    factors = list(
        factorize(
            " ".join(block).encode(), " ".join(base).encode(), width, range(len(block))
        )
    )
    assert all(
        block[start:end] == base[base_start : base_start + end - start]
        for start, end, base_start in factors
    )
    shared_offsets = [
        offset
        for offset, window in enumerate(windows(block, width))
        if window in windows(base, width)
    ]
    assert [
        offset for start, end, _ in factors for offset in range(start, end - width + 1)
    ] == shared_offsets


def test_sample_matches_brute_force(spark, sample_folder, sample_rows):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for (doc_id, text), remaining_words in zip(
            sample_rows, remove_previously_seen_spans(sample_rows, 13), strict=True
        )
        for n_words in [len(split_on_whitespace(text))]
    ]
    assert to_sorted_tuples(
        queries.substring_dedup(spark, sample_folder)
    ) == to_sorted_tuples(expected)


def test_edge_cases_and_heavily_duplicated_passage_match_brute_force(spark):
    passage = random_text("hot", 60)
    rng = random.Random(2)
    rows = [
        (doc_id, f"{random_text(doc_id, 9)}\n{passage}\t{random_text(-doc_id, 9)} ")
        for doc_id in range(160, 100, -1)
    ]
    rows += [(doc_id, " ".join(rng.choices("ab", k=80))) for doc_id in range(200, 240)]
    rows += [
        (1, random_text("own", 20) + " " + random_text("own", 20)),
        (2, random_text("hot", 12)),
        (3, "a " * 900),
        (4, "a " * 13),
    ]
    rows += [
        *make_edge_case_rows(),
        (9500, random_text("long", 3000)),
        (5, random_text("twice", 20)),
    ]
    deduplicated = remove_duplicate_spans(
        make_documents_df(spark, rows), block_windows=40
    ).collect()
    expected = [
        (
            doc_id,
            remaining_words,
            len(split_on_whitespace(text)),
            len(split_on_whitespace(text)) - len(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_previously_seen_spans(rows, 13), strict=True
        )
    ]
    assert to_sorted_tuples(
        (r.doc_id, split_on_whitespace(r.text), r.n_words, r.n_removed)
        for r in deduplicated
    ) == to_sorted_tuples(expected)
    texts = {row.doc_id: row.text for row in deduplicated}
    assert texts[102] == f"{random_text(102, 9)}\n{random_text(-102, 9)} "
    assert all(texts[doc_id] == text for doc_id, text in make_edge_case_rows()[:7])


def test_salted_join_spreads_a_skewed_base_block_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    blocks_df = spark.range(3001).selectExpr(
        "id AS doc_id", "0 AS start", "string(id) AS text"
    )
    base_exprs = "if(doc_id % 10 = 0, doc_id - 1, 0) AS base_id", "0 AS base_start"
    pairs_df = _join_block_texts(
        blocks_df.where("doc_id > 0").selectExpr("doc_id", "start", *base_exprs),
        blocks_df,
    )
    rows = pairs_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.doc_id for row in rows) == list(range(1, 3001))
    assert all(
        (row.text, row.base) == (str(row.doc_id), str(row.base_id)) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2
    assert {row.salt for row in rows if row.base_id} == {0}


def test_factor_references_the_earlier_occurrence(spark):
    docs_df = make_documents_df(spark, [(1, "u v a b c d w"), (2, "x a b c d y")])
    assert to_sorted_tuples(
        duplicate_factors(docs_df, min_words=3).drop("text_key")
    ) == [(2, 1, 5, 1, 2)]


def test_empty_input(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
