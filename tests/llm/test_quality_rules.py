import random

from starcube.llm import queries
from starcube.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_metrics_table,
    compare_policies,
    rules_to_bitmask,
    compute_quality_metrics,
)
from tests.llm.brute_force import measurements
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    to_sorted_tuples,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_sample_matches_brute_force_and_keeps_good_documents(
    spark, sample_folder, sample_rows, sample_column
):
    results = queries.rule_verdicts(spark, sample_folder).collect()
    quality_labels = sample_column("labels", "quality")
    assert to_sorted_tuples(row[:6] for row in results) == to_sorted_tuples(
        (n, *measurements(text)) for n, text in sample_rows
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in results
    )
    assert all(
        row.kept == (quality_labels[row.doc_id] and not row.base_failed)
        for row in results
        if row.doc_id in quality_labels
    )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "b", "#", "😀", " ", " ", "\n", "\r\n", "\t"], k=n)
            ),
        )
        for n in range(200)
    ]
    metrics_df = build_metrics_table(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    assert to_sorted_tuples(metrics_df.select(METRIC_COLUMNS)) == to_sorted_tuples(
        (n, *measurements(text)) for n, text in rows + make_edge_case_rows()
    )
    blank_rows = metrics_df.where("doc_id IN (9001, 9002)").collect()
    assert {row.failure_bits for row in blank_rows} == {
        rules_to_bitmask(["too_few_words"])
    }


def test_policies_and_ablations_need_only_the_stored_metrics_table(spark, tmp_path):
    bullets = [f"- {random_text(n, 9)}" for n in range(9)]
    texts = [
        random_text(0, 80),
        random_text(1, 80).upper(),
        random_text(2, 9).upper(),
        "\n".join(bullets),
        "...\n".join(bullets),
    ]
    build_metrics_table(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert to_sorted_tuples(
        apply_policy(metrics_df).where("kept").select("doc_id", "policy_version")
    ) == [(0, 2), (3, 2)]
    assert to_sorted_tuples(
        compute_rule_ablations(metrics_df).where("n_failed > 0")
    ) == [
        ("many_ellipses", 1, 1, rules_to_bitmask(["mostly_bullets"])),
        ("mostly_bullets", 2, 1, 0),
        ("mostly_capitals", 2, 1, 0),
        ("too_few_words", 1, 0, rules_to_bitmask(["mostly_capitals"])),
    ]
    changes_df = compare_policies(metrics_df, BASE_POLICY, CURRENT_POLICY).select(
        "kept_before", "kept_after", "n_docs"
    )
    assert to_sorted_tuples(changes_df) == [
        (False, False, 1),
        (True, False, 2),
        (True, True, 2),
    ]


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_folder, capsys):
    compute_quality_metrics(
        queries.read_table(spark, sample_folder, "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange")
    )


def test_empty_input(spark):
    metrics_df = build_metrics_table(make_documents_df(spark, []))
    assert apply_policy(metrics_df).collect() == [] and {
        row.n_failed for row in compute_rule_ablations(metrics_df).collect()
    } == {0}
