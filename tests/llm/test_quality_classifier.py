import zlib

import numpy as np
import pyarrow as pa
import pytest

from starcube.llm import queries
from starcube.llm.optimizers import dual_coordinate_descent
from starcube.llm.quality_classifier import (
    _collect_training_data,
    drop_low_quality,
    extract_ngram_features,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(seed: object) -> str:
    """Generate synthetic low-quality text by repeating a few random words."""
    return " ".join(word for word in random_text(seed, 6).split() for _ in range(10))


def test_dual_coordinate_descent_maximizes_margin_within_cost_bounds():
    rows = [
        (np.array([0, 1]), np.array(point, float))
        for point in [(2, 0), (5, 1), (0, 1), (0, 4)]
    ]
    signs = np.array([1, 1, -1, -1])
    assert dual_coordinate_descent(
        rows, signs, np.full(4, 9.0), 2, tolerance=1e-9
    ) == pytest.approx([0.5, -1])
    assert dual_coordinate_descent(
        rows, signs, np.full(4, 0.5), 2, tolerance=1e-9
    ) == pytest.approx([0.5, -0.5])


def test_log_count_ratios_reflect_relative_frequency_and_ignore_rare_features():
    assert np.sign(
        log_count_ratios(np.array([8, 0, 2, 1]), np.array([0, 80, 20, 1]))
    ).tolist() == [-1, 1, 0, 0]


def test_features_are_independent_of_other_texts_in_batch():
    text_indices, feature_ids = extract_ngram_features(
        pa.array(["b a", None, "a a b", "b"])
    )
    assert (
        feature_ids[text_indices == 2].tolist()
        == extract_ngram_features(pa.array(["a a b"]))[1].tolist()
    )


def test_collects_each_class_in_sampling_order_up_to_feature_budget(spark):
    rows = [(-(2**63) + n, int(n > 2), f"word{n}") for n in range(9, -1, -1)]
    sample_df = spark.createDataFrame(rows, "draw long, label int, text string")
    features, labels = _collect_training_data(sample_df, max_indicators=7)
    assert labels.tolist() == [0, 0, 0, 1, 1, 1, 1]
    assert [row.tolist() for row in features] == [
        extract_ngram_features(pa.array([f"word{n}"]))[1].tolist() for n in range(7)
    ]


def test_held_out_accuracy(spark, sample_folder, sample_column):
    label_by_id = sample_column("labels", "quality")
    predictions = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_drops_low_quality_text_with_unseen_words_and_scores_edge_cases(spark):
    rows = [
        (n, random_text(n, 60) if n % 4 else make_low_quality_text(n))
        for n in range(400)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    labels += [(0, 0), (None, 1), (9001, 0), (9002, None), (9008, 1), (777, 1)]
    model = train_quality_model(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        per_class=80,
    )
    unseen_df = make_documents_df(
        spark, [(1, random_text("new", 60)), (2, "zip " * 20 + "zap " * 20)]
    )
    filtered_df = drop_low_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    predictions = score_quality(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_handles_missing_classes_and_empty_input(spark, labels, side):
    docs_df = make_documents_df(spark, [(1, "text")])
    model = train_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert np.sign(score_quality(docs_df, model).first().score - 0.5) == side
    assert score_quality(make_documents_df(spark, []), model).collect() == []
