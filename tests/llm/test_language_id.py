import random
import zlib

import numpy as np
import pytest

from starcube.llm import queries
from starcube.llm.language_id import ByteNetwork, identify_languages, train_byte_cnn
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

SCHEMA = "doc_id long, text string, lang string"


def random_greek_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(n_words))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 257, 3)) for width in (2, 3)]
    model = ByteNetwork(("a", "b"), kernels, rng.normal(size=(6, 2)), np.zeros(2))
    windows = rng.integers(0, 5, (12, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(4), labels]).mean()

    parameters = [*kernels, model.dense, model.bias]
    for parameter, gradient in zip(
        parameters, model.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, sample_folder, sample_column):
    lang_by_id = sample_column("documents", "lang")
    predictions = queries.language_id(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_predicts_from_full_text_and_handles_edge_cases(spark):
    train_rows = [(n, random_text(n, 40), "la") for n in range(200)] + [
        (n, random_greek_text(n, 40), "el") for n in range(5)
    ]
    train_rows += [
        (None, None, "xx"),
        (1, "123", "xx"),
        *((*row, None) for row in make_edge_case_rows()),
    ]
    model = train_byte_cnn(
        make_documents_df(spark, train_rows, SCHEMA), max_documents=50, steps=100
    )
    assert model.languages == ("el", "la")
    rows = [
        (1, random_text(0, 400) + random_greek_text(0, 4000)),
        (2, "12 + 34 = 😀"),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        2,
        9001,
        9002,
        9003,
        None,
    }
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 9007)
    } == {1: "el", 9007: "la"}


def test_empty_input(spark):
    model = train_byte_cnn(make_documents_df(spark, [], SCHEMA))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert tuple(
        identify_languages(make_documents_df(spark, [(1, "word")]), model).first()
    ) == (1, "und", 0)
