import pytest
from pyspark.errors import AnalysisException

from starcube.llm.language_id import ByteNetwork, identify_languages, train_byte_cnn
from starcube.llm.model_store import load_model, save_model
from starcube.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from starcube.llm.toxicity import Lexicon
from tests.llm.corpus import make_documents_df, random_text, to_sorted_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, random_text(n, 30), "small", 1) for n in range(8)] + [
        (n, random_text(n, 30).upper(), "big", 0) for n in (8, 9, 10)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, label int"
    ).coalesce(1)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path, labelled):
    model = train_quality_model(labelled, labelled)
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, QualityModel, f"{tmp_path}/model")
    assert to_sorted_tuples(score_quality(labelled, loaded)) == to_sorted_tuples(
        score_quality(labelled, model)
    )


def test_byte_cnn_round_trip_preserves_predictions(spark, tmp_path, labelled):
    model = train_byte_cnn(labelled, steps=20)
    docs_df = make_documents_df(spark, [(1, "ba ke"), (2, "BA KE"), (3, None)])
    save_model(spark, model, f"{tmp_path}/model")
    loaded = load_model(spark, ByteNetwork, f"{tmp_path}/model")
    assert to_sorted_tuples(identify_languages(docs_df, loaded)) == to_sorted_tuples(
        identify_languages(docs_df, model)
    )


def test_saved_lexicon_cannot_be_overwritten_or_loaded_as_wrong_type(spark, tmp_path):
    # The lexicon terms are synthetic.
    lexicon = Lexicon(
        {"zork*": 1.5, "ñu": 0.1}, exceptions=("zorkish",), length_power=0.7
    )
    path = f"{tmp_path}/model"
    save_model(spark, lexicon, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, Lexicon({}), path)
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, QualityModel, path)
    assert load_model(spark, Lexicon, path) == lexicon
