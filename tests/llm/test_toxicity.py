import pytest

from starcube.llm import queries
from starcube.llm.folding import TextNormalizer
from starcube.llm.lexicon_learning import learn_lexicon
from starcube.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

# The insults and their obfuscated spellings are made up for the tests.
LEXICON = Lexicon(
    {"fool": 2, "trash": 2, "nitwit*": 2, "shut up": 3},
    exceptions=("take out the trash", "nitwitty"),
)
LABEL_SCHEMA = "doc_id long, label int"


def test_normalizes_obfuscated_spellings():
    normalize = TextNormalizer().fold
    assert (
        len(
            set(
                normalize(
                    [
                        "fool",
                        "F00L",
                        "foo1",
                        "fооl",
                        "ｆｏｏｌ",
                        "𝐟𝐨𝐨𝐥",
                        "fo\u200bol",
                        "(fool$$$)",
                        "\0fool\n",
                    ]
                )
            )
        )
        == 1
    )
    assert normalize(["tr@5h", "$ap"]) == normalize(["trash", "sap"])
    assert normalize(["455 $", "an\u0303o", "", "!"]) == [" 455 ", " año ", " ", " "]


def test_score_accounts_for_terms_exceptions_and_document_length(spark):
    toxic_texts = [
        "you F00L",
        "such nitwits",
        "shut\n  up!",
        "take out the trash, trash",
    ]
    clean_texts = ["foolproof", "Take out the TRASH.", "nitwitty", "shut the door up"]
    low_density_text = "fool " + random_text(1, 5000)
    high_density_text = random_text(1, 5000) + " fool" * 50
    texts = [*toxic_texts, *clean_texts, low_density_text, high_density_text]
    scored_rows = score_toxicity(
        make_documents_df(spark, list(enumerate(texts))), LEXICON
    ).collect()
    scores = {texts[row.doc_id]: row.score for row in scored_rows}
    assert all(scores[text] > 0.9 for text in toxic_texts) and all(
        scores[text] == 0 for text in clean_texts
    )
    assert 0 < scores[low_density_text] < 0.1 and scores[high_density_text] > 0.9


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({})])
def test_edge_case_rows_score_zero(spark, lexicon):
    assert [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, make_edge_case_rows()), lexicon
        ).collect()
    ] == [0] * 14


def test_learns_stems_and_their_exceptions(spark):
    rows = [
        (n, f"{random_text(n, 60)} zork{random_text(n, 1)} zork{random_text(-n, 1)}")
        for n in range(60)
    ]
    rows += [
        (n, random_text(n, 60) + " zorkish" * (n % 30 == 0)) for n in range(60, 300)
    ]
    labels = [(n, int(n < 60)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (9001, 1),
        (9002, None),
        (9008, 0),
        (777, 1),
    ]
    lexicon = learn_lexicon(
        make_documents_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert list(lexicon.weights) == ["zork*"] and lexicon.exceptions == ("zorkish",)
    unseen_df = make_documents_df(
        spark, [(1, random_text(1, 60) + " z0rkface ZORKHEAD"), (0, "zorkish zorkish")]
    )
    assert all(
        (row.score >= 0.7) == row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
    )


def test_held_out_accuracy(spark, sample_folder, sample_column):
    labels = sample_column("labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, sample_folder).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, sample_folder, "toxic").collect()
    }
    assert training_ids == labels.keys() - {
        row.doc_id for row in scored_rows if row.held_out
    }


def test_empty_input(spark):
    assert (
        learn_lexicon(
            make_documents_df(spark, []),
            spark.createDataFrame([], LABEL_SCHEMA),
            LEXICON,
        )
        == LEXICON
    )
    assert score_toxicity(make_documents_df(spark, []), LEXICON).collect() == []
