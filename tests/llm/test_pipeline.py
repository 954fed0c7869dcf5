from collections import Counter

import pytest

import corpus_pipeline
from starcube.llm.frames import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = [(n, random_text(n, 80)) for n in range(60)]
# The low-quality text and the password are synthetic test data.
LOW_QUALITY_DOCS = [
    (n, random_text(n, 80).replace(" ", "### ")) for n in range(100, 130)
]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (200, random_text(1, 80)),
    (201, f"{random_text(201, 60)} {random_text('item', 20)}"),
]
DUPLICATE_AND_CONTAMINATED_DOCS.append(
    (202, f"{random_text(202, 80)} passwd=opensesame")
)


def table(spark, rows):
    return make_documents_df(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    table(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_AND_CONTAMINATED_DOCS
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, random_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_packs_only_clean_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        *range(60),
        202,
    }


def test_stages_preserve_schema_and_handle_edge_cases(spark, folder):
    docs_df = table(spark, make_edge_case_rows() + DUPLICATE_AND_CONTAMINATED_DOCS)
    schema = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == schema
    doc_id_counts = Counter(row.doc_id for row in docs_df.collect())
    assert doc_id_counts == Counter(
        [9001, 9004, 9005, 9006, 9007, 9008, 9008, 2**63 - 1, -(2**63), 200, 202]
    )
    redacted = docs_df.where("doc_id = 202").first()
    assert redacted.text.endswith(" passwd=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert (
        Counter(
            row.doc_id
            for row in corpus_pipeline.pack(spark, docs_df, folder).collect()
            if row.start == 0
        )
        == doc_id_counts
    )


def test_empty_input(spark, folder):
    assert all(
        stage(spark, table(spark, []), folder).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
