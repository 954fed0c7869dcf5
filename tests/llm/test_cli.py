import pytest

from starcube.llm import cli
from tests.llm.corpus import make_documents_df, random_text, to_sorted_tuples


def test_job_writes_output(spark, tmp_path):
    make_documents_df(spark, [(1, random_text(1, 60)), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(
        ["rule_verdicts", "--data", str(tmp_path), "--output", f"{tmp_path}/verdicts"]
    )
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert to_sorted_tuples(output_df.select("doc_id", "n_words", "base_failed")) == [
        (1, 60, False),
        (2, 0, True),
    ]


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert all(f"{job.__name__} {job.__doc__}" in help_text for job in cli.JOBS)
