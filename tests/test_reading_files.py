"""Test the delimited and multi-section file readers. All inputs, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import AnalysisException

from starcube.etl import extraction
from starcube.functions import delimited
from starcube.sources.archive import resolve_export_folder, read_archive, unpack_archive
from starcube.sources.delimited_tables import TABLE_COLUMNS, select_records
from starcube.sources.exports import (
    ExportFormat,
    read_manifest_exports,
    read_export_folder,
    read_export_pair,
)
from starcube.sources.single_files import read_delimited, read_sections
from tests.builders import (
    day,
    make_export,
    facts_text,
    metadata_text,
    write_export,
    write_tables,
)
from tests.comparison import collect_sorted


@pytest.fixture
def file(tmp_path):
    def write_file(text, charset="utf-8"):
        (tmp_path / "file.csv").write_bytes(text.encode(charset))
        return str(tmp_path / "file.csv")

    return write_file


def test_read_delimited_returns_strings_unless_types_are_inferred(spark, file):
    path = file('code,name\n007,"a, ""b"""\n8,NA\n')
    assert collect_sorted(read_delimited(spark, path, ",")) == [
        ("007", 'a, "b"'),
        ("8", "NA"),
    ]
    assert collect_sorted(
        read_delimited(spark, path, ",", infer_types=True), "code"
    ) == [(7,), (8,)]


def test_header_only_file_returns_empty_dataframe(spark, file):
    df = read_delimited(spark, file("a;b\n"))
    assert (df.columns, df.count()) == (["a", "b"], 0)


def test_missing_path_raises(spark, tmp_path, file):
    missing_path = str(tmp_path / "missing")
    for reader in (read_delimited, read_sections, read_export_folder):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            reader(spark, missing_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_export_pair(spark, file(metadata_text()), missing_path)


def test_every_section_has_its_own_header(spark, file):
    text = '\ufeff"One"\r\na,b.c,a\r\n1,"Two",x\r\n2,"x\r\n\r\n""Two""\r\n"\n\n "Two" \nc\n"Bad"\nd\n1,2\n"One"\ne\n5'
    tables, malformed_sections = read_sections(spark, file(text), ",")
    assert {name: df.columns for name, df in tables.items()} == {
        "One": ["a", "b.c"],
        "Two": ["c"],
    }
    assert collect_sorted(tables["One"]) == [("1", "Two"), ("2", 'x\n\n"Two"\n')]
    assert tables["Two"].isEmpty()
    assert malformed_sections == ["Bad"]


def test_preserves_embedded_quotes(spark, file):
    tables, _ = read_sections(spark, file('"Odd"\na;b\n1"2";"x"\n"c","d";3\n'))
    assert collect_sorted(tables["Odd"]) == [('1"2"', "x"), ('c","d', "3")]


@pytest.mark.parametrize("charset", ["cp1252", "utf-16"])
def test_reads_non_utf8_encodings(spark, file, charset):
    tables, _ = read_sections(
        spark, file('"Prices"\nName;Unit\nCafé;€\n', charset), charset=charset
    )
    assert collect_sorted(tables["Prices"]) == [("Café", "€")]


@pytest.mark.parametrize("separator", ["", ";;", '"', "\n"])
def test_export_format_rejects_invalid_separator(separator):
    with pytest.raises(ValueError, match="separator"):
        ExportFormat(separator)


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_csv_writer_output_round_trips(spark, configure, tmp_path, whole_file_bytes):
    configure("spark.sql.files.maxPartitionBytes", 1_500)
    rng = random.Random(8)
    expected = []
    for export_id, (separator, line_breaks) in enumerate(
        [("|", "\n"), ("\\", ""), ("§", "\n")]
    ):
        tokens = ["a", "é", " ", '"', '""', separator, line_breaks]
        records = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in "abc"]
            for _ in range(200)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerows(["abc", *records])
        write_export(
            tmp_path, export_id, "", buffer.getvalue(), issued=0, separator=separator
        )
        expected += [
            (export_id, n, *(field or None for field in record))
            for n, record in enumerate(records, 1)
        ]

    exports = read_export_folder(
        spark, str(tmp_path), ExportFormat(whole_file_bytes=whole_file_bytes)
    )
    records = select_records(exports.parse_facts(dict(zip("abc", "abc"))))
    assert collect_sorted(records, "export_id", "record_no", *"abc") == expected


@pytest.mark.parametrize("parse", ["parse_metadata", "parse_facts"])
def test_block_reads_match_whole_file_reads(spark, configure, data_folders, parse):
    export_dir = resolve_export_folder(spark, data_folders["awkward"])

    def parse_records(**format_options):
        parsed_df = getattr(
            read_export_folder(spark, export_dir, ExportFormat(**format_options)), parse
        )()
        records_df = parsed_df.selectExpr(
            *TABLE_COLUMNS, "record_no", "if(record_no > 0, fields, NULL)"
        )
        return sorted(records_df.collect(), key=repr)

    whole_file_rows = parse_records()
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    assert parse_records(whole_file_bytes=10) == whole_file_rows


def test_reads_compressed_and_nested_files_without_manifest(spark, tmp_path):
    write_export(
        tmp_path / "march",
        1,
        metadata_text(),
        facts_text({"trips_daily": "1"}, separator=","),
    )
    (tmp_path / "2.facts.csv.gz").write_bytes(
        gzip.compress(facts_text({"trips_daily": "2"}, separator=",").encode())
    )
    (tmp_path / "notes.facts.csv").write_text("no export")
    exports = read_export_folder(spark, str(tmp_path), ExportFormat(separator=","))
    assert collect_sorted(
        extraction.extract_raw_facts(exports), "export_id", "trips_1"
    ) == [(1, "1"), (2, "2")]


def test_unreadable_files_are_reported(spark, tmp_path, caplog):
    write_export(tmp_path, 1, "", facts_text({}) + '"never closed;', issued=0)
    write_export(tmp_path, 2, "", "", issued=0)
    write_export(tmp_path, 3, "", "a;b\n", issued=0)
    write_export(tmp_path, 4, "", facts_text({}), issued=0, separator="")
    report_path = str(tmp_path / "report")
    assert collect_sorted(
        extraction.extract_conformed_facts(
            read_export_folder(spark, str(tmp_path)), report_path
        ),
        "export_id",
    ) == [(4,)]
    problems = collect_sorted(spark.read.parquet(report_path), "export_id", "problem")
    assert problems == [(1, "broken"), (2, "absent"), (3, "missing_columns")]
    assert caplog.messages == [
        f"3 files or sections could not be read; all are listed in {report_path}"
    ]


@pytest.mark.parametrize(
    "read", [extraction.section_fields, extraction.summarize_exports]
)
def test_malformed_section_report_is_not_truncated(spark, tmp_path, read):
    for export_id in range(25):
        export_dir = write_export(
            tmp_path / "exports",
            export_id,
            f'"Part{export_id}"\na\n1;2\n',
            facts_text(),
        )
    read(read_export_folder(spark, export_dir), str(tmp_path / "report"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report"))) == [
        (n, f"Part{n}", "broken") for n in range(25)
    ]


@pytest.mark.parametrize("parse", ["parse_metadata", "parse_facts"])
def test_unbalanced_quotes_parse_identically_in_whole_file_block_and_gzip_reads(
    spark, configure, monkeypatch, tmp_path, parse
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    monkeypatch.setattr(delimited, "MAX_RECORD_BYTES", 300)
    valid_text = '"One"\na;b\n1;"two\n\nlines"\n"Notes"\nc;d\n'
    bad_line = '5" wheel;x\n'
    suffixes = [
        "",
        bad_line,
        bad_line + "y;z\n" * 9,
        bad_line + "y;z\n" + bad_line,
        bad_line + "y;z\n" * 99 + bad_line + '"Last"\ne\n',
    ]
    texts = [*(valid_text + suffix for suffix in suffixes), bad_line + valid_text, "\n"]
    for case_id, text in enumerate(texts):
        write_export(tmp_path, case_id, text, text)
        write_export(tmp_path, 100 + case_id, *["\n" * 1_350 + text] * 2)
        for file_type in ("metadata", "facts"):
            (tmp_path / f"{200 + case_id}.{file_type}.csv.gz").write_bytes(
                gzip.compress(text.encode())
            )

    parsed_df = getattr(
        read_export_folder(spark, str(tmp_path), ExportFormat(whole_file_bytes=1_000)),
        parse,
    )()
    records = parsed_df.selectExpr(
        *TABLE_COLUMNS, "record_no", "if(record_no > 0, fields, NULL)"
    )
    records = records.drop("issued_at").collect()
    whole_file_rows, block_rows, gzip_rows = (
        sorted(
            ((row[0] % 100, *row[1:]) for row in records if row[0] // 100 == read_mode),
            key=repr,
        )
        for read_mode in range(3)
    )
    assert whole_file_rows == block_rows == gzip_rows
    if parse == "parse_metadata":
        assert {(row[0], row[2]) for row in whole_file_rows if row[3] == "broken"} == {
            (n, "Notes") for n in (1, 2, 3, 4)
        }
        assert [
            row[0] for row in whole_file_rows if row[-1] == ["1", "two\n\nlines"]
        ] == [0, 1, 2, 3, 4]


def test_multiple_fact_files_for_one_export_raise(spark, tmp_path):
    for month in ("march", "april"):
        write_export(tmp_path / month, 1, "", facts_text())
    with pytest.raises(Exception, match="export 1 has several facts files"):
        read_export_folder(spark, str(tmp_path))


def test_unpack_archive_restores_contents_without_overwriting_files(spark, tmp_path):
    archived_exports = [
        make_export(1, "\ufeffé\r\n", "new"),
        make_export(2, None, "a;b"),
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/1.facts.csv").write_text("old")
    unpack_archive(
        read_archive(spark, write_tables(tmp_path, export_files=archived_exports)),
        str(tmp_path / "exports"),
    )
    contents = {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("exports/*.csv")
    }
    assert contents == {
        "1.metadata.csv": "\ufeffé\r\n",
        "1.facts.csv": "old",
        "2.facts.csv": "a;b",
    }


def test_reads_only_exports_listed_in_manifests(spark, tmp_path):
    for export_id in (1, 2, 3):
        write_export(tmp_path, export_id, metadata_text(), facts_text({}))
    manifest_rows = [(1, day(0), None), (3, day(0), None)]
    manifests_df = spark.createDataFrame(
        manifest_rows, "export_id bigint, issued_at timestamp, field_sep string"
    )
    assert collect_sorted(
        extraction.extract_raw_facts(
            read_manifest_exports(manifests_df, str(tmp_path))
        ),
        "export_id",
    ) == [(1,), (3,)]


def test_resolve_export_folder_uses_existing_exports_directory(spark, tmp_path):
    export_dir = write_export(tmp_path / "exports", 1, metadata_text(), facts_text())
    assert resolve_export_folder(spark, str(tmp_path)) == export_dir
