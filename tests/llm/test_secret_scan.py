import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from starcube.llm import queries
from starcube.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from starcube.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets
from tests.llm.brute_force import find_base_secrets
from tests.llm.corpus import make_documents_df, make_edge_case_rows, to_sorted_tuples

# Every password, key and token in this file is made up for the tests.
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀é",
    "abc",
]
FRAGMENTS += ["AKIA", "0f" * 6, "Q7" * 4]


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_sample_matches_brute_force(spark, sample_folder, sample_rows, capsys):
    findings_df = queries.secret_findings(spark, sample_folder)
    texts = dict(sample_rows)
    for row in findings_df.collect():
        spans = find_base_secrets(texts.pop(row.doc_id), whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
    findings_df.explain()
    assert not texts and "Python" not in capsys.readouterr().out


def test_patterns_match_brute_force_on_edge_cases(spark):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (500, "secret=token: abcdefg"),
        (501, "é token=abcdefg " * 3000),
        (502, "AKIA" + "Q7" * 8),
    ]
    findings = find_secrets(make_documents_df(spark, rows)).collect()
    base_findings = [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.kind != "random"],
        )
        for row in findings
    ]
    assert to_sorted_tuples(base_findings) == to_sorted_tuples(
        (doc_id, find_base_secrets(text)) for doc_id, text in rows
    )


def test_findings_span_the_whole_assignment_but_filter_on_its_value(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"0f" * 12}" password=short secret:abcdef')]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:2:35,hex:11:35,assign:52:65"
    actual = queries.secret_findings(spark, str(tmp_path)).first()
    assert list(actual) == [
        1,
        2,
        0,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    ]


def test_flags_random_tokens_and_ignores_patterned_tokens(spark):
    secrets = [
        t
        for encoding in ("base32", "base62", "base64url")
        for n in (24, 48)
        for t in random_tokens(encoding, n, 50)
    ]
    words = "release candidate internal customer overview regional annotation operation".split()
    rng = random.Random(6)
    non_secrets = [
        f"{sep.join(rng.sample(words, 3))}{sep}{n}"
        for n in range(100)
        for sep in ("", "_", "/")
    ]
    non_secrets += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "aB1" * 12,
        "internationalization",
        "1" * 20,
        "-" * 40,
    ]
    tokens = secrets + non_secrets
    findings = find_secrets(
        make_documents_df(spark, [(n, f"é {token}.") for n, token in enumerate(tokens)])
    ).collect()
    flagged = [
        row
        for row in findings
        if list(map(tuple, row.spans)) == [(2, 2 + len(tokens[row.doc_id]), "random")]
    ]
    assert len(flagged) >= 0.93 * len(secrets)
    assert not [row for row in findings if row.doc_id >= len(secrets) and row.spans]


def test_each_randomness_test_is_calibrated_and_detects_its_pattern(spark):
    patterned_tokens = [
        "aB1" * 12,
        "thequickbrownfoxjumpsoverthelazydoG",
        "0f1e2d3c4b5a6978" * 2,
        "0123456789abcdef" * 3,
    ]
    tokens_df = spark.createDataFrame(
        patterned_tokens + random_tokens("base62", 40, 1000), "string"
    )
    p_values = np.array(
        tokens_df.select(
            run_randomness_tests(F.col("value"), infer_encoding(F.col("value")))
        ).collect()
    )[:, 0]
    assert (np.diag(p_values[:4]) < 0.001).all()
    rejection_rates = (p_values[4:] < 0.05).mean(axis=0)
    assert ((rejection_rates > 0.01) & (rejection_rates < 0.08)).all()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f'😀 token = "{"0f" * 15}", secret:x-{"a1" * 12}-y end'),
        (2, "AKIA" + "Q7" * 8),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    redacted_df = redact_secrets(docs_df)
    expected = [
        (1, '😀 token = "[REDACTED]", secret:[REDACTED] end'),
        (2, "[REDACTED]"),
        *make_edge_case_rows(),
    ]
    assert redacted_df.columns == docs_df.columns and to_sorted_tuples(
        redacted_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
