"""Secret detection and redaction using only built-in Spark expressions.

Three regexes match known secret formats. Any other long token in a known encoding is treated as a secret unless the
tests in ``randomness`` classify it as non-random. A corpus has many such tokens, and statistical power grows with
token length, so the false discovery rate is controlled separately for each encoding and length bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.frames import let, text_or_empty, select_id_and_text
from starcube.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
PLACEHOLDER = "[REDACTED]"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
TOKEN_PATTERN = r"[\w+/-]{16,}+"

# p-values are binned on a log scale, with 20 steps per power of ten.
_STEPS_PER_DECADE = 20
_MAX_STEP = 15 * _STEPS_PER_DECADE
_LENGTH_CLASSES = 64


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values. Recursive doubling avoids an array copy per element."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    secret_length: Callable[[Column], Column],
    prefilter: Column,
) -> Column:
    """Return the span of the last ``secret_length`` characters of each match, skipping matches where that is null.

    ``prefilter`` is a cheap condition that must be true whenever such a match exists.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = (end - secret_length(match)).alias("start")
        return F.struct(
            start,
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(
            matches,
            _prefix_scan(segment_lengths, lambda left, right: left + right),
            build_span,
        )

    spans = F.filter(
        let(_extract_matches(text, pattern), locate_matches),
        lambda span: span["start"].isNotNull(),
    )
    return F.when(prefilter, spans).otherwise(F.array())


def _assignment_secret_length(whole: bool, match: Column) -> Column:
    value_length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
    return F.when(
        value_length >= MIN_VALUE_LENGTH, F.length(match) if whole else value_length
    )


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and p-value bin (``step``), or null for a plain number or word.

    Tokens without digits are tested only if they are long and mixed-case, since those could plausibly be random.
    """

    def compute_score(encoding: Column) -> Column:
        stratum = F.concat(
            encoding["name"],
            F.lit("/"),
            F.floor(2 * F.log2(F.length(token))).cast("string"),
        )
        step = F.least(
            F.floor(-_STEPS_PER_DECADE * F.log10(randomness_p_value(token, encoding))),
            F.lit(_MAX_STEP),
        )
        return F.when(
            encoding.isNotNull(), F.struct(stratum.alias("stratum"), step.alias("step"))
        )

    is_candidate = token.rlike(
        "^(?:(?=.*[0-9])(?=.*[A-Za-z])|(?=.*[a-z])(?=.+[A-Z]).{32})"
    )
    return F.when(is_candidate, let(infer_encoding(token), compute_score))


def compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.02
) -> dict[str, int]:
    """Compute each stratum's Benjamini-Hochberg cutoff: the minimum ``step`` at which a token counts as non-random.

    Uses all distinct tokens in the corpus. Among tokens classified as non-random, the expected fraction that is
    actually random is at most ``false_discovery_rate``. Strata with no discoveries are omitted.
    """
    tokens = docs.select(
        F.explode_outer(_extract_matches(text_or_empty(), TOKEN_PATTERN)).alias("token")
    ).distinct()
    histogram = (
        tokens.select(F.inline(F.array(_score_token(F.col("token")))))
        .dropna()
        .groupBy("stratum", "step")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(stratum_window)
    is_significant = F.pow(
        10, -F.col("step") / _STEPS_PER_DECADE
    ) <= false_discovery_rate * F.col("rank_share")
    cutoffs = (
        histogram.withColumn("rank_share", rank_share)
        .where(is_significant)
        .groupBy("stratum")
        .min("step")
    )
    return dict(cutoffs.take(len(ENCODINGS) * _LENGTH_CLASSES))


def find_secret_spans(
    text: Column, cutoffs: Mapping[str, int], whole_assignments: bool = False
) -> Column:
    """Return the secret spans (``kind``, ``start``, ``end``) in a non-null text, sorted by start and then kind.

    Offsets are zero-based code points and ``end`` is exclusive. An assignment's span covers its value, or starts at
    its name if ``whole_assignments`` is set. A random token is omitted if a regex already matched the identical span.
    """
    cutoff_map = F.map_from_arrays(F.lit(["", *cutoffs]), F.lit([0, *cutoffs.values()]))

    def is_random(token: Column) -> Column:
        no_cutoff = F.lit(_MAX_STEP + 1)
        return let(
            _score_token(token),
            lambda score: score["step"]
            < F.coalesce(cutoff_map[score["stratum"]], no_cutoff),
        )

    def find_all_spans(tokens: Column, random_mask: Column) -> Column:
        def any_token_matches(pattern: str) -> Column:
            return F.exists(tokens, lambda token: token.rlike(pattern))

        token_spans = _find_match_spans(
            text, TOKEN_PATTERN, "random", F.length, F.array_contains(random_mask, True)
        )
        secret_length = partial(_assignment_secret_length, whole_assignments)
        return F.concat(
            _find_match_spans(
                text,
                ASSIGNMENT_PATTERN,
                "assign",
                secret_length,
                text.contains(":") | text.contains("="),
            ),
            _find_match_spans(
                text,
                ACCESS_KEY_PATTERN,
                "access",
                F.length,
                any_token_matches(ACCESS_KEY_PATTERN),
            ),
            _find_match_spans(
                text,
                HEX_KEY_PATTERN,
                "hex",
                F.length,
                any_token_matches(HEX_KEY_PATTERN),
            ),
            F.filter(token_spans, lambda _, i: random_mask[i]),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            preceding = F.transform(
                F.sequence(i - len(BASE_KINDS), i - 1), lambda j: F.get(spans, j)
            )
            is_duplicate = F.exists(
                preceding,
                lambda prev: (prev["start"] == span["start"])
                & (prev["end"] == span["end"]),
            )
            return (span["kind"] != "random") | ~is_duplicate.eqNullSafe(True)

        return F.transform(
            F.filter(spans, should_keep), lambda span: span.dropFields("rank")
        )

    def find_sorted_spans(tokens: Column) -> Column:
        return let(
            F.transform(tokens, is_random),
            lambda mask: F.sort_array(find_all_spans(tokens, mask)),
        )

    return let(
        let(_extract_matches(text, TOKEN_PATTERN), find_sorted_spans), deduplicate_spans
    )


def find_secrets(
    docs: DataFrame,
    *,
    false_discovery_rate: float = 0.02,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the result of ``find_secret_spans``, for every row.

    Texts are scanned in full twice and never shuffled. Null and empty texts have no spans. Ids may be null or
    duplicated, and duplicate rows do not affect other rows' results. Empty input produces empty output.
    """
    spans = find_secret_spans(
        text_or_empty(),
        compute_fdr_cutoffs(docs, false_discovery_rate),
        whole_assignments,
    )
    # Wrap the spans in a generator (explode) so they are evaluated once, however often they are referenced downstream.
    return select_id_and_text(docs).select(
        "doc_id", F.explode(F.array(spans)).alias("spans")
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans in ``text`` with ``placeholder``. ``spans`` must be sorted by start."""

    def build_redacted_text(chars: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: chars[i]), ""
            )
            return F.when(start < end, segment).when(start == end, "")

        starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
        return F.array_join(
            F.zip_with(
                starts, F.array_append(spans["start"], F.size(chars)), extract_segment
            ),
            placeholder,
        )

    return F.when(
        F.size(spans) > 0, let(F.split(text, ""), build_redacted_text)
    ).otherwise(text)


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Redact the secrets ``find_secrets`` detects in ``text``, keeping all rows and columns. Null texts stay null."""
    spans = find_secret_spans(
        text_or_empty(), compute_fdr_cutoffs(docs, false_discovery_rate)
    )
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda spans: redact_spans(
                F.col("text").cast("string"), spans, placeholder
            ),
        ),
    )
