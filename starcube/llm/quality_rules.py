"""Heuristic quality rules backed by a table of per-document metrics and failure bitmasks.

The corpus is scanned once. Policies and per-rule ablations are bitwise operations on the metrics table, so they can
change without rescanning the corpus. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.frames import let, materialize, text_or_empty, select_id_and_text

# Failure condition for each rule. A rule's position determines its bit, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any rule in ``vetoes``, or more than ``tolerance`` rules in ``warnings``."""

    version: int
    vetoes: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        vetoed = failure_bits.bitwiseAND(rules_to_bitmask(self.vetoes)) != 0
        return ~vetoed & (
            F.bit_count(failure_bits.bitwiseAND(rules_to_bitmask(self.warnings)))
            <= self.tolerance
        )


BASE_POLICY = Policy(1, vetoes=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    vetoes=(*BASE_POLICY.vetoes, "many_symbols", "mostly_capitals", "odd_word_length"),
    warnings=(
        "many_digits",
        "repeated_lines",
        "mostly_bullets",
        "many_ellipses",
        "too_many_words",
    ),
    tolerance=1,
)


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    """Count the words covered by duplicate trigrams, given a document's word trigrams in ``windows``."""

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["window"] == F.get(sorted_trigrams, i - 1)["window"]) | (
                entry["window"] == F.get(sorted_trigrams, i + 1)["window"]
            )

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, n: acc + n)

    indexed_trigrams = F.transform(
        windows,
        lambda trigram, start: F.struct(trigram.alias("window"), start.alias("start")),
    )
    n_repeat_words = let(
        let(F.sort_array(indexed_trigrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_repeat_words
    ).otherwise(0)


def _count_repeat_words(words: Column) -> Column:
    def build_trigram(word: Column, i: Column) -> Column:
        return F.concat(word, F.lit(" "), words[i + 1], F.lit(" "), words[i + 2])

    return let(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        ),
        _count_words_in_repeated_trigrams,
    )


def _build_metrics_struct(
    text: Column, raw_tokens: Column, words: Column, lines: Column
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(text) - F.size(raw_tokens) + 1,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_repeat_words": _count_repeat_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the rules. Words are split on ASCII whitespace and lines on LF.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by any occurrence of a trigram that appears more than once in the document.
    """
    text = text_or_empty()
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def build_metrics(raw_tokens: Column) -> Column:
        words = F.array_remove(raw_tokens, "")
        return let(
            words,
            lambda words: let(
                non_blank_lines,
                lambda lines: _build_metrics_struct(text, raw_tokens, words, lines),
            ),
        )

    return select_id_and_text(docs).select(
        "doc_id",
        F.inline(F.transform(F.array(F.split(normalized_text, " ")), build_metrics)),
    )


def build_metrics_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's metrics and ``failure_bits`` to a new Parquet table at ``path``, or to scratch space if unset.

    Metrics are computed per row on the full text without a shuffle, so IDs may be null or duplicated. Null and empty
    texts have all-zero metrics and fail only ``too_few_words``. Empty input produces an empty table.
    """
    rule_bits = (
        F.when(F.expr(condition), rules_to_bitmask([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics_df = compute_quality_metrics(docs).withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), rule_bits)
    )
    if path is None:
        return materialize(metrics_df)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag indicating whether each document passes the policy."""
    return metrics_df.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(F.col("failure_bits")),
        }
    )


def _count_documents_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row of ablation statistics per ``rule``.

    ``n_failed`` counts documents that fail the rule, and ``n_regained`` counts rejected documents that would pass
    without it. ``always_fail_too`` is the bitmask of other rules that fail whenever this one does.
    """
    failure_bits = F.col("failure_bits")

    def build_rule_stats(rule: str) -> Column:
        fails_rule = failure_bits.bitwiseAND(rules_to_bitmask([rule])) != 0
        is_regained = ~policy.keeps(failure_bits) & policy.keeps(
            failure_bits.bitwiseAND(~rules_to_bitmask([rule]))
        )
        return F.struct(
            F.lit(rule).alias("rule"),
            _count_documents_where(fails_rule).alias("n_failed"),
            _count_documents_where(is_regained).alias("n_regained"),
            F.bit_and(
                F.when(fails_rule, failure_bits.bitwiseXOR(rules_to_bitmask([rule])))
            ).alias("always_fail_too"),
        )

    bitmask_counts = metrics_df.groupBy(failure_bits).count()
    return bitmask_counts.agg(
        F.array(*map(build_rule_stats, RULES)).alias("effects")
    ).select(F.inline("effects"))


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Aggregate ``n_docs``, ``n_words`` and the bitwise OR of ``failure_bits`` by ``kept_before`` and ``kept_after``."""
    failure_bits = F.col("failure_bits")
    grouped = metrics_df.groupBy(
        old_policy.keeps(failure_bits).alias("kept_before"),
        new_policy.keeps(failure_bits).alias("kept_after"),
    )
    return grouped.agg(
        F.count("*").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        F.bit_or(failure_bits).alias("failure_bits"),
    )
