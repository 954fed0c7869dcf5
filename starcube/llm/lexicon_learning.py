"""Learn the terms, exceptions and weights of a toxicity lexicon from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import find_runs, sigmoid
from starcube.llm.batches import map_chunks
from starcube.llm.folding import TextNormalizer
from starcube.llm.frames import sample_per_class, materialize
from starcube.llm.optimizers import Adam
from starcube.llm.toxicity import (
    STEEPNESS,
    Lexicon,
    LexiconMatcher,
    decode_texts,
    relative_length,
)
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_LENGTHS = range(3, 9)
# Minimum toxic-to-clean frequency ratio and likelihood-ratio statistic required to select a term.
MIN_RATIO, MIN_STATISTIC = 8, 20
_MIN_EXCEPTION_DOCUMENTS = 3
_FIT_STEPS = 200


def _count_word_documents(batch: pa.RecordBatch, normalizer: TextNormalizer) -> list:
    """Count the clean and toxic documents in the batch that contain each normalized word."""
    word_lists = pc.split_pattern(
        pa.array(normalizer.fold(decode_texts(batch["text"])), pa.large_string()), " "
    )
    words = word_lists.flatten().dictionary_encode()
    pairs = np.sort(
        word_lists.value_parent_indices().to_numpy() << 32 | words.indices.to_numpy()
    )
    pairs = pairs[find_runs(pairs)[0]]
    bin_idx = 2 * (pairs & 0xFFFFFFFF) + batch["label"].to_numpy()[pairs >> 32]
    return [
        words.dictionary,
        *np.bincount(bin_idx, minlength=2 * len(words.dictionary)).reshape(-1, 2).T,
    ]


def _stems(word: Column) -> Column:
    stems = (
        F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    )
    return F.array_compact(F.array(*stems))


def _select_toxic_terms(
    word_counts: DataFrame, toxic_fraction: float, max_terms: int
) -> list[str]:
    """Select the words and stems most associated with toxicity, keeping only the top-ranked of overlapping terms."""
    terms = word_counts.withColumn(
        "term", F.explode(F.array_append(_stems(F.col("word")), F.col("word")))
    )
    terms = terms.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(observed / (fraction * (clean + toxic))))
        for observed, fraction in ((clean, 1 - toxic_fraction), (toxic, toxic_fraction))
    )
    meets_min_ratio = toxic / toxic_fraction >= MIN_RATIO * clean / (1 - toxic_fraction)
    tie_breakers = F.col("term").endswith("*"), F.desc(F.length("term")), "term"
    ranked = terms.where(meets_min_ratio & (g_statistic >= MIN_STATISTIC)).orderBy(
        g_statistic.desc(), *tie_breakers
    )
    selected, covering_stems = {}, set()
    for (term,) in ranked.select("term").take(max_terms * (len(STEM_LENGTHS) + 1)):
        term_stems = {term.rstrip("*")[:n] + "*" for n in STEM_LENGTHS}
        if term not in covering_stems and not term_stems & selected.keys():
            selected[term] = None
            covering_stems |= term_stems
    return list(selected)[:max_terms]


def _select_exception_words(
    word_counts: DataFrame, terms: Sequence[str], toxic_fraction: float, limit: int
) -> list[str]:
    """Return words that match a selected stem but are no more frequent in toxic documents than in clean ones."""
    is_benign = F.col("toxic") / toxic_fraction <= F.col("clean") / (1 - toxic_fraction)
    benign_words = word_counts.where(
        is_benign & (F.col("clean") >= _MIN_EXCEPTION_DOCUMENTS)
    )
    matched = benign_words.withColumn("stem", F.explode(_stems(F.col("word")))).where(
        F.col("stem").isin(list(terms))
    )
    return [
        word
        for (word,) in matched.orderBy(F.desc("clean"), "word")
        .select("word")
        .take(limit)
    ]


def _fit_weights(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the term weights and length exponent by minimizing a class-balanced logistic loss.

    Regularization shrinks the weights towards a shared scale, and that scale and the exponent towards their initial
    values in ``lexicon``.
    """
    matcher = LexiconMatcher(lexicon)

    def match_batch(batch: pa.RecordBatch) -> list:
        n_words, matches = matcher.match(batch["text"])
        return [
            batch["draw"],
            batch["label"],
            n_words,
            [list(Counter(terms).items()) for terms in matches],
        ]

    ddl = "draw long, label int, n_words long, matches array<struct<term: int, n: int>>"
    table = map_chunks(sample, match_batch, ddl).toArrow().sort_by("draw")
    labels = table["label"].to_numpy()
    log_length = np.log(relative_length(table["n_words"].to_numpy()))
    matches = table["matches"].combine_chunks()
    doc_idx, (term_idx, counts) = matches.value_parent_indices().to_numpy(), map(
        np.asarray, matches.flatten().flatten()
    )
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])

    prior = np.log(list(lexicon.weights.values()))
    deviation = np.zeros(len(prior))
    log_scale = np.zeros(1)
    length_power = np.full(1, lexicon.length_power)
    optimizer = Adam([deviation, log_scale, length_power])
    for step in range(_FIT_STEPS):
        term_scores = counts * np.exp(prior + log_scale + deviation)[term_idx]
        doc_scores = np.bincount(doc_idx, term_scores, len(labels))
        log_density = np.log(np.maximum(doc_scores, 1e-9)) - length_power * log_length
        error = (
            STEEPNESS
            * sample_weights
            * (sigmoid(STEEPNESS * log_density) - labels)
            * (doc_scores > 0)
        )
        gradients = [
            np.bincount(
                term_idx, error[doc_idx] * term_scores / doc_scores[doc_idx], len(prior)
            )
            + 4 * deviation,
            error.sum() + log_scale,
            -error @ log_length + 16 * (length_power - lexicon.length_power),
        ]
        optimizer.step(gradients, rate=0.1 * (1 - step / _FIT_STEPS))
        length_power.clip(0.1, 1, out=length_power)
    weights = dict(
        zip(
            lexicon.weights, np.exp(prior + log_scale + deviation).tolist(), strict=True
        )
    )
    return Lexicon(weights, lexicon.exceptions, length_power.item())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    *,
    per_class: int = 10_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``label``; 1 is toxic), optionally extending ``base_lexicon``.

    Samples up to ``per_class`` full documents per class, and adds up to ``max_terms`` terms and ``max_terms``
    exceptions. Label rows with nulls or unmatched IDs are ignored, and duplicate IDs count once. If either class
    has no words, the base lexicon (empty by default) is returned unchanged.
    """
    base_lexicon = base_lexicon or Lexicon({})
    normalizer = TextNormalizer()
    sample = sample_per_class(docs, labels, per_class)
    partial_counts = map_chunks(
        sample,
        lambda batch: _count_word_documents(batch, normalizer),
        "word string, clean long, toxic long",
    )
    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    word_counts = materialize(
        partial_counts.where("word <> ''").groupBy("word").agg(*sum_exprs)
    )
    n_clean, n_toxic = word_counts.agg(*sum_exprs).first()
    if not n_clean or not n_toxic:
        return base_lexicon
    toxic_fraction = n_toxic / (n_clean + n_toxic)
    terms = _select_toxic_terms(word_counts, toxic_fraction, max_terms)
    exceptions = (
        *base_lexicon.exceptions,
        *_select_exception_words(word_counts, terms, toxic_fraction, max_terms),
    )
    weights = dict.fromkeys(terms, 1.0) | dict(base_lexicon.weights)
    return _fit_weights(sample, Lexicon(weights, exceptions, base_lexicon.length_power))
