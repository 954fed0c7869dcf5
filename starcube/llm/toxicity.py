"""Toxicity scoring by Aho-Corasick matching of a weighted lexicon against normalized text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.batches import apply_text_udf
from starcube.llm.folding import TextNormalizer
from starcube.llm.frames import select_id_and_text
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

STEEPNESS = 3
_EXCEPTION = -1


def relative_length(n_words: np.ndarray) -> np.ndarray:
    """Return the length relative to a 100-word text, smoothed so one word cannot dominate a short text's score."""
    return (n_words + 50) / 150


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive weights. A trailing ``*`` matches any suffix.

    Matches inside one of the ``exceptions`` are ignored. The remaining weights are summed and divided by the
    text's ``relative_length`` raised to ``length_power``. A density of 1 scores 0.5, and a density of 2 about 0.9.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    length_power: float = 0.5

    def score(self, text: Column) -> Column:
        matcher = LexiconMatcher(self)
        weights = np.array(list(self.weights.values()), np.float64)

        def score_batch(texts: pa.Array) -> pa.Array:
            n_words, matches = matcher.match(texts)
            weight_sums = np.array(
                [weights[terms].sum() if terms else 0.0 for terms in matches]
            )
            odds = (
                weight_sums / relative_length(n_words) ** self.length_power
            ) ** STEEPNESS
            return pa.array(odds / (1 + odds))

        return apply_text_udf(score_batch, "double", text)


def decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class LexiconMatcher:
    """Matches all lexicon terms and exceptions with one automaton. If terms normalize identically, the last is used."""

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        phrases = [*lexicon.weights, *lexicon.exceptions]
        for index, (phrase, normalized) in enumerate(
            zip(phrases, self._folder.fold(phrases), strict=True)
        ):
            if normalized.strip():
                key = normalized.rstrip() if phrase.endswith("*") else normalized
                term = index if index < len(lexicon.weights) else _EXCEPTION
                self._automaton.add_word(key, (len(key), len(normalized.strip()), term))
        self._automaton.make_automaton()

    def _terms_in(self, normalized: str) -> list[int]:
        """Return the indices of matching terms, excluding matches inside a longer term or an exception."""
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        terms, max_end = [], -1
        for start, neg_length, term in sorted(
            (end - size, -length, term) for end, (size, length, term) in matches
        ):
            if start - neg_length > max_end:
                max_end = start - neg_length
                terms.append(term)
        return [term for term in terms if term != _EXCEPTION]

    def match(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Return each text's word count and the lexicon indices of its matches."""
        normalized = self._folder.fold(decode_texts(texts))
        return np.array([text.count(" ") - 1 for text in normalized]), [
            self._terms_in(text) for text in normalized
        ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, computed over its full text without a shuffle.

    Texts with no matches score 0, including null or empty texts and all texts when the lexicon is empty. Ids may be
    null or duplicated. Empty input produces empty output.
    """
    return select_id_and_text(docs).select(
        "doc_id", lexicon.score(F.col("text")).alias("score")
    )
