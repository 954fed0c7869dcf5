"""Normalize obfuscated spellings to a canonical form for lexicon matching."""

from __future__ import annotations

import unicodedata

import numpy as np

from starcube.llm.arrays import find_runs
from starcube.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Cyrillic, Greek and phonetic letters that resemble each Latin letter in either lowercase or uppercase.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}

# Leetspeak substitutions for digits and symbols. Since 1 can mean i or l, both letters are normalized to i.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

_DROPPED, _BREAK, _SPACE = 0, ord("\n"), ord(" ")
_TABLE_SIZE = 0x20001


class TextNormalizer:
    """Normalize texts to lowercase alphanumeric words, separated and surrounded by single spaces.

    Full-width letters, styled letters and homoglyphs are mapped to plain Latin letters. Invisible characters and
    leftover combining marks are removed. Accents are preserved because they distinguish words. Leetspeak digits are
    converted when adjacent to a letter, and symbols only when they precede one.
    """

    def __init__(self) -> None:
        to_latin = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        } | {"l": "i"}
        self._plain = np.array(
            [self._fold_character(chr(code), to_latin) for code in range(_TABLE_SIZE)],
            "<u4",
        )
        self._plain[0] = _BREAK
        self._letter_for = np.arange(128, dtype="<u4")
        self._letter_for[list(map(ord, SUBSTITUTIONS))] = list(
            map(ord, SUBSTITUTIONS.values())
        )

    @staticmethod
    def _fold_character(character: str, to_latin: dict[str, str]) -> int:
        if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
            return _DROPPED
        normalized = unicodedata.normalize("NFKC", character)
        lowercase = (normalized if len(normalized) == 1 else character).lower()[0]
        is_word_char = (
            lowercase in SUBSTITUTIONS or unicodedata.category(lowercase)[0] in "LMN"
        )
        return ord(to_latin.get(lowercase, lowercase)) if is_word_char else _SPACE

    def _substitute(self, codes: np.ndarray) -> None:
        indices = np.flatnonzero((codes > _SPACE) & (codes < ord("a")))
        starts, lengths = find_runs(indices - np.arange(len(indices)))
        after_letter = np.repeat(codes[indices[starts] - 1] >= ord("a"), lengths)
        before_letter = np.repeat(codes[indices[starts] + lengths] >= ord("a"), lengths)
        original = codes[indices]
        is_digit = (original >= ord("0")) & (original <= ord("9"))
        should_substitute = before_letter | (after_letter & is_digit)
        codes[indices] = np.where(
            should_substitute,
            self._letter_for[original],
            np.where(is_digit, original, _SPACE),
        )

    def fold(self, texts: list[str]) -> list[str]:
        joined = "".join(
            " " + unicodedata.normalize("NFC", text).replace("\0", " ") + " \0"
            for text in texts
        )
        codes = self._plain.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        codes = codes if codes.all() else codes[codes != _DROPPED]
        self._substitute(codes)
        is_space = codes == _SPACE
        return (
            codes[~(is_space & np.roll(is_space, 1))]
            .tobytes()
            .decode("utf-32-le")
            .split("\n")[:-1]
        )
