"""Brute-force reference implementations of the exact operators, over (id, text) rows."""

import re
from collections import Counter

import xxhash

from tests.llm.corpus import split_on_whitespace


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def remove_previously_seen_spans(rows: list[tuple], width: int) -> list[list[str]]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(split_on_whitespace(text), width):
            first_doc_ids.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(windows(words, width))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def measurements(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 3))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(windows(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(13, len(words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for i, ngram in enumerate(windows(words, width)):
                if ngram in ngram_index:
                    hit_positions.update(range(i, i + width))
                    matched_ids.update(
                        str(item_id)
                        for item_id in ngram_index[ngram]
                        if item_id is not None
                    )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def find_base_secrets(text: str | None, whole_matches: bool = False) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def hamming_components(fingerprints: set[int], max_distance: int) -> dict:
    return components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = hamming_components({fp for _, fp in fingerprints}, 4)
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
