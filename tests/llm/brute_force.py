"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

SECRET_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
PERSONAL_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def archive_listing(pages: list[tuple]) -> list[tuple]:
    """Map (id, html) rows to (id, payload size, digest, record type, referenced id)."""
    rows = []
    for page_id, html in pages:
        payload = (html or "").encode()
        duplicate_ids = {
            other_id for other_id, text in pages if (text or "") == (html or "")
        }
        canonical_id = min(duplicate_ids - {None}, default=page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def phrase_matches(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def has_phrase(start: int, end: int) -> bool:
        remaining = iter(tokens[start:end])
        return all(term in remaining for term in phrase)

    return [
        (start, end)
        for start in range(len(tokens))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(tokens)) + 1
        )
        if has_phrase(start, end)
        and not has_phrase(start + 1, end)
        and not has_phrase(start, end - 1)
    ]


def contamination(
    docs: list[tuple], benchmark: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Measure the n-gram overlap between (id, text) rows and benchmark items.

    Returns (id, word count, matched word count, item ids as sorted strings, is contaminated).
    """
    ngram_index = {}
    for item_id, text in benchmark:
        if item_terms := terms(text):
            for start in range(max(len(item_terms) - ngram_size + 1, 1)):
                ngram_index.setdefault(
                    tuple(item_terms[start : start + ngram_size]), set()
                ).add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens, hits, matched_ids = terms(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                sorted_ids,
                bool(hits) and 20 * len(hits) >= len(tokens),
            )
        )
    return rows


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def hamming_groups(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {value: min(component) for value, component in components.items()}


def near_duplicates(docs: list[tuple]) -> list[tuple]:
    """Map (id, text) rows to (id, unsigned fingerprint, lowest id in the cluster)."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    clusters = hamming_groups({value for _, value in fingerprints}, 4)
    canonical_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        canonical_ids.setdefault(clusters[value], doc_id)
    return [
        (doc_id, value, canonical_ids.get(clusters[value]))
        for doc_id, value in fingerprints
    ]


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    query = np.array(vectors[query_id])
    scores = [
        (vec_id, float(query @ vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def without_repeats(docs: list[tuple], ngram_size: int = 20) -> list[tuple]:
    """Remove previously seen n-grams from (id, text) rows given in corpus order.

    Returns (id, word count, removed word count, remaining words).
    """
    seen, rows = set(), []
    for doc_id, text in docs:
        tokens, removed = words(text), set()
        for start in range(len(tokens) - ngram_size + 1):
            ngram = tuple(tokens[start : start + ngram_size])
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining = [
            word for position, word in enumerate(tokens) if position not in removed
        ]
        rows.append((doc_id, len(tokens), len(removed), remaining))
    return rows


def _is_valid_match(kind: str, match: re.Match) -> bool:
    digits = [int(character) for character in match[0] if character.isdigit()]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, match[0].split("."))) <= 255
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "assign":
        return len(match[2]) >= 6
    return len(match[0]) >= {"access": 20, "hex": 24, "email": 0}[kind]


def pattern_spans(
    text: str | None, patterns: dict[str, str]
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(kind, match)
    ]
    return sorted(spans, key=lambda span: span[1])


def span_report(docs: list[tuple], patterns: dict[str, str]) -> list[tuple]:
    """Map (id, text) rows to the id, one match count per pattern and a digest of the spans."""
    rows = []
    for doc_id, text in docs:
        spans = pattern_spans(text, patterns)
        counts = [[span[0] for span in spans].count(kind) for kind in patterns]
        rows.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    return rows
