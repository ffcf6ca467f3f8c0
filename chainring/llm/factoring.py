"""Greedy relative Lempel-Ziv parsing of one block of words against reference blocks."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

CURRENT_BLOCK = -1

# (reference block index or CURRENT_BLOCK, word offset within that block)
Origin = tuple[int, int]


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )


class _SuffixArray:
    """A suffix array over blocks in which each word is encoded as a single character."""

    def __init__(self, blocks: Iterable[str], min_length: int):
        self.shortest = min_length
        self.origins = {
            block[start:]: (block_index, start)
            for block_index, block in enumerate(blocks)
            for start in range(len(block) - min_length + 1)
        }
        self.suffixes = sorted(self.origins)

    def add(self, suffix: str, origin: Origin) -> None:
        self.origins.setdefault(suffix, origin)
        insort(self.suffixes, suffix)

    def longest_match(self, text: str) -> tuple[int, Origin] | None:
        """Return the length and origin of the longest prefix match, or None if it is too short."""
        position = bisect_left(self.suffixes, text)
        prefix = text[: self.shortest]
        matches = [
            (_common_prefix_length(text, suffix), self.origins[suffix])
            for suffix in self.suffixes[max(position - 1, 0) : position + 1]
            if suffix.startswith(prefix)
        ]
        return max(matches, default=None)


def find_long_factors(
    words: Sequence[bytes],
    references: Sequence[Sequence[bytes]],
    candidate_starts: Iterable[int],
    window: int,
) -> Iterator[tuple[int, int, Origin]]:
    """Yield the start, end and origin of each factor of at least ``window`` words.

    A factor matches a reference block or an earlier position in ``words``, and the parser takes the
    longest match at each position. Plain greedy parsing would miss a duplicate that spans two
    factors, so the windows crossing the end of each factor are also checked in order. Every
    duplicate window is therefore fully contained in some factor. Only ``candidate_starts``, which
    must be ascending, are checked: the caller guarantees that all other windows are first
    occurrences.
    """
    encode_word = defaultdict(map(chr, count()).__next__).__getitem__
    text = "".join(map(encode_word, words))
    index = _SuffixArray(
        ("".join(map(encode_word, block)) for block in references), window
    )
    indexed_end = min_start = 0
    for start in candidate_starts:
        if start < min_start:
            continue
        for offset in range(indexed_end, start):
            index.add(text[offset:], (CURRENT_BLOCK, offset))
        indexed_end = start
        if match := index.longest_match(text[start:]):
            length, origin = match
            yield start, start + length, origin
            min_start = start + length - window + 1
