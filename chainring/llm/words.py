"""Vectorized tokenization using offsets into one buffer, which avoids a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from chainring.llm.batches import offsets

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# SplitMix64 multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a translation table from each byte to its first matching pattern (1-based), or 0."""

    def classify(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify(bytes([byte])) for byte in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def hash_integers(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Map integers bijectively to uniform 64-bit hashes. Each salt gives a different mapping."""
    mixed = values.astype(np.uint64) + np.uint64((salt + 1) * _GOLDEN % 2**64)
    mixed = (mixed ^ mixed >> 30) * _FIRST_MIX
    mixed = (mixed ^ mixed >> 27) * _SECOND_MIX
    return mixed ^ mixed >> 31


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The last ``n - 1`` n-grams are zero-padded."""
    ngrams = word_hashes.copy()
    for shift in range(1, n):
        ngrams *= _GOLDEN
        ngrams[:-shift] += word_hashes[shift:]
    return hash_integers(ngrams)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets for a batch of texts, in reading order.

    Attributes:
        data: The concatenated UTF-8 texts, each followed by a newline.
        text_starts: Start offset of each text in ``data``, plus a final end offset.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes = NOT_SPACE) -> TokenizedTexts:
        """Tokenize texts using a table from ``build_byte_class_table``.

        A word is a run of class 1 bytes, or a single byte of a higher class.
        """
        data = b"\n".join([*texts, b"\n" * _LANE_BYTES])
        class_ids = np.frombuffer(b"\0" + data.translate(class_table), np.uint8)
        previous, current = class_ids[:-1], class_ids[1:]
        is_boundary = (previous != current) | (current > 1)
        starts = np.flatnonzero(is_boundary & (current > 0))
        ends = np.flatnonzero(is_boundary & (previous > 0))
        return cls(data, offsets([len(text) + 1 for text in texts]), starts, ends)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.text_starts) - 1), self.counts)

    def classes(self, class_table: bytes) -> np.ndarray:
        """Return the class of each byte in ``data``."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def strings(self) -> pa.BinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(boundaries) - 1, 2))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash per word, from up to two 8-byte loads or xxHash for longer words."""
        data = self.data.lower() if fold_case else self.data
        lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        hashes = hash_integers(prefixes) + lengths.astype(np.uint64) * _GOLDEN
        long_idx = np.flatnonzero(lengths > _LANE_BYTES)
        hashes[long_idx] = hash_integers(
            hashes[long_idx] ^ lanes[self.ends[long_idx] - _LANE_BYTES]
        )
        fallback_idx = long_idx[lengths[long_idx] > 2 * _LANE_BYTES]
        spans = zip(
            self.starts[fallback_idx].tolist(), self.ends[fallback_idx].tolist()
        )
        hashes[fallback_idx] = np.array(
            [xxh64_intdigest(data[a:b]) for a, b in spans], np.uint64
        )
        return hashes
