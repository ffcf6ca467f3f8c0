"""Bucket keys that guarantee a collision for 64-bit fingerprints within Hamming distance 4.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096
codewords. Decoding a word and each of its one-bit neighbours gives at most six codewords. Two words
within distance 2 share a neighbour, so they have at least one of those codewords in common.

Each fingerprint is split into three segments. If two fingerprints differ in four bits, their two
closest segments differ in at most two bits in total. That pair of segments therefore has a midpoint
within one bit flip of both fingerprints, and its two codeword indices form a shared bucket key.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    remainders = words.copy()
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return remainders


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of bucket keys and fingerprints, at most 33 keys per fingerprint."""
    codeword_indices = []
    for shift, width in _SEGMENTS:
        segment = (fingerprints >> shift & (1 << width) - 1).astype(np.int32)
        flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.int32)
        codeword_indices.append(decode(segment[:, None] ^ flip_masks).astype(np.int64))
    # Each segment occupies 13 bits of the key: its 1-based codeword index, or 0 if omitted.
    fields = [indices + 1 << 13 * i for i, indices in enumerate(codeword_indices)]
    keys = np.sort(
        np.hstack(
            [flipped | fixed[:, :1] for flipped, fixed in permutations(fields, 2)]
        )
    )
    is_distinct = np.diff(keys, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))
