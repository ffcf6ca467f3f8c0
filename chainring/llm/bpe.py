"""Byte-level byte pair encoding (BPE), with merges vectorised across words.

Words are tokenised independently, so each corpus shard is deduplicated to its distinct words and
the merges are applied to all of them together, in rank order. An inverted index tracks the
candidate positions of each merge, and a merge updates only its two neighbours. No shuffle is
needed. Token IDs match those that tiktoken produces for ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from chainring.llm.batches import (
    bounded_slices,
    to_list_array,
    offsets,
    text_slices,
    to_utf8_bytes,
    with_columns,
)
from chainring.llm.splitting import split_texts

# Pre-tokenisation regex for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 8 << 20
_IDS_PER_CHUNK = 1 << 18
_SENTINEL = -1


class _MergeTable:
    """Lookup table from each token to its merge partners on one side and their merge ranks."""

    def __init__(
        self, tokens: np.ndarray, partners: np.ndarray, ranks: np.ndarray, size: int
    ):
        order = np.lexsort([partners, tokens])
        self.bounds = offsets(np.bincount(tokens, minlength=size))
        self.partners = partners[order]
        self.ranks = ranks[order]

    def merge_ranks(self, token: int, neighbours: np.ndarray) -> np.ndarray:
        """Return the merge rank of ``token`` with each neighbour, or -1 if they do not merge."""
        start, end = self.bounds[token : token + 2].tolist()
        if start == end:
            return np.full(len(neighbours), _SENTINEL, np.int32)
        indices = start + self.partners[start : end - 1].searchsorted(neighbours)
        return np.where(
            self.partners[indices] == neighbours, self.ranks[indices], _SENTINEL
        )


class Vocabulary:
    """A BPE vocabulary and the merges derived from it. A token's rank is also its ID.

    Two tokens merge if their concatenation is a token, and that token's rank is the merge rank.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        byte_pairs = (number.to_bytes(2, "big") for number in range(1 << 16))
        self.byte_merges = np.array(
            [ranks.get(pair, _SENTINEL) for pair in byte_pairs], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.to_the_right = _MergeTable(left, right, merged, self.size)
        self.to_the_left = _MergeTable(right, left, merged, self.size)
        self.parts_of_earlier = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def spellings(self) -> pa.BinaryArray:
        """Return token bytes indexed by token ID, with null for unused IDs."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array([tokens.get(rank) for rank in range(self.size)], pa.binary())


class _MergeReplay:
    """Applies BPE merges to one doubly linked list of tokens, with a sentinel after each word.

    ``due`` holds the merge rank of the pair starting at each position, and ``index`` is the
    inverted index from rank to positions. ``agenda`` is a min-heap of the ranks in the index.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        # A word that is already in the vocabulary is never split, so it needs only one node.
        word_ranks = np.fromiter(
            map(vocabulary.ranks.get, words, repeat(_SENTINEL)), np.int32
        )
        segments = [
            word if rank == _SENTINEL else b"?"
            for word, rank in zip(words, word_ranks.tolist())
        ]
        data = np.frombuffer(b"?".join([*segments, b""]), np.uint8)
        self.vocabulary = vocabulary
        self.word_starts = offsets(np.fromiter(map(len, segments), np.int64) + 1)
        self.tokens = vocabulary.byte_ids[data]
        self.tokens[self.word_starts[1:] - 1] = _SENTINEL
        self.tokens[self.word_starts[:-1][word_ranks != _SENTINEL]] = word_ranks[
            word_ranks != _SENTINEL
        ]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.due = np.full(len(data), _SENTINEL, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.agenda: list[int] = []
        is_paired = (self.tokens[:-1] != _SENTINEL) & (self.tokens[1:] != _SENTINEL)
        for start in range(0, len(data), _IDS_PER_CHUNK):
            pos = start + np.flatnonzero(is_paired[start : start + _IDS_PER_CHUNK])
            self._post(
                pos,
                vocabulary.byte_merges[data[pos].astype(np.int32) << 8 | data[pos + 1]],
            )

    def run(self) -> pa.ListArray:
        """Apply all merges, skipping stale index entries, and return each word's token IDs."""
        while self.agenda:
            rank = heapq.heappop(self.agenda)
            candidates = np.concatenate(self.index.pop(rank), dtype=np.intp)
            valid_candidates = candidates[self.due[candidates] == rank]
            if len(valid_candidates):
                self._merge(rank, np.sort(valid_candidates))
        token_pos = np.flatnonzero(self.tokens != _SENTINEL)
        return to_list_array(
            self.tokens[token_pos], token_pos.searchsorted(self.word_starts)
        )

    def _post(self, pos: np.ndarray, ranks: np.ndarray) -> None:
        """Record the ranks of the pairs starting at ``pos`` and enqueue those that can merge."""
        self.due[pos] = ranks
        entries = (ranks.astype(np.int64) << 32 | pos)[ranks != _SENTINEL]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        pos = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(pos)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.agenda, rank)
            self.index[rank].append(pos[start:end])

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        pos = self._leftmost_of_overlaps(candidates)
        if rank in self.vocabulary.parts_of_earlier and self._sets_off_earlier_merge(
            rank, pos
        ):
            is_first_in_word = (
                np.diff(self.word_starts.searchsorted(candidates, "right"), prepend=0)
                > 0
            )
            pos = candidates[is_first_in_word]
            deferred = candidates[~is_first_in_word]
            self._post(deferred, self.due[deferred])
        removed = self.after[pos]
        self.tokens[pos] = rank
        self.tokens[removed] = self.due[removed] = _SENTINEL
        self.after[pos] = right = self.after[removed]
        self.before[right] = pos
        left = self.before[pos]
        left = left[left != np.append(len(self.tokens), pos[:-1])]
        ranks = self._ranks_around(rank, self.tokens[left], self.tokens[right])
        self._post(np.concatenate([left, pos]), ranks)

    def _ranks_around(
        self, token: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        left_ranks = self.vocabulary.to_the_left.merge_ranks(token, left)
        return np.concatenate(
            [left_ranks, self.vocabulary.to_the_right.merge_ranks(token, right)]
        )

    def _leftmost_of_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs such as ``aaaaa`` by keeping every other pair from the left."""
        overlaps = pos[1:] == self.after[pos[:-1]]
        if not overlaps.any():
            return pos
        indices = np.arange(len(pos))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return pos[(indices - run_starts) % 2 == 0]

    def _sets_off_earlier_merge(self, rank: int, pos: np.ndarray) -> bool:
        """Check if merging could enable a lower-rank merge that preempts the word's next merge."""
        left = self.tokens[self.before[pos]]
        right_pos = self.after[self.after[pos]]
        left[1:][pos[1:] == right_pos[:-1]] = rank
        ranks = self._ranks_around(rank, left, self.tokens[right_pos])
        return bool(((ranks != _SENTINEL) & (ranks < rank)).any())


def _distinct_words(
    texts: list[bytes], pattern: str
) -> tuple[list[bytes], list[np.ndarray]]:
    """Dictionary-encode texts, returning the distinct words and each text's word IDs."""
    word_to_id = defaultdict(count().__next__)
    word_ids = [
        np.fromiter(map(word_to_id.__getitem__, words), "i4")
        for words in split_texts(texts, pattern)
    ]
    return [word.encode(errors="surrogateescape") for word in word_to_id], word_ids


def encode_shard(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as token IDs. Invalid UTF-8 bytes are encoded as is."""
    words, word_ids = _distinct_words(texts, vocabulary.pattern)
    word_tokens = _MergeReplay(words, vocabulary).run().take(np.concatenate(word_ids))
    text_bounds = offsets([len(ids) for ids in word_ids])
    return to_list_array(
        word_tokens.values, word_tokens.offsets.to_numpy()[text_bounds]
    )


def decode_shard(
    token_ids: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    """Decode each ID list to bytes. A null list or any null or unknown ID yields null."""
    sizes = token_ids.value_lengths().fill_null(0).to_numpy()
    decoded = []
    for chunk in bounded_slices(sizes, _IDS_PER_CHUNK):
        ids = token_ids[chunk].flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
        tokens = token_bytes.take(pc.if_else(in_range, ids, None))
        decoded.append(
            pc.binary_join(to_list_array(tokens, offsets(sizes[chunk])), b"")
        )
    return pc.if_else(token_ids.is_valid(), pa.concat_arrays(decoded), None)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in text_slices(batch["text"], shard_bytes):
            token_ids = encode_shard(to_utf8_bytes(batch["text"][shard]), vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][shard], "token_ids": token_ids}
            )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), "text")


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Tokenise the full text of each document, returning ``doc_id`` and ``token_ids``.

    Text is encoded ``shard_bytes`` at a time, which bounds memory without affecting results. Ties
    between merges in a word go to the leftmost. Special tokens are not recognised.

    Null and empty texts yield empty arrays. Null and duplicate document IDs pass through, other
    columns are ignored, and empty input yields no rows.
    """
    encode_partition = partial(
        _encode_batches, vocabulary=vocabulary, shard_bytes=shard_bytes
    )
    return _select_texts(docs_df).mapInArrow(
        encode_partition, "doc_id long, token_ids array<int>"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. A null array or any null or unknown ID yields null."""
    token_bytes = vocabulary.spellings()

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_shard(ids, token_bytes)

    return arrow_udf(decode_batch, "binary")(token_ids)


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Encode and decode in a single pass, using half the Python workers of two separate passes.

    Returns ``doc_id``, the ``decoded`` bytes, and ``packed_ids``: little-endian unsigned 32-bit
    integers, the format that training data loaders memory-map.
    """
    token_bytes = vocabulary.spellings()

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _encode_batches(batches, vocabulary, shard_bytes):
            packed = [
                ids.values.to_numpy().astype("<u4").tobytes()
                for ids in shard["token_ids"]
            ]
            yield with_columns(
                shard.select(["doc_id"]),
                decoded=decode_shard(shard["token_ids"], token_bytes),
                packed_ids=pa.array(packed),
            )

    return _select_texts(docs_df).mapInArrow(
        encode_and_decode, "doc_id long, decoded binary, packed_ids binary"
    )
