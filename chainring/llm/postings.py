"""A persistent positional inverted index, with phrase and proximity search.

The index is partitioned by document. Each segment covers a bounded amount of text and has one row
per term, so building needs no shuffle and posting lists stay short even for frequent terms.
A phrase is routed only to the segments that contain its rarest term. Within a segment, posting
lists are shifted by each term's offset in the phrase and intersected, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    forall,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
)

from chainring.llm.batches import (
    bounded_slices,
    to_list_array,
    offsets,
    concat_ranges,
    release_memory,
    iter_text_chunks,
    text_slices,
)
from chainring.llm.documents import KEY_TYPE, document_key
from chainring.llm.words import TokenizedTexts, build_byte_class_table
from chainring.operators.joins import skew_join
from chainring.sources.scratch import materialize, materialize_with_metric

SEGMENT_BYTES = 16 << 20
PHRASES_PER_BLOCK = 200_000

# Terms are runs of digits, letters and non-ASCII characters, after lowercasing A-Z.
_TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_TERM_BYTES = build_byte_class_table(_TERM_CHARACTER.encode())

# Each term's row stores its positions in the segment as delta-encoded 32-bit integers. The empty
# term marks the directory row, which lists the segment's documents.
_SCHEMA = f"""
    segment long, term string, frequency long, gaps binary,
    documents array<struct<key: {KEY_TYPE}, n_words: long>>
"""
_DIRECTORY_TERM = ""
_CANDIDATES_PER_CHUNK = 1 << 19
_POSITION_SENTINEL = 1 << 31


def terms(text: Column | str) -> Column:
    """Tokenize text into terms using the same rules as the index."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"{_TERM_CHARACTER}+"), 0)


def _build_inverted_index(words: pa.ChunkedArray) -> dict[str, pa.Array]:
    encoded = words.dictionary_encode().combine_chunks()
    entries = encoded.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(entries)
    entries <<= 32
    entries |= np.arange(len(entries), dtype=np.int32)
    entries.sort()
    positions = entries.astype("<u4")
    bounds = offsets(frequencies)
    gaps = positions - np.roll(positions, 1)
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(gaps)]
    return {
        "term": encoded.dictionary.view(pa.string()),
        "frequency": pa.array(frequencies),
        "gaps": pa.Array.from_buffers(pa.binary(), len(frequencies), buffers),
    }


def _build_segment_rows(docs: pa.RecordBatch, segment_id: int) -> pa.Table:
    word_chunks, word_counts = [], []
    for texts in iter_text_chunks(docs["text"]):
        words = TokenizedTexts.of([text.lower() for text in texts], _TERM_BYTES)
        word_chunks.append(words.strings())
        word_counts.append(words.counts)
    entries = pa.StructArray.from_arrays(
        [docs["key"], np.concatenate(word_counts)], ["key", "n_words"]
    )
    directory = pa.table(
        {"term": [_DIRECTORY_TERM], "documents": to_list_array(entries, [0, len(docs)])}
    )
    postings = pa.table(_build_inverted_index(pa.chunked_array(word_chunks)))
    rows = pa.concat_tables([postings, directory], promote_options="default")
    return rows.add_column(0, "segment", [np.full(len(rows), segment_id)])


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for segment_slice in text_slices(batch["text"], segment_bytes):
            yield from _build_segment_rows(
                batch[segment_slice], next(segment_ids)
            ).to_batches()
            release_memory()


class _PostingLists:
    """A segment's posting lists, stored as one sorted array of packed (term id, position) pairs."""

    def __init__(self, rows: pa.Table):
        self.terms = rows["term"].combine_chunks()
        self.sizes = rows["frequency"].to_numpy()
        self.starts = offsets(self.sizes)[:-1]
        prefix_sums = offsets(np.frombuffer(b"".join(rows["gaps"].to_pylist()), "<u4"))
        bases = (np.arange(len(rows)) << 32) - prefix_sums[self.starts]
        self._entries = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes), len(rows) << 32
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self._entries[concat_ranges(self.starts[term_ids], self.sizes[term_ids])]
            & 0xFFFFFFFF
        )

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        entry_idx = self._entries.searchsorted(
            (term_ids << 32) + np.maximum(positions, 0)
        )
        return np.minimum(
            self._entries[entry_idx] - (term_ids << 32), _POSITION_SENTINEL
        )

    def at_or_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        entry_idx = (
            self._entries.searchsorted((term_ids << 32) + positions, "right") - 1
        )
        return self._entries[entry_idx] - (term_ids << 32)


class _PhraseSearcher:
    """Vectorised phrase matcher. Phrases are given as a flattened array of term ids."""

    def __init__(
        self,
        postings: _PostingLists,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ):
        self.postings = postings
        self.numbers = term_ids
        self.lengths = lengths
        self.slop = slop
        self.firsts = offsets(lengths)[:-1]
        phrase_idx = np.repeat(np.arange(len(lengths)), lengths)
        self.by_rarity = np.lexsort([postings.sizes[term_ids], phrase_idx])

    def matches(self) -> Iterator[np.ndarray]:
        """Yield matches as arrays of three rows: phrase index, first position and last position."""
        rarest = self.by_rarity[self.firsts]
        sizes = self.postings.sizes[self.numbers[rarest]]
        for chunk in bounded_slices(sizes * (self.slop + 1), _CANDIDATES_PER_CHUNK):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
            anchors = self.postings.positions(self.numbers[rarest[chunk]])
            phrase_idx, start = self._intersect(
                phrase_idx, anchors - (rarest - self.firsts)[phrase_idx]
            )
            if self.slop:
                yield self._shortest_stretches(phrase_idx, start)
            else:
                yield np.stack(
                    [phrase_idx, start, start + self.lengths[phrase_idx] - 1]
                )

    def _intersect(
        self, phrase_idx: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates whose other terms are all within ``slop`` of their expected positions."""
        for step in range(1, self.lengths[phrase_idx].max()):
            entry_idx = self.by_rarity[self._entry(phrase_idx, step)]
            expected_pos = start + entry_idx - self.firsts[phrase_idx]
            next_pos = self.postings.at_or_after(
                self.numbers[entry_idx], expected_pos - self.slop
            )
            within_slop = next_pos <= expected_pos + self.slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _shortest_stretches(
        self, phrase_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Find minimal spans: match terms forward from each start, then backward from the end."""
        last = (start[:, None] - np.arange(self.slop + 1)).ravel() - 1
        phrase_idx = np.repeat(phrase_idx, self.slop + 1)
        steps = range(self.lengths[phrase_idx].max(initial=0))
        for step in steps:
            term_pos = self.postings.at_or_after(
                self.numbers[self._entry(phrase_idx, step)], last + 1
            )
            last = np.where(step < self.lengths[phrase_idx], term_pos, last)
        phrase_idx = phrase_idx[last < _POSITION_SENTINEL]
        last = last[last < _POSITION_SENTINEL]
        first = last + 1
        for step in reversed(steps):
            term_pos = self.postings.at_or_before(
                self.numbers[self._entry(phrase_idx, step)], first - 1
            )
            first = np.where(step < self.lengths[phrase_idx], term_pos, first)
        within_slop = last - first < self.lengths[phrase_idx] + self.slop
        return np.unique(np.stack([phrase_idx, first, last])[:, within_slop], axis=1)

    def _entry(self, phrase_idx: np.ndarray, step: int) -> np.ndarray:
        return self.firsts[phrase_idx] + np.minimum(step, self.lengths[phrase_idx] - 1)


def _search_segment(rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
    documents = pc.list_flatten(rows["documents"].filter(is_directory)).combine_chunks()
    postings = _PostingLists(rows.filter(pc.invert(is_directory)))
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    term_ids = pc.index_in(pc.list_flatten(phrases["terms"]), postings.terms)
    term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)
    has_all_terms = np.minimum.reduceat(term_ids, offsets(lengths)[:-1]) >= 0
    searcher = _PhraseSearcher(
        postings,
        term_ids[np.repeat(has_all_terms, lengths)],
        lengths[has_all_terms],
        slop,
    )
    matches = np.hstack([np.empty((3, 0), np.int64), *searcher.matches()])
    doc_offsets = offsets(documents.field("n_words").to_numpy())
    doc_idx, end_doc_idx = doc_offsets.searchsorted(matches[1:], "right") - 1
    (phrase_idx, first, last), doc_idx = (
        matches[:, doc_idx == end_doc_idx],
        doc_idx[doc_idx == end_doc_idx],
    )
    return pa.table(
        {
            "key": documents.field("key").take(doc_idx),
            "phrase_id": phrases["phrase_id"]
            .combine_chunks()
            .filter(has_all_terms)
            .take(phrase_idx),
            "start": first - doc_offsets[doc_idx],
            "end": last + 1 - doc_offsets[doc_idx],
        }
    )


def _route_phrases_to_segments(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Pair each phrase with every segment that contains its rarest term by corpus frequency."""
    totals = frequencies.groupBy("block", "term").agg(F.sum("frequency").alias("total"))
    frequency_key = struct(coalesce("total", lit(0)), "term")
    phrase_terms = phrases.withColumn("term", explode("terms"))
    rarest_terms = (
        skew_join(phrase_terms, totals, ["block", "term"], "left")
        .groupBy(*phrases.columns)
        .agg(F.min(frequency_key).term.alias("term"))
    )
    return skew_join(rarest_terms, frequencies, ["block", "term"]).select(
        "segment", *phrases.columns
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index stored at ``path`` and reusable across searches."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index all words in ``docs`` and write the index to a new directory.

        Null text is treated as empty, and a text larger than ``segment_bytes`` gets its own
        segment. Null and duplicate ids are allowed, and other columns are ignored.
        """
        texts = docs.select(document_key(docs), "text")
        rows = texts.mapInArrow(
            partial(_build_segments, segment_bytes=segment_bytes), _SCHEMA
        )
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of each indexed row."""
        return (
            self._rows()
            .filter(col("term") == _DIRECTORY_TERM)
            .select(inline("documents"))
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find all occurrences of ``phrases`` (``phrase_id`` and an array of ``terms``).

        A match is a minimal span of a document that has the terms in order, with at most ``slop``
        intervening words in total. Returns the document's ``key``, the ``phrase_id``, and the word
        offsets ``start`` and ``end`` (exclusive). Matches may overlap. Duplicate documents produce
        duplicate matches, but phrases are deduplicated. A phrase with no terms or a null term
        matches nothing.

        Each task processes one segment and about ``phrases_per_block`` phrases at a time.
        """
        is_valid = forall("terms", lambda term: length(term) > 0) & (size("terms") > 0)
        phrases, n_phrases = materialize_with_metric(
            phrases.select("phrase_id", "terms").filter(is_valid), F.count("*")
        )
        n_blocks = max(ceil(n_phrases / phrases_per_block), 1)
        phrases = phrases.withColumn(
            "block", pmod(xxhash64("phrase_id", "terms"), n_blocks)
        )
        required_terms = explode(array_append("terms", _DIRECTORY_TERM)).alias("term")
        vocabulary = materialize(phrases.select("block", required_terms).distinct())
        postings = skew_join(self._rows(), vocabulary, "term")
        routed_phrases = _route_phrases_to_segments(
            phrases, materialize(postings.drop("gaps", "documents"))
        )
        id_type = phrases.schema["phrase_id"].dataType.simpleString()
        return (
            postings.groupBy("segment", "block")
            .cogroup(routed_phrases.groupBy("segment", "block"))
            .applyInArrow(
                lambda rows, segment_phrases: _search_segment(
                    rows, segment_phrases, slop
                ),
                f"key {KEY_TYPE}, phrase_id {id_type}, start long, end long",
            )
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
