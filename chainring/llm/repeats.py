"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus is split into blocks, and each block is indexed by seeds: the minimum-hash n-gram of each
word window (Schleimer et al., "Winnowing", 2003). Identical windows share a seed, so the index
identifies the earlier blocks that may contain a long match. Each block is parsed against those
references by comparing the actual words, and its long factors are the duplicate spans.

Each seed is matched only to its first occurrence, which keeps the work linear regardless of how
often a passage repeats. The few windows left unresolved are reparsed with the whole window as their
seed until none remain, so the result is exact and does not depend on seeds being unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chainring.llm.batches import (
    arrow_schema,
    concat_ranges,
    text_slices,
    to_utf8_bytes,
    with_columns,
)
from chainring.llm.factoring import CURRENT_BLOCK, find_long_factors
from chainring.llm.words import TokenizedTexts, ngram_hashes
from chainring.operators.joins import skew_join, union_all
from chainring.sources.scratch import (
    materialize,
    materialize_with_metric,
    releasing_shuffles,
)

WINDOW_WORDS = 20
BLOCK_WORDS = 128

# Document sort keys: the id, and a version that distinguishes different texts with the same id.
_DOCUMENT_KEYS = ["doc", "version"]
_BLOCK_KEYS = [*_DOCUMENT_KEYS, "block"]
_SOURCE_BLOCK_KEYS = [f"source_{name}" for name in _BLOCK_KEYS]
_NULL_ID_SENTINEL = 2**63 - 1
_BLOCKS_PER_CHUNK = 1024
_FACTORS_TYPE = (
    "array<struct<start: long, end: long, source_id: long, source_start: long>>"
)
_PARSED_SCHEMA = f"""
    doc long, version long, block long, factors {_FACTORS_TYPE},
    doubts array<struct<position: long, seed: long>>, words binary
"""
_TRIMMED_SCHEMA = (
    f"doc_id long, text string, factors {_FACTORS_TYPE}, n_words long, n_removed long"
)


def _with_ordering_keys(docs: DataFrame) -> DataFrame:
    rows = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    rows = rows.withColumn("doc", coalesce("doc_id", lit(_NULL_ID_SENTINEL)))
    duplicate_ids = materialize(rows.groupBy("doc").count().filter(col("count") > 1))
    version = when(col("count").isNull(), 0).otherwise(xxhash64("text"))
    return skew_join(rows, duplicate_ids, "doc", "left").withColumn("version", version)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk].select(_DOCUMENT_KEYS), TokenizedTexts.of(
                to_utf8_bytes(batch["text"][chunk])
            )


@dataclass(frozen=True)
class _BlockParser:
    """Parser that splits documents into blocks of ``block_words`` complete sliding windows."""

    window: int
    block_words: int

    @property
    def seed_words(self) -> int:
        return max(2 * self.window // 5, 1)

    def factors(self, docs: DataFrame) -> DataFrame:
        """Return the long ``factors`` in per-block rows. ``docs`` must be distinct."""
        blocks = docs.mapInArrow(
            self._blocks, "doc long, version long, block long, words binary"
        )
        seeds = materialize(
            docs.mapInArrow(
                self._seeds, "doc long, version long, position long, seed long"
            )
        )
        max_seed_offset = self.window - self.seed_words
        has_unresolved = True
        pass_results = []
        while has_unresolved:
            parsed = self._parse_against(
                blocks,
                materialize(self._leads(seeds, max_seed_offset)),
                max_seed_offset,
            )
            parsed, has_unresolved = materialize_with_metric(parsed, count("words"))
            pass_results.append(parsed.select(*_DOCUMENT_KEYS, "factors"))
            blocks = parsed.filter(col("words").isNotNull()).select(
                *_BLOCK_KEYS, "words"
            )
            seeds = parsed.select(*_DOCUMENT_KEYS, inline("doubts"))
            max_seed_offset = 0
        return union_all(pass_results)

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words in _tokenize_batches(batches):
            block_counts = np.maximum(
                (words.counts - self.window) // self.block_words + 1, 0
            )
            doc_indices = np.repeat(np.arange(len(docs)), block_counts)
            block_indices = concat_ranges(0, block_counts)
            starts = words.bounds[doc_indices] + block_indices * self.block_words
            ends = np.minimum(
                starts + self.block_words + self.window - 1,
                words.bounds[doc_indices + 1],
            )
            spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
            texts = pa.array(
                [words.data[start:end] for start, end in spans], pa.binary()
            )
            yield with_columns(docs.take(doc_indices), block=block_indices, words=texts)

    def _seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words in _tokenize_batches(batches):
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
            )
            if not len(window_starts):
                continue
            hashes = ngram_hashes(words.hashes(), self.seed_words).view(np.int64)
            window_hashes = sliding_window_view(
                hashes, self.window - self.seed_words + 1
            )
            seed_indices = window_starts + window_hashes.argmin(axis=1)[window_starts]
            seed_indices = seed_indices[np.diff(seed_indices, prepend=-1) > 0]
            doc_indices = words.owners[seed_indices]
            positions = seed_indices - words.bounds[doc_indices]
            yield with_columns(
                docs.take(doc_indices), position=positions, seed=hashes[seed_indices]
            )

    def _leads(self, seeds: DataFrame, max_seed_offset: int) -> DataFrame:
        """Return candidate (block, source block) pairs with the positions of their matching seeds.

        A seed starts up to ``max_seed_offset`` words into its window, so the window may start in
        the previous block.
        """

        def explode_block_indices(position: Column) -> Column:
            bounds = (greatest(position - max_seed_offset, lit(0)), position)
            return explode(
                sequence(*[floor(bound / self.block_words) for bound in bounds])
            )

        duplicate_seeds = (
            seeds.groupBy("seed").count().filter(col("count") > 1).select("seed")
        )
        occurrences = materialize(
            skew_join(seeds, materialize(duplicate_seeds), "seed")
        )
        location = struct(*_DOCUMENT_KEYS, "position")
        first_occurrences = occurrences.groupBy("seed").agg(
            F.min(location).alias("first")
        )
        return (
            skew_join(occurrences, first_occurrences, "seed")
            .filter(location != col("first"))
            .withColumn("block", explode_block_indices(col("position")))
            .withColumn("source_block", explode_block_indices(col("first.position")))
            .withColumns(
                {f"source_{name}": col("first")[name] for name in _DOCUMENT_KEYS}
            )
            .filter(array(*_SOURCE_BLOCK_KEYS) <= array(*_BLOCK_KEYS))
            .groupBy(*_BLOCK_KEYS, *_SOURCE_BLOCK_KEYS)
            .agg(collect_list("position").alias("positions"))
        )

    def _parse_against(
        self, blocks: DataFrame, candidate_pairs: DataFrame, max_seed_offset: int
    ) -> DataFrame:
        # Alias the blocks instead of renaming their columns so both joins reuse the same shuffle.
        join_condition = [
            col(f"source_{name}") == col(f"source.{name}") for name in _BLOCK_KEYS
        ]
        sources = collect_list(struct(*_SOURCE_BLOCK_KEYS, "source_words", "positions"))
        references = (
            candidate_pairs.alias("lead")
            .join(blocks.alias("source"), join_condition)
            .select("lead.*", col("source.words").alias("source_words"))
            .groupBy(*_BLOCK_KEYS)
            .agg(sort_array(sources).alias("sources"))
        )
        schema = arrow_schema(_PARSED_SCHEMA)

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BLOCKS_PER_CHUNK):
                    rows = batch.slice(start, _BLOCKS_PER_CHUNK).to_pylist()
                    parsed = [self._parse(row, max_seed_offset) for row in rows]
                    yield pa.RecordBatch.from_pylist(parsed, schema)

        return blocks.join(references, _BLOCK_KEYS).mapInArrow(
            parse_batches, _PARSED_SCHEMA
        )

    def _parse(self, row: dict, max_seed_offset: int) -> dict:
        """Return a block's factors and the candidate windows that its references did not match."""
        block_key = [row[name] for name in _BLOCK_KEYS]
        words = row["words"].split()
        offset = row["block"] * self.block_words
        candidate_starts = set()
        for source in row["sources"]:
            for position in source["positions"]:
                candidate_starts.update(
                    range(position - offset - max_seed_offset, position - offset + 1)
                )
        candidate_starts.intersection_update(range(len(words) - self.window + 1))
        other_blocks = [
            source
            for source in row["sources"]
            if [source[name] for name in _SOURCE_BLOCK_KEYS] != block_key
        ]
        references = [source["source_words"].split() for source in other_blocks]
        block_locations = dict(
            enumerate((ref["source_doc"], ref["source_block"]) for ref in other_blocks)
        )
        block_locations[CURRENT_BLOCK] = row["doc"], row["block"]
        factors = []
        for start, end, origin in find_long_factors(
            words, references, sorted(candidate_starts), self.window
        ):
            doc, block = block_locations[origin[0]]
            source = (
                None if doc == _NULL_ID_SENTINEL else doc
            ), block * self.block_words + origin[1]
            factors.append((offset + start, offset + end, *source))
            candidate_starts.difference_update(range(start, end - self.window + 1))
        unresolved = [
            (
                offset + start,
                xxh64_intdigest(b" ".join(words[start : start + self.window])) >> 1,
            )
            for start in sorted(candidate_starts)
        ]
        words_to_reparse = row["words"] if unresolved else None
        return row | {
            "factors": factors,
            "doubts": unresolved,
            "words": words_to_reparse,
        }


def _remove_factors(text: bytes, factors: list[dict]) -> tuple[bytes, int]:
    """Remove the factors' words and their trailing whitespace; return the text and removed count."""
    starts = TokenizedTexts.of([text]).starts
    is_removed = np.zeros(len(starts), bool)
    for factor in factors:
        is_removed[factor["start"] : factor["end"]] = True
    segment_lengths = np.diff(starts, prepend=0, append=len(text))
    remaining_bytes = np.frombuffer(text, np.uint8)[
        np.repeat(np.append(True, ~is_removed), segment_lengths)
    ]
    return remaining_bytes.tobytes(), int(is_removed.sum())


def _trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            docs = batch[chunk]
            texts = docs["text"].to_pylist()
            removed_counts = np.zeros(len(docs), np.int64)
            for i, factors in enumerate(docs["factors"].to_pylist()):
                if factors:
                    texts[i], removed_counts[i] = _remove_factors(texts[i], factors)
            yield with_columns(
                docs,
                text=pa.array(texts, pa.binary()).view(pa.string()),
                n_words=TokenizedTexts.of(to_utf8_bytes(docs["text"])).counts,
                n_removed=removed_counts,
            )


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    An occurrence is earlier if, in the original input, it starts in a document with a smaller id or
    earlier in the same document. Words are split on ASCII whitespace and compared exactly.
    ``block_words`` does not affect which words are removed. Returns one row per input row with
    ``doc_id``, the remaining ``text`` with its formatting preserved, ``factors`` (the removed spans
    as word offsets with their sources; spans may overlap), ``n_words`` and ``n_removed``.

    Null and empty texts have no words and are unchanged. Documents with a null id sort last.
    Rows with the same id and text count as one document and each get its result; different texts
    with the same id are ordered by hash. Other columns are ignored. Empty input returns no rows.
    """
    rows = _with_ordering_keys(docs)
    unique_id_docs = rows.filter(col("count").isNull()).select(*_DOCUMENT_KEYS, "text")
    duplicate_id_docs = (
        rows.filter(col("count").isNotNull()).select(*_DOCUMENT_KEYS, "text").distinct()
    )
    with releasing_shuffles(docs.sparkSession):
        block_factors = _BlockParser(window_words, block_words).factors(
            unique_id_docs.union(duplicate_id_docs)
        )
    factors = sort_array(flatten(collect_list("factors"))).alias("factors")
    return (
        rows.join(
            materialize(block_factors.groupBy(*_DOCUMENT_KEYS).agg(factors)),
            _DOCUMENT_KEYS,
            "left",
        )
        .select("doc_id", "text", coalesce("factors", array()).alias("factors"))
        .mapInArrow(_trim_batches, _TRIMMED_SCHEMA)
    )
