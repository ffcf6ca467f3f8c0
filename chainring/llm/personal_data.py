"""Detect personal data (PII) with a conditional random field (CRF) over word shape features.

Patterns detect the formats that can be validated. The CRF adds entities with no fixed format:
names, street addresses, national phone and social security numbers, and obfuscated email addresses.
It tags each line as a sequence of words and single punctuation marks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chainring.llm.batches import map_texts, to_utf8_bytes
from chainring.llm.crf import LinearChainCRF
from chainring.llm.learning import SampleLimits
from chainring.llm.personal_patterns import PATTERNS, find_pattern_matches
from chainring.llm.words import TokenizedTexts, build_byte_class_table

PII_KINDS = (*PATTERNS, "name", "address", "ssn")

# BIO encoding: label 0 is outside any span, followed by a begin and an inside label for each kind.
_LABEL_COUNT = 1 + 2 * len(PII_KINDS)
_TOKEN_BYTES = build_byte_class_table(rb"[A-Za-z0-9\x80-\xFF]", rb"[^\x20\x09-\x0D]")
_CHARACTER_CLASSES = build_byte_class_table(
    rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"@", rb"\.", rb"-", rb":"
)
_CHARACTER_FLAGS = bytes(1 << class_id >> 1 for class_id in _CHARACTER_CLASSES)
_DIGIT_FLAG = _CHARACTER_FLAGS[ord("0")]
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


class _Tokens:
    """The tokens of a batch of texts, grouped by line."""

    def __init__(self, texts: list[bytes]):
        self.words = TokenizedTexts.of(texts, _TOKEN_BYTES)
        self.data = np.frombuffer(self.words.data, np.uint8)
        line_starts = self.words.starts.searchsorted(
            np.flatnonzero(self.data == ord("\n"))
        )
        self.line_bounds = np.unique(np.append(0, line_starts))
        self.line_lengths = np.diff(self.line_bounds)

    def templates(self) -> Iterator[np.ndarray]:
        """Yield token features: shape n-grams, the whitespace-delimited chunk, and context words.

        A punctuation token's shape is the character itself. A word's shape encodes its character
        classes, the class of its first character, and its length if it contains digits. Both also
        encode whether the token is preceded by whitespace.
        """
        starts, ends = self.words.starts, self.words.ends
        flags = self.words.classes(_CHARACTER_FLAGS)
        token_flags = np.bitwise_or.reduceat(flags, starts).astype(np.int64)
        no_space_before = starts == np.roll(ends, 1)
        lengths = ends - starts
        length_bucket = np.where(
            token_flags & _DIGIT_FLAG, np.minimum(lengths, 20), lengths > 1
        )
        word_shape = (
            1 << 11
            | length_bucket << 6
            | flags[starts].astype(np.int64) << 3
            | token_flags
        )
        is_word = np.frombuffer(_TOKEN_BYTES, np.uint8)[self.data[starts]] == 1
        shape = np.where(is_word, word_shape, self.data[starts]) << 1 | no_space_before
        prev_shape = self._before(shape)
        next_shape = self._after(shape)
        yield from (shape, prev_shape << 16 | shape, shape << 16 | next_shape)
        yield self._before(prev_shape) << 32 | prev_shape << 16 | shape
        yield shape << 32 | next_shape << 16 | self._after(next_shape)
        chunk_starts = np.flatnonzero(~no_space_before)
        chunk_sizes = np.diff(chunk_starts, append=len(starts))
        chunk_shape = np.minimum(chunk_sizes, 12) << 7 | np.bitwise_or.reduceat(
            token_flags, chunk_starts
        )
        yield np.repeat(chunk_shape, chunk_sizes)
        word_hash = self.words.hashes(fold_case=True).view(np.int64)
        prev_word_hash = self._before(word_hash)
        yield from (word_hash, prev_word_hash, self._before(prev_word_hash))

    def _before(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.line_bounds[:-1]] = 0
        return shifted

    def _after(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self.line_bounds[1:] - 1] = 0
        return shifted

    def labels(self, texts: list[str], spans: list[list[dict]]) -> np.ndarray:
        """Convert each text's spans, given as code point offsets, to per-token BIO labels."""
        labels = np.zeros(len(self.words.starts), np.int64)
        for text_start, text, text_spans in zip(self.words.text_starts, texts, spans):
            for span in text_spans or ():
                if (
                    text
                    and span
                    and span["kind"] in PII_KINDS
                    and None not in span.values()
                ):
                    byte_offsets = [
                        text_start + len(text[: span[field]].encode())
                        for field in ("start", "end")
                    ]
                    span_labels = labels[
                        slice(*self.words.starts.searchsorted(byte_offsets))
                    ]
                    span_labels[:] = 2 + 2 * PII_KINDS.index(span["kind"])
                    span_labels[:1] -= 1
        return labels

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Decode BIO labels into (text index, kind index, start, end), with code point offsets."""
        kinds = (labels + 1) // 2
        is_continuation = (
            (labels > 0) & (labels == 2 * kinds) & (self._before(kinds) == kinds)
        )
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation)
        last_tokens = np.flatnonzero((labels > 0) & ~self._after(is_continuation))
        text_indices = self.words.bounds.searchsorted(first_tokens, "right") - 1
        byte_offsets = [
            self.words.text_starts[text_indices],
            self.words.starts[first_tokens],
            self.words.ends[last_tokens],
        ]
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            offsets - continuation_bytes.searchsorted(offsets)
            for offsets in byte_offsets
        )
        columns = (
            text_indices,
            kinds[first_tokens] - 1,
            starts - text_starts,
            ends - text_starts,
        )
        return zip(*(column.tolist() for column in columns))


def _merge_spans(
    text: str, predicted_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    """Merge validated pattern matches with the spans predicted by the CRF.

    A predicted span is dropped if it overlaps a validated match of the same kind or equals a match
    that failed validation.
    """
    matches = list(find_pattern_matches(text))
    invalid_spans = {match[:3] for match in matches if not match[3]}
    valid_spans = sorted(match[:3] for match in matches if match[3])

    def has_no_overlap(kind: str, start: int, end: int) -> bool:
        i = bisect_left(valid_spans, (kind, end)) - 1
        return i < 0 or valid_spans[i][0] != kind or valid_spans[i][2] <= start

    new_spans = [
        (*span, True)
        for span in predicted_spans
        if span not in invalid_spans and has_no_overlap(*span)
    ]
    spans = [(*span, False) for span in valid_spans] + new_spans
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


@dataclass(frozen=True)
class PersonalDataTagger:
    model: LinearChainCRF

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        sample_limits: SampleLimits = SampleLimits(rows=5000, text_bytes=1 << 19),
    ) -> PersonalDataTagger:
        """Train on a sample of ``examples`` (``text``, ``spans``) capped by ``sample_limits``.

        Null texts and span lists are treated as empty. Spans with a null field or an unknown kind
        are ignored, and examples are deduplicated. With no examples, the tagger returns only
        pattern matches.
        """
        sample = sample_limits.draw(examples.select("text", "spans"))
        tokens = _Tokens(to_utf8_bytes(sample["text"]))
        labels = tokens.labels(sample["text"].to_pylist(), sample["spans"].to_pylist())
        return cls(
            LinearChainCRF.fit(
                tokens.templates(), labels, tokens.line_lengths, _LABEL_COUNT
            )
        )

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, sorted by start and then by ``PII_KINDS`` order.

        ``learned`` is false for validated pattern matches, which are always kept, and true for
        spans added by the CRF. Null and empty texts have no spans.
        """
        return map_texts(self._tag, text, _SPANS_TYPE)

    def _tag(self, encoded_texts: list[bytes]) -> pa.Array:
        texts = [text.decode(errors="replace") for text in encoded_texts]
        tokens = _Tokens([text.encode() for text in texts])
        labels = self.model.viterbi(
            self.model.scores(tokens.templates()), tokens.line_lengths
        )
        predicted_spans = defaultdict(list)
        for text_index, kind_index, start, end in tokens.spans(labels):
            predicted_spans[text_index].append((PII_KINDS[kind_index], start, end))
        return pa.array(
            [_merge_spans(text, predicted_spans[i]) for i, text in enumerate(texts)],
            _ARROW_SPANS_TYPE,
        )


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row of ``docs``, without a shuffle.

    Null and duplicate ids are preserved, other columns are ignored, and empty input gives no rows.
    """
    return docs.select("doc_id", tagger.spans("text").alias("spans"))
