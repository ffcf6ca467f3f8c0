"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document in the corpus. A label model estimates their
accuracies from their overlaps, and its soft labels train a linear scorer on hashed features, which
generalises to documents that fall between the heuristics' thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from chainring.llm.batches import map_texts, iter_text_chunks
from chainring.llm.label_model import LabelModel
from chainring.llm.learning import (
    SparseFeatures,
    LinearScorer,
    SampleLimits,
    weighted_column_sums,
    fit_scorer,
)
from chainring.llm.words import (
    TokenizedTexts,
    build_byte_class_table,
    ngram_hashes,
    hash_integers,
)

MIN_SCORE = 0.5

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = (
    b"the be to of and that have with is in for "
    b"der die das und den von zu mit ist nicht "
    b"le la les de des et un une est que "
    b"el los las del y en por con para"
)
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(1, 7)
_CHARACTER_CLASSES = build_byte_class_table(
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.?]",
    rb"""[,;:'"()-]""",
    rb"[^\x20\x09-\x0D]",
)
_MAX_WORD_LENGTH = 40
_WEIGHT_PRIOR_STD = 6.0
# Minimum sum of a feature's values over the sample for it to be assigned a weight.
_MIN_MASS = 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on texts of ``min_words`` or more whose metric is strictly between the two bounds."""

    name: str
    says_good: bool
    measure: str
    above: float = -np.inf
    below: float = np.inf
    min_words: int = 0

    def fires(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        value = metrics[self.measure]
        return (
            (self.above < value)
            & (value < self.below)
            & (metrics["words"] >= self.min_words)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("many_symbols", False, "symbol_share", above=0.08),
    LabellingFunction(
        "words_end_in_symbols", False, "symbol_endings", above=0.25, min_words=4
    ),
    LabellingFunction("few_plain_words", False, "plain_words", below=0.6, min_words=20),
    LabellingFunction("few_letters", False, "letter_share", below=0.6, min_words=20),
    LabellingFunction("shouting", False, "upper_share", above=0.5, min_words=4),
    LabellingFunction("long_words", False, "word_bytes", above=16),
    LabellingFunction("short_words", False, "word_bytes", below=2.5),
    LabellingFunction("stuttering", False, "stutters", above=0.2, min_words=4),
    LabellingFunction("narrow_vocabulary", False, "echoes", above=0.35, min_words=8),
    LabellingFunction(
        "one_word_dominates", False, "top_word_share", above=0.25, min_words=20
    ),
    LabellingFunction(
        "repeated_phrases", False, "repeated_trigrams", above=0.35, min_words=8
    ),
    LabellingFunction(
        "no_sentences", False, "sentence_ends", below=0.005, min_words=40
    ),
    LabellingFunction("function_words", True, "stop_words", above=0.04, below=0.7),
    LabellingFunction("varied_wording", True, "echoes", below=0.25, min_words=1),
    LabellingFunction("plain_prose", True, "plain_words", above=0.85),
)


def _count_hash_occurrences(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    packed_keys, counts = np.unique(
        text_idx << 40 | (hashes >> 24).view(np.int64), return_counts=True
    )
    return packed_keys >> 40, counts


def _previous_occurrence_distances(
    text_idx: np.ndarray, hashes: np.ndarray, max_distance: int = 6
) -> np.ndarray:
    """Return each word's distance to its previous occurrence in the same text.

    The distance is 0 if there is no occurrence within ``max_distance`` words.
    """
    word_keys = hashes + text_idx.view(np.uint64)
    distances = np.zeros(len(hashes), np.int64)
    for distance in range(max_distance, 0, -1):
        distances[distance:][word_keys[distance:] == word_keys[:-distance]] = distance
    return distances


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the text metrics used by labelling functions.

    All metrics except ``words`` are ratios or means, and all are 0 for a blank text.
    """
    words = TokenizedTexts.of(texts)
    text_idx = words.owners
    hashes = words.hashes(fold_case=True)
    byte_classes = words.classes(_CHARACTER_CLASSES)
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1]
    word_count = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    non_space_bytes = np.bincount(text_idx, word_lengths, len(texts))

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_starts[:-1]) / np.maximum(
            non_space_bytes, 1
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[mask], minlength=len(texts)) / word_count

    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, *_count_hash_occurrences(text_idx, hashes))
    trigram_text_idx, trigram_counts = _count_hash_occurrences(
        text_idx, ngram_hashes(hashes, 3)
    )
    repeated_trigrams = np.bincount(trigram_text_idx, trigram_counts - 1, len(texts))
    repeat_distances = _previous_occurrence_distances(text_idx, hashes)
    is_stop_word = pc.is_in(hashes, pa.array(TokenizedTexts.of([_STOP_WORDS]).hashes()))
    return {
        "words": words.counts,
        "word_bytes": non_space_bytes / word_count,
        "letter_share": byte_fraction(
            (byte_classes == _LOWER) | (byte_classes == _UPPER)
        ),
        "upper_share": byte_fraction(byte_classes == _UPPER),
        "symbol_share": byte_fraction(byte_classes == _SYMBOL),
        "symbol_endings": word_fraction(last_class == _SYMBOL),
        "plain_words": word_fraction(
            (first_class <= _UPPER)
            & (last_class != _SYMBOL)
            & (word_lengths <= _MAX_WORD_LENGTH)
        ),
        "sentence_ends": word_fraction(last_class == _STOP),
        "stop_words": word_fraction(is_stop_word.to_numpy(zero_copy_only=False)),
        "stutters": word_fraction(repeat_distances == 1),
        "echoes": word_fraction(repeat_distances > 0),
        "top_word_share": top_word_count / word_count,
        "repeated_trigrams": repeated_trigrams / word_count,
    }


def build_label_matrix(
    texts: list[bytes], labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return one row per text, with 1 where a labelling function fires and 0 where it abstains."""
    metrics = measure(texts)
    return np.column_stack([lf.fires(metrics) for lf in labelling_functions]).astype(
        np.int64
    )


def style_features(texts: list[bytes]) -> SparseFeatures:
    """Return square roots of the relative frequencies of words, word shapes and repeat patterns."""
    words = TokenizedTexts.of(texts)
    text_idx = words.owners
    hashes = words.hashes(fold_case=True)
    byte_classes = words.classes(_CHARACTER_CLASSES)
    boundary_classes = (
        byte_classes[words.starts].astype(np.int64) << 3 | byte_classes[words.ends - 1]
    )
    shapes = np.minimum(words.ends - words.starts, 24) // 3 << 6 | boundary_classes
    repeat_distances = _previous_occurrence_distances(text_idx, hashes)
    style_hashes = [
        hash_integers(values, salt)
        for salt, values in enumerate([boundary_classes, shapes, repeat_distances])
    ]
    counts = SparseFeatures.counted(len(texts), text_idx, hashes, *style_hashes)
    frequencies = counts.values / words.counts[counts.rows]
    return replace(counts, values=np.sqrt(frequencies, dtype=np.float32))


def fit_label_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> LabelModel:
    """Fit the label model on all documents, collecting only vote pattern counts to the driver."""
    if len(labelling_functions) > 20:
        raise ValueError(
            "more than 20 labellers could give too many patterns to collect"
        )
    bits = np.arange(len(labelling_functions))
    pattern = map_texts(
        lambda texts: pa.array(
            build_label_matrix(texts, labelling_functions) @ 2**bits
        ),
        "text",
        "long",
    )
    pattern_counts = (
        docs.select(pattern.alias("pattern")).groupBy("pattern").count().collect()
    )
    patterns, counts = np.array(sorted(pattern_counts), np.int64).reshape(-1, 2).T
    is_positive = np.array([lf.says_good for lf in labelling_functions])
    return LabelModel.fit(is_positive, patterns[:, None] >> bits & 1, counts)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted scorer and the estimated accuracy of each labelling function, keyed by name."""

    scorer: LinearScorer
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        sample_limits: SampleLimits = SampleLimits(rows=5000, text_bytes=12 << 20),
    ) -> QualityClassifier:
        """Fit the label model on all ``docs`` and the scorer on a sample within ``sample_limits``.

        Only ``text`` is read, and null is treated as empty. With no documents, the accuracies equal
        their priors and every non-blank text scores 0.5.
        """
        model = fit_label_model(docs, labelling_functions)
        chunks = list(
            iter_text_chunks(
                sample_limits.draw(docs.select("text"))["text"].combine_chunks()
            )
        )
        posteriors = [
            model.posterior(build_label_matrix(chunk, labelling_functions))
            for chunk in chunks
        ]
        features = list(map(style_features, chunks))
        targets = np.concatenate([[], *posteriors])
        is_frequent = weighted_column_sums(features, np.ones(len(targets))) >= _MIN_MASS
        scorer = fit_scorer(features, targets, _WEIGHT_PRIOR_STD * is_frequent)
        names = [lf.name for lf in labelling_functions]
        return cls(scorer, dict(zip(names, model.accuracies.tolist())))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is high quality. Null or blank text scores 0."""

        def predict_proba(texts: list[bytes]) -> pa.Array:
            has_words = [bool(text.strip()) for text in texts]
            return pa.array(self.scorer.chances(style_features(texts)) * has_words)

        return map_texts(predict_proba, text, "double")


def drop_low_quality(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Fit a quality classifier on ``docs`` and keep the rows scoring at least ``min_score``.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together, and all columns
    pass through unchanged.
    """
    return docs.filter(QualityClassifier.fit(docs).score("text") >= min_score)
