"""Toxicity classification with counterfactual logit pairing to reduce identity-term bias.

Abusive text often names its target, so a standard classifier learns to flag identity terms. Each
labelled text that contains one is rewritten with the other terms in its category and with the term
removed, and any change in its score is penalised (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from chainring.llm.batches import map_texts, iter_text_chunks
from chainring.llm.learning import (
    SparseFeatures,
    LinearScorer,
    SampleLimits,
    weighted_column_sums,
    fit_scorer,
)
from chainring.llm.words import TokenizedTexts, build_byte_class_table, hash_integers

# One category per line. Terms within a category are grammatically interchangeable.
IDENTITY_TERMS = tuple(
    tuple(category.split())
    for category in (
        "gay lesbian bisexual queer straight transgender heterosexual homosexual",
        "muslim christian jewish hindu buddhist sikh catholic atheist",
        "muslims christians jews hindus buddhists sikhs catholics atheists",
        "black white asian latino hispanic arab african european indigenous",
        "american mexican chinese indian nigerian german russian turkish",
        "immigrants refugees migrants foreigners locals citizens",
        "woman man girl boy",
        "women men girls boys",
        "female male nonbinary",
        "deaf blind disabled autistic elderly young",
    )
)

_WORD_BYTES = build_byte_class_table(rb"[A-Za-z0-9\x80-\xFF]")
_STEM_BYTES = 6
_SHRINKAGE_STD_ERRORS = 1.25
# Unicode punctuation, such as curly quotes and dashes, that would otherwise become part of a word.
_WIDE_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


def _normalise_text(text: bytes) -> str:
    return _WIDE_PUNCTUATION.sub(" ", text.decode(errors="replace").casefold())


def word_features(texts: list[bytes]) -> SparseFeatures:
    """Extract case-insensitive binary features for the words and word prefixes in each text."""
    normalised = [
        text.lower() if text.isascii() else _normalise_text(text).encode()
        for text in texts
    ]
    words = TokenizedTexts.of(normalised, _WORD_BYTES)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    counts = SparseFeatures.counted(
        len(texts), words.owners, words.hashes(), hash_integers(stems.hashes())
    )
    return replace(counts, values=np.ones_like(counts.values))


def counterfactual_feature_deltas(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[SparseFeatures]:
    """Yield the feature deltas from substituting identity terms in the texts that contain them.

    Each iteration rotates every term one position further within its category, until every other
    term and the empty string have been substituted.
    """
    categories = [
        [*(term.casefold() for term in category), ""] for category in identity_terms
    ]
    term_lookup = {
        term: (category, index)
        for category in categories
        for index, term in enumerate(category[:-1])
    }
    term_pattern = "|".join(map(re.escape, term_lookup))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b")

    def substitute_terms(text: str, shift: int) -> bytes:
        def get_replacement(match: re.Match) -> str:
            category, index = term_lookup[match[0]]
            return category[(index + shift) % len(category)]

        return term_regex.sub(get_replacement, text).encode()

    candidates = texts.filter(
        pc.match_substring_regex(texts, term_pattern, ignore_case=True)
    )
    for chunk in iter_text_chunks(candidates):
        matched_texts = [
            text for text in map(_normalise_text, chunk) if term_regex.search(text)
        ]
        original_features = word_features([text.encode() for text in matched_texts])
        for shift in range(1, max(map(len, categories), default=0)):
            yield original_features.minus(
                word_features([substitute_terms(text, shift) for text in matched_texts])
            )


def _compute_prior_std(
    examples: list[SparseFeatures], targets: np.ndarray
) -> np.ndarray:
    """Compute each weight's prior standard deviation: its log odds ratio, shrunk for sampling error.

    Only a few words indicate toxicity; most are uninformative. Without this prior, the model could
    overfit by memorising a long text's label from its many rare words. Words typical of non-toxic
    texts get zero weight, so padding abusive text with them cannot evade detection.
    """
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    toxic_counts = weighted_column_sums(examples, targets)
    clean_counts = weighted_column_sums(examples, 1 - targets)
    log_ratio = np.log((toxic_counts + base_rate) / base_rate) - np.log(
        (clean_counts + 1 - base_rate) / (1 - base_rate)
    )
    std_error = 1 / np.sqrt(
        (toxic_counts + clean_counts + 1) * base_rate * (1 - base_rate)
    )
    return np.maximum(log_ratio - _SHRINKAGE_STD_ERRORS * std_error, 0)


@dataclass(frozen=True)
class ToxicityClassifier:
    scorer: LinearScorer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fairness_weight: float = 1.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        sample_limits: SampleLimits = SampleLimits(),
    ) -> ToxicityClassifier:
        """Train on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        ``fairness_weight`` scales the squared counterfactual logit difference relative to the log
        loss; 0 disables the penalty. ``sample_limits`` caps the rows and bytes used for training.

        Label rows containing nulls are dropped, and conflicting labels for a document are averaged.
        Duplicates of a labelled text count once. Other columns are ignored. With no labels, every
        score is 0.5.
        """
        valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
        targets = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("target"))
        sampled_targets = sample_limits.lowest_lots(
            targets.withColumn("lot", xxhash64("doc_id"))
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_targets), "doc_id"
        )
        training_data = sample_limits.draw(labelled_docs.select("text", "target"))
        texts = training_data["text"].combine_chunks()
        target_values = training_data["target"].to_numpy()
        examples = list(map(word_features, iter_text_chunks(texts)))
        deltas = (
            list(counterfactual_feature_deltas(texts, identity_terms))
            if identity_terms
            else []
        )
        return cls(
            fit_scorer(
                examples,
                target_values,
                _compute_prior_std(examples, target_values),
                deltas,
                fairness_weight,
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        return map_texts(
            lambda texts: pa.array(self.scorer.chances(word_features(texts))),
            text,
            "double",
        )
