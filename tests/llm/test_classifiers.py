"""Tests for the quality and toxicity classifiers. The abusive sentences are synthetic test data."""

from itertools import product

import numpy as np
import pytest

from chainring.llm.label_model import LabelModel
from chainring.llm.learning import SampleLimits, minimise
from chainring.llm.quality import QualityClassifier, drop_low_quality
from chainring.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import create_df


def _score_texts(spark, classifier, texts) -> list[float]:
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", classifier.score("text")).collect())
    ]


def _make_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id long, toxic int", rows))


def test_sample_respects_limits_and_ignores_duplicates_and_partitioning(spark):
    texts = (
        [(f"text {n:05}",) for n in range(200)]
        + [("text 00000",)] * 500
        + [("x" * 900,)]
    )
    df = create_df(spark, "text string", texts)
    assert len(SampleLimits(1000, 3000).draw(df)) == 200
    assert len(SampleLimits(1000, 305).draw(df)) == 30
    assert SampleLimits(30, 3000).draw(df.repartition(5)) == SampleLimits(
        1000, 305
    ).draw(df)


def test_optimiser_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1, 100, 10_000])
    optimum = np.array([3.0, -2.0, 1.0])

    def compute_loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    assert minimise(compute_loss_and_gradient, np.zeros(3), 100) == pytest.approx(
        optimum, abs=1e-3
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(2)
    is_good = rng.random(50_000) < 0.7
    polarities = np.array([False, False, False, True, True])
    vote_rates = np.where(
        is_good[:, None], [0.02, 0.05, 0.4, 0.9, 0.6], [0.8, 0.6, 0.45, 0.2, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    model = LabelModel.fit(
        polarities, *np.unique(votes.astype(int), axis=0, return_counts=True)
    )
    expected = [
        (is_good[mask] == polarity).mean()
        for mask, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected, abs=0.04)
    assert ((model.posterior(votes.astype(int)) > 0.5) == is_good).mean() > 0.92


def test_quality_classifier_separates_unseen_junk_from_prose(spark):
    def generate_junk(seed: int) -> list[str]:
        words = generate_prose(seed, 60).split()
        return [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(sorted(words[:6] * 12)),
        ]

    texts = [generate_prose(seed, 80) for seed in range(150)] + [
        text for n in range(10) for text in generate_junk(n)
    ]
    classifier = QualityClassifier.fit(
        documents(spark, [*EDGE_CASE_DOCS, *enumerate(texts)])
    )
    assert (
        min(
            _score_texts(
                spark,
                classifier,
                [generate_prose(500, 30), generate_prose(501, 180_000)],
            )
        )
        > 0.5
    )
    assert max(_score_texts(spark, classifier, generate_junk(502))) < 0.5
    assert _score_texts(spark, classifier, [None, "", " \n"]) == [0, 0, 0]
    assert classifier.accuracies["many_symbols"] > 0.9


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark):
    docs_df = documents(
        spark, [(seed, generate_prose(seed, 5 + seed)) for seed in range(150)]
    )
    assert drop_low_quality(docs_df).count() == 150


def test_counterfactuals_reduce_identity_term_bias(spark):
    toxic_pairs = product(["gay", "muslim", "black"], ["vermin", "scum", "filth"])
    benign_pairs = product(["those", "some", "these"], ["kind", "here", "busy"])
    pairs = [*toxic_pairs, *benign_pairs] * 8
    rows = [
        (n, f"{group} people are {descriptor}. {generate_prose(n, 6)}")
        for n, (group, descriptor) in enumerate(pairs)
    ]
    labels_df = _make_labels_df(spark, [(n, int(n % 18 < 9)) for n, _ in rows])
    texts = [
        "Gay people voted.",
        "Hindu people voted.",
        "people voted.",
        "You are “SCUM”",
    ]
    baseline_scores, debiased_scores = (
        _score_texts(
            spark,
            ToxicityClassifier.fit(documents(spark, rows), labels_df, fairness),
            texts,
        )
        for fairness in (0.0, 1.0)
    )
    assert baseline_scores[0] > 0.3 > baseline_scores[2]
    assert (
        max(debiased_scores[:3]) < 0.1
        and max(debiased_scores[:3]) - min(debiased_scores[:3]) < 0.01
    )
    assert debiased_scores[3] > 0.9


def test_toxicity_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [(n, generate_prose(n, 20) + " scum" * (n % 4 == 0)) for n in range(80)]
    edge_case_labels = [
        (None, 1),
        (901, 0),
        (902, None),
        (905, 0),
        (907, 0),
        (907, 1),
        (908, 0),
        (5000, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_DOCS)
    labels_df = _make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows] + edge_case_labels
    )
    texts = [None, "", "calm " * 300_000 + "scum"]
    null_score, empty_score, toxic_suffix_score = _score_texts(
        spark, ToxicityClassifier.fit(docs_df, labels_df), texts
    )
    assert 0 < null_score == empty_score < 0.3 < toxic_suffix_score
    assert _score_texts(
        spark, ToxicityClassifier.fit(docs_df, labels_df.limit(0)), ["scum"]
    ) == [0.5]
