"""Tests for PII detection. All names, numbers and addresses are synthetic test data."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainring.llm.crf import LinearChainCRF
from chainring.llm.personal_data import PersonalDataTagger, find_personal_data
from chainring.llm.personal_examples import generate_synthetic_examples
from chainring.llm.personal_patterns import find_pattern_matches
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, create_df

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "0",
    "4111",
    "1111",
    "é",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(generate_synthetic_examples(spark))


def test_viterbi_finds_best_path_per_sequence():
    rng = np.random.default_rng(3)
    lengths = np.array([2, 5, 1, 5, 3])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: emissions[range(len(emissions)), path].sum()
            + sum(transitions[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }
        expected += max(path_scores, key=path_scores.get)
    assert (
        LinearChainCRF([], [], transitions).viterbi(scores, lengths).tolist()
        == expected
    )


def _reference_viterbi(scores, transitions):
    best_scores, backpointers = scores[0], []
    for row in scores[1:]:
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + row
    path = [best_scores.argmax()]
    for previous_labels in reversed(backpointers):
        path.append(previous_labels[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("evidence", [0.05, 1, 5])
@pytest.mark.parametrize("cut_spacing", [9, 16, 256])
def test_splitting_long_sequences_preserves_labels(evidence, cut_spacing):
    rng = np.random.default_rng(5)
    lengths = np.array([3000, *range(1, 40), 700])
    model = LinearChainCRF([], [], rng.normal(size=(4, 4)) + 2 * np.eye(4))
    scores = evidence * rng.normal(size=(lengths.sum(), 4))
    sequences = np.split(scores, np.cumsum(lengths)[:-1])
    expected = [
        label
        for emissions in sequences
        for label in _reference_viterbi(emissions, model.transitions)
    ]
    assert model.viterbi(scores, lengths, cut_spacing).tolist() == expected


def test_last_token_can_determine_all_labels_in_long_sequence():
    scores = np.tile([0.001, 0], (2000, 1))
    scores[-1, 1] = 5
    assert (
        LinearChainCRF([], [], 10 * np.eye(2)).viterbi(scores, np.array([2000])).all()
    )


def test_crf_learns_label_transitions():
    lengths = np.full(20, 6)
    is_first_token = np.tile([1, 0, 0, 0, 0, 0], 20)
    model = LinearChainCRF.fit(
        [is_first_token], np.tile([0, 1, 2], 40), lengths, label_count=3
    )
    longer_sequence_scores = model.scores([np.array([1] + [0] * 8)])
    assert (
        model.viterbi(longer_sequence_scores, np.array([9])).tolist() == [0, 1, 2] * 3
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "a@b.c", "1.2.3", " 4111 1111"]), max_size=30
    )
)
def test_pattern_spans_match_brute_force(fragments):
    text = "".join(fragments)
    validated_spans = [match[:3] for match in find_pattern_matches(text) if match[3]]
    assert sorted(validated_spans) == sorted(
        brute_force.pattern_spans(text, brute_force.PERSONAL_PATTERNS)
    )


def test_patterns_run_in_linear_time_on_long_character_runs():
    text = f"@+ {'a' * 500_000} {'1' * 500_000} 1.2.3.{'9' * 5000}"
    assert not any(match[3] for match in find_pattern_matches(text))


def test_tagger_meets_precision_and_recall_targets_on_holdout_set(spark, tagger):
    examples_df = generate_synthetic_examples(spark, per_kind=60, seed=1)
    rows = examples_df.select("spans", tagger.spans("text").alias("found")).collect()
    expected, predicted = (
        {
            (n, span.kind, span.start, span.end)
            for n, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("spans", "found")
    )
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_crf_finds_pii_missed_by_patterns_without_false_positives(spark, tagger):
    pii_text = (
        "Café 😀 owner Mrs. Edda Brook lives at 221 Maple Street, phone (415) 555-0132.\n"
        "Write to edda [at] example [dot] com or edda@example.com, SSN 078-05-1120."
    )
    clean_text = "On 2024-05-17 the New York Times printed 1,250 copies of version 2.4.1 at 10:30."
    spans_by_doc = dict(
        find_personal_data(
            documents(spark, [(1, pii_text), (2, clean_text)]), tagger
        ).collect()
    )
    assert [
        (span.kind, pii_text[span.start : span.end], span.learned)
        for span in spans_by_doc[1]
    ] == [
        ("name", "Edda Brook", True),
        ("address", "221 Maple Street", True),
        ("phone", "(415) 555-0132", True),
        ("email", "edda [at] example [dot] com", True),
        ("email", "edda@example.com", False),
        ("ssn", "078-05-1120", True),
    ]
    assert spans_by_doc[2] == []


def test_handles_edge_case_rows_and_spans_with_same_start(spark, tagger):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "1.2.3.4@example.com"),
        (2, "word " * 30_000 + "10.0.0.1"),
    ]
    result = find_personal_data(documents(spark, rows), tagger).collect()
    assert_same_rows(
        [(doc_id, [span[:3] for span in spans]) for doc_id, spans in result],
        [
            (doc_id, brute_force.pattern_spans(text, brute_force.PERSONAL_PATTERNS))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("x", [("other", 0, 1), ("name", None, 1)])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = PersonalDataTagger.fit(create_df(spark, schema, rows))
    (row,) = find_personal_data(
        documents(spark, [(1, "Mr. Ng, a@b.cd")]), tagger
    ).collect()
    assert row.spans == [("email", 8, 14, False)]
