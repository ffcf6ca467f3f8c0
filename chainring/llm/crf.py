"""A linear-chain conditional random field (CRF), vectorised across sequences.

Tokens are packed in time-major order: the first token of every sequence, then the second, and so
on, longest sequence first. Each time step of the recurrences is then one array operation. For
decoding, long sequences are first split at points that provably preserve the Viterbi path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainring.llm.batches import offsets, concat_ranges
from chainring.llm.learning import minimise

# Tokens between candidate split points, and context tokens examined on each side of a candidate.
CUT_SPACING = 256
_CUT_CONTEXT_TOKENS = 8


class _PackedSequenceLayout:
    """Time-major token ``order`` for sequences with the given non-zero lengths.

    ``first`` and ``last`` hold the packed positions of each sequence's first and last tokens.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = offsets(lengths)[longest_first]
        self.order = starts[concat_ranges(0, batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self._bounds = offsets(batch_sizes)
        self.first = np.arange(len(lengths))
        self.last = self._bounds[lengths[longest_first] - 1] + self.first

    def links(self, direction: int = 1) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        bounds = self._bounds.tolist()
        for step in range(len(bounds) - 2)[::direction]:
            prev_start, start, end = bounds[step : step + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, layout: _PackedSequenceLayout
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, label marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = exp_scores.sum(axis=1, keepdims=True)
    forward[layout.first] /= scales[layout.first]
    for prev, curr in layout.links():
        forward[curr] *= forward[prev] @ exp_transitions
        scales[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scales[curr]
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in layout.links(-1):
        message = exp_scores[curr] * backward[curr] / scales[curr]
        backward[prev] = message @ exp_transitions.T
        pair_sums += forward[prev].T @ message
    return (
        np.log(scales).sum() + max_scores.sum(),
        forward * backward,
        pair_sums * exp_transitions,
    )


def _max_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute the max-plus product of scores indexed by (entry label, exit label, segment)."""
    return reduce(
        np.maximum, (first[:, k, None] + second[k] for k in range(len(second)))
    )


def _find_forced_labels(
    scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose context window alone fixes the best label, and those labels."""
    transition_scores = transitions[:, :, None]
    indices = np.arange(len(positions))

    def score_windows(starts: np.ndarray) -> np.ndarray:
        step_scores = (
            scores[starts + step].T[:, None] + transition_scores
            for step in range(_CUT_CONTEXT_TOKENS)
        )
        return reduce(_max_plus_product, step_scores, transition_scores)

    left_scores = score_windows(positions - _CUT_CONTEXT_TOKENS) + scores[positions].T
    right_scores = score_windows(positions + 1)
    labels = (left_scores[0] + right_scores[:, 0]).argmax(axis=0)
    constrained_scores = (
        left_scores[:, labels, indices][:, None] + right_scores[labels, :, indices].T
    )
    is_forced = (
        constrained_scores == _max_plus_product(left_scores, right_scores)
    ).all(axis=(0, 1))
    return positions[is_forced], labels[is_forced]


def _split_sequences(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences without changing their Viterbi paths; return the new scores and lengths."""
    bounds = offsets(lengths)
    candidate_counts = np.maximum(lengths - _CUT_CONTEXT_TOKENS - 2, 0) // spacing
    candidates = np.repeat(bounds[:-1], candidate_counts) + spacing * concat_ranges(
        1, candidate_counts
    )
    positions, labels = _find_forced_labels(scores, transitions, candidates)
    constrained_scores = scores.copy()
    constrained_scores[positions] = -np.inf
    constrained_scores[positions, labels] = 0
    constrained_scores[positions + 1] += transitions[labels]
    return constrained_scores, np.diff(np.union1d(bounds, positions + 1))


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF model. Each feature template assigns one 64-bit feature ID to every token.

    Attributes:
        known: For each template, the feature IDs seen in training.
        weights: For each template, a row of label scores per known feature, plus a row of zeros.
        transitions: Transition scores from the previous label (row) to the next label (column).
    """

    known: Sequence[np.ndarray]
    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        templates: Iterable[np.ndarray],
        labels: np.ndarray,
        lengths: np.ndarray,
        label_count: int,
        l2_penalty: float = 0.2,
        max_iter: int = 60,
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood of ``labels`` with an L2 penalty (Gaussian prior)."""
        layout = _PackedSequenceLayout(lengths)
        encoded = [
            np.unique(ids[layout.order], return_inverse=True) for ids in templates
        ]
        known_ids, feature_indices = zip(*encoded)
        one_hot = np.eye(label_count)[labels[layout.order]]
        observed_counts = sum(
            one_hot[prev].T @ one_hot[curr] for prev, curr in layout.links()
        )
        split_points = offsets([len(ids) + 1 for ids in known_ids])[1:]
        flat_indices = [
            (rows[:, None] * label_count + np.arange(label_count)).ravel()
            for rows in feature_indices
        ]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            *weights, transitions = np.split(
                params.reshape(-1, label_count), split_points
            )
            scores = sum(
                table.take(rows, axis=0)
                for table, rows in zip(weights, feature_indices)
            )
            log_partition, marginals, expected_counts = _forward_backward(
                scores, transitions, layout
            )
            loss = (
                log_partition
                - np.vdot(scores, one_hot)
                - np.sum(transitions * observed_counts)
            )
            errors = (marginals - one_hot).ravel()
            weight_grads = [
                np.bincount(indices, errors, table.size)
                for table, indices in zip(weights, flat_indices)
            ]
            gradient = np.concatenate(
                [*weight_grads, np.ravel(expected_counts - observed_counts)]
            )
            return (
                loss + l2_penalty * (params @ params) / 2,
                gradient + l2_penalty * params,
            )

        best_params = minimise(
            objective,
            np.zeros((split_points[-1] + label_count) * label_count),
            max_iter,
        )
        *weights, transitions = np.split(
            best_params.astype(np.float32).reshape(-1, label_count), split_points
        )
        # Scoring relative to label 0 preserves path ranking and keeps long-sequence sums precise.
        relative_weights = [table - table[:, :1] for table in weights]
        return cls(known_ids, relative_weights, transitions - transitions[0, 0])

    def scores(self, templates: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores of shape (tokens, labels). Unseen features contribute zero."""
        total = 0
        for ids, known_ids, weights in zip(
            templates, self.known, self.weights, strict=True
        ):
            rows = (
                pc.index_in(ids, pa.array(known_ids))
                .fill_null(len(known_ids))
                .to_numpy()
            )
            total += weights.take(rows, axis=0)
        return total

    def viterbi(
        self, scores: np.ndarray, lengths: np.ndarray, cut_spacing: int = CUT_SPACING
    ) -> np.ndarray:
        """Return each token's label on its sequence's Viterbi path. Ties go to the lower label.

        A split is attempted every ``cut_spacing`` tokens. Sequences with no safe split point are
        decoded whole.
        """
        if cut_spacing <= _CUT_CONTEXT_TOKENS:
            raise ValueError(
                f"cuts must be more than {_CUT_CONTEXT_TOKENS} tokens apart"
            )
        scores, lengths = _split_sequences(
            scores, self.transitions, lengths, cut_spacing
        )
        layout = _PackedSequenceLayout(lengths)
        best_scores = np.ascontiguousarray(scores.take(layout.order, axis=0).T)
        for prev, curr in layout.links():
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path, labels = np.empty((2, len(scores)), np.int64)
        path[layout.last] = best_scores[:, layout.last].argmax(axis=0)
        for prev, curr in layout.links(-1):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels[layout.order] = path
        return labels
