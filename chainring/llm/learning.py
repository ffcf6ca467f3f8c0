"""Train linear models with feature hashing on a size-limited sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from chainring.llm.batches import offsets
from chainring.sources.scratch import materialize_with_metric

HASH_BITS = 21
NUM_HASH_BUCKETS = 1 << HASH_BITS

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the rows and bytes of text collected to the driver for training."""

    rows: int = 20_000
    text_bytes: int = 32 << 20

    def lowest_lots(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with the lowest ``lot`` hashes, prefiltered to avoid a full sort."""
        materialized, distinct_count = materialize_with_metric(
            df, approx_count_distinct("lot")
        )
        fraction = min((2 * self.rows + 100) / max(distinct_count, 1), 1)
        candidates = materialized.filter(
            col("lot") <= int(fraction * 2**64) - 2**63 - 1
        )
        return candidates.distinct().orderBy("lot").limit(self.rows)

    def draw(self, examples: DataFrame) -> pa.Table:
        """Sample distinct rows up to the limits, selected and ordered by content hash.

        Duplicates count once, and the sample is independent of partitioning. Rows whose ``text``
        exceeds a quarter of the byte limit are skipped.
        """
        size = coalesce(octet_length("text"), lit(0))
        hashed = examples.select(
            "*", xxhash64(*examples.columns).alias("lot"), size.alias("size")
        )
        hashed = hashed.filter(col("size") <= self.text_bytes // 4)
        candidates = self.lowest_lots(hashed.select("lot", "size")).collect()
        sample_size = np.searchsorted(
            np.cumsum([row.size for row in candidates]), self.text_bytes, "right"
        )
        in_sample = (
            col("lot") <= candidates[sample_size - 1].lot if sample_size else lit(False)
        )
        sample = hashed.filter(in_sample).dropDuplicates(["lot"]).toArrow()
        return sample.sort_by("lot").select(examples.columns)


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix with ``size`` rows, one per text, and one column per hash bucket."""

    size: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, size: int, rows: np.ndarray, *hashes: np.ndarray
    ) -> SparseFeatures:
        """Count hashes by row and bucket. Each array in ``hashes`` must align with ``rows``."""
        flat_indices = [
            rows << HASH_BITS | (part >> 64 - HASH_BITS).view(np.int64)
            for part in hashes
        ]
        return cls._of_cells(
            size, *np.unique(np.concatenate(flat_indices), return_counts=True)
        )

    @classmethod
    def _of_cells(
        cls, size: int, flat_indices: np.ndarray, values: np.ndarray
    ) -> SparseFeatures:
        rows = (flat_indices >> HASH_BITS).astype(np.int32)
        buckets = (flat_indices & NUM_HASH_BUCKETS - 1).astype(np.int32)
        return cls(size, rows, buckets, values.astype(np.float32))

    def minus(self, other: SparseFeatures) -> SparseFeatures:
        operand_indices = [
            matrix.rows.astype(np.int64) << HASH_BITS | matrix.slots
            for matrix in (self, other)
        ]
        flat_indices, inverse = np.unique(
            np.concatenate(operand_indices), return_inverse=True
        )
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return self._of_cells(self.size, flat_indices[values != 0], values[values != 0])

    def renumbered(self, index_map: np.ndarray) -> SparseFeatures:
        """Remap bucket indices using ``index_map``, dropping buckets mapped to -1."""
        buckets = index_map[self.slots]
        return SparseFeatures(
            self.size,
            *(array[buckets >= 0] for array in (self.rows, buckets, self.values)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights.take(self.slots) * self.values, self.size)


def _matvec(batches: Sequence[SparseFeatures], weights: np.ndarray) -> np.ndarray:
    return np.concatenate([[], *(batch.times(weights) for batch in batches)])


def weighted_column_sums(
    batches: Sequence[SparseFeatures],
    row_weights: np.ndarray,
    n_features: int = NUM_HASH_BUCKETS,
) -> np.ndarray:
    """Sum each column across all batches, weighting the rows by ``row_weights``."""
    totals = np.zeros(n_features)
    for batch, start in zip(batches, offsets([batch.size for batch in batches])):
        np.add.at(
            totals, batch.slots, row_weights[start:].take(batch.rows) * batch.values
        )
    return totals


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one weight per hash bucket. Its fixed size makes it safe to broadcast."""

    weights: np.ndarray
    bias: float

    def chances(self, features: SparseFeatures) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.bias)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_scorer(
    examples: Sequence[SparseFeatures],
    targets: np.ndarray,
    prior_std: np.ndarray,
    perturbations: Sequence[SparseFeatures] = (),
    consistency_weight: float = 1.0,
    max_iter: int = 50,
) -> LinearScorer:
    """Fit a logistic regression to soft ``targets``, one per row of ``examples``.

    ``prior_std`` is the standard deviation of each bucket's prior; a value of 0 fixes that bucket's
    weight at zero. Each row of ``perturbations`` is a feature delta that should not affect the
    logit, and is penalised by ``consistency_weight`` times the squared logit change. With no
    examples, every predicted probability is 0.5.
    """
    active_buckets = np.flatnonzero(prior_std)
    index_map = np.full(NUM_HASH_BUCKETS, -1, np.int32)
    index_map[active_buckets] = np.arange(len(active_buckets))
    batches = [batch.renumbered(index_map) for batch in (*examples, *perturbations)]
    scale = prior_std[active_buckets]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_scores, logit_deltas = np.split(
            _matvec(batches, params[:-1] * scale), [len(targets)]
        )
        logits = raw_scores + params[-1]
        errors = sigmoid(logits) - targets
        log_loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        grad = weighted_column_sums(
            batches,
            np.append(errors, 2 * consistency_weight * logit_deltas),
            len(active_buckets),
        )
        return (
            log_loss
            + consistency_weight * (logit_deltas @ logit_deltas)
            + params @ params / 2,
            np.append(grad * scale, errors.sum()) + params,
        )

    fitted_params = minimise(objective, np.zeros(len(active_buckets) + 1), max_iter)
    weights = np.zeros(NUM_HASH_BUCKETS, np.float32)
    weights[active_buckets] = fitted_params[:-1] * scale
    return LinearScorer(weights, float(fitted_params[-1]))


def _descent_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -grad / np.linalg.norm(grad)
    direction, alphas = -grad, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def minimise(objective: Objective, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    history = deque(maxlen=8)
    loss, grad = objective(params)
    for _ in range(max_iter):
        if np.linalg.norm(grad) <= 1e-4 * max(loss, 1):
            break
        step = _descent_direction(grad, history)
        while (loss_and_grad := objective(params + step))[0] > loss + 1e-4 * (
            grad @ step
        ):
            step /= 2
        grad_delta = loss_and_grad[1] - grad
        if step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
        params, (loss, grad) = params + step, loss_and_grad
    return params
