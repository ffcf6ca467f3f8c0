"""Maximum inner product search by collision counting (Huang et al., "Query-Aware LSH", 2015).

The index sorts the vectors along each of many random projections. A query defines a window around
its own projection in each sorted array, and every vector inside that window counts as a collision.
Vectors that reach the collision threshold are scored exactly. If the top results are still outside
the search radius, the windows are widened, which simulates rehashing with wider buckets.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent
to minimising distance (Neyshabur and Srebro, 2015). Vectors are partitioned into shards and queries
into blocks, both of bounded size, and each task processes one (shard, block) pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from chainring.sources.scratch import materialize, materialize_with_metric

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
NUM_PROJECTIONS = 128

# Window half-width as a multiple of the search radius.
_HALF_WIDTH = 1.5
# Maximum radius growth factor per iteration, minimum radius, and maximum possible distance.
_GROWTH, _LEAST_RADIUS, _DIAMETER = 1.5, 0.05, 2.0
_NUM_PROBES = 16
# Query batch sizes for searching and for collision counting, respectively.
_QUERIES_IN_FLIGHT, _QUERIES_AT_ONCE = 1024, 8
_SHARD_SCHEMA = (
    "dimension int, shard long, ids binary, vectors binary, sorted binary, ranks binary"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Row indices within a shard and their scores, in descending score order.
SearchResult = tuple[np.ndarray, np.ndarray]


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one finite, non-zero vector per id and return the result with its row count."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = by_id.agg(F.max(embedding).alias("embedding"))
    return materialize_with_metric(
        deduplicated.withColumn("dimension", size("embedding")), F.count("*")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _random_projections(num_projections: int, dimension: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal(
        (num_projections, dimension + 1)
    )


def _index_shard(table: pa.Table, num_projections: int) -> pa.Table:
    table = table.sort_by("vec_id")
    vectors = _to_embedding_matrix(table)
    norms = _norms(vectors)
    unit_vectors = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )
    projected = (
        _random_projections(num_projections, vectors.shape[1]) @ unit_vectors.T
    ).astype(np.float32)
    order = projected.argsort()
    arrays = {
        "ids": table["vec_id"].to_numpy(),
        "vectors": vectors,
        "sorted": np.take_along_axis(projected, order, axis=1),
        "ranks": order.argsort().astype(np.uint16),
    }
    shard_key = {name: table[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        shard_key | {name: [array.tobytes()] for name, array in arrays.items()}
    )


class _ShardSearcher:
    """Searches one shard's sorted projections. Vectors are ordered by id to break ties."""

    def __init__(self, shard: dict, k: int, confidence: float):
        self.ids = np.frombuffer(shard["ids"], np.int64)
        self.vectors = np.frombuffer(shard["vectors"]).reshape(len(self.ids), -1)
        self.sorted = np.frombuffer(shard["sorted"], np.float32).reshape(
            -1, len(self.ids)
        )
        self.ranks = np.frombuffer(shard["ranks"], np.uint16).reshape(self.sorted.shape)
        self.wanted, self.scale = k, _norms(self.vectors).max()
        # A vector at the search radius reaches the collision threshold with the given confidence.
        collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        mean = len(self.sorted) * collision_prob
        self.threshold = int(
            mean - NormalDist().inv_cdf(confidence) * sqrt(mean * (1 - collision_prob))
        )

    def nearest(self, queries: np.ndarray) -> list[SearchResult]:
        """Find each query's top-k vectors, expanding its search radius until it contains them."""
        norms = _norms(queries)
        centres = _random_projections(len(self.sorted), queries.shape[1])[:, :-1] @ (
            queries.T / norms
        )
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        is_scored = np.zeros((len(queries), len(self.ids)), bool)
        pending, radii = np.arange(len(queries)), np.full(
            len(queries), self._first_radius()
        )
        while len(pending):
            for i, is_candidate in zip(
                pending, self._frequent(centres[:, pending], radii)
            ):
                new_indices = np.flatnonzero(is_candidate & ~is_scored[i])
                top_k[i] = self._best_of(top_k[i], new_indices, queries[i])
                is_scored[i] = is_candidate
            kth_distances = np.array(
                [self._reach(top_k[i][1] / norms[i]) for i in pending]
            )
            needs_expansion = radii < kth_distances
            pending, radii = (
                pending[needs_expansion],
                np.minimum(radii * _GROWTH, kth_distances)[needs_expansion],
            )
        return top_k

    def _reach(self, scores: np.ndarray) -> float:
        """Return the distance to the k-th nearest neighbour on the unit sphere.

        ``scores`` must come from a unit-norm query and be sorted in descending order.
        """
        if len(scores) < self.wanted:
            return _DIAMETER
        return min(
            sqrt(max(2 - 2 * scores[self.wanted - 1] / self.scale, 0)), _DIAMETER
        )

    def _first_radius(self) -> float:
        """Estimate the initial radius as the median k-th neighbour distance of a shard sample."""
        probes = self.vectors[:: ceil(len(self.ids) / _NUM_PROBES)]
        scores = -np.sort(-(probes / _norms(probes)[:, None]) @ self.vectors.T)
        return max(np.median([self._reach(row) for row in scores]), _LEAST_RADIUS)

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, yield a mask of the vectors that reach the collision threshold."""
        half_widths = np.where(radii < _DIAMETER, _HALF_WIDTH * radii, np.inf)
        bounds = [
            row.searchsorted([centre - half_widths, centre + half_widths])
            for row, centre in zip(self.sorted, centres)
        ]
        lower_bounds, upper_bounds = np.array(bounds, np.uint16).transpose(1, 0, 2)[
            ..., None
        ]
        widths = upper_bounds - lower_bounds
        for start in range(0, len(radii), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            collisions = np.zeros((len(radii[batch]), len(self.ids)), np.uint8)
            for ranks, lower, width in zip(
                self.ranks, lower_bounds[:, batch], widths[:, batch]
            ):
                # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
                collisions += (ranks - lower < width).view(np.uint8)
            yield from collisions >= self.threshold

    def _best_of(
        self, top_k: SearchResult, new_indices: np.ndarray, query: np.ndarray
    ) -> SearchResult:
        indices = np.concatenate([top_k[0], new_indices])
        scores = np.concatenate(
            [top_k[1], np.einsum("ij,j->i", self.vectors[new_indices], query)]
        )
        if len(scores) > self.wanted:
            meets_cutoff = scores >= np.partition(scores, -self.wanted)[-self.wanted]
            indices = indices[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort([indices, -scores])[: self.wanted]
        return indices[order], scores[order]


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, confidence: float
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    searcher = _ShardSearcher(shard.to_pylist()[0], k, confidence)
    batches = np.array_split(
        _to_embedding_matrix(queries), ceil(len(queries) / _QUERIES_IN_FLIGHT)
    )
    indices, scores = zip(
        *(result for batch in batches for result in searcher.nearest(batch))
    )
    query_ids = np.repeat(queries["vec_id"].to_numpy(), list(map(len, indices)))
    columns = [query_ids, searcher.ids[np.concatenate(indices)], np.concatenate(scores)]
    return pa.table(columns, schema=_RESULT_SCHEMA)


@dataclass(frozen=True)
class CollisionIndex:
    """An LSH index of sorted vector projections, materialized as one row per shard.

    Both indexed and query rows need ``vec_id`` and ``embedding``; other columns are ignored. Rows
    are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically largest vector. Only vectors of the same
    dimension are compared.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_projections: int = NUM_PROJECTIONS,
        shard_rows: int = SHARD_ROWS,
    ) -> CollisionIndex:
        """Index all valid rows. Increasing ``num_projections`` leaves fewer candidates to score."""
        if not 0 < num_projections < 2**8 or not 0 < shard_rows <= 2**15:
            raise ValueError(
                "there can be 1 to 255 projections, and up to 32,768 rows in a shard"
            )
        valid_vectors, vector_count = _prepare_vectors(vectors)
        shard_count = max(ceil(vector_count / shard_rows), 1)
        sharded_vectors = valid_vectors.withColumn(
            "shard", pmod(xxhash64("vec_id"), shard_count)
        )
        shards = sharded_vectors.groupBy("dimension", "shard").applyInArrow(
            lambda table: _index_shard(table, num_projections), _SHARD_SCHEMA
        )
        return cls(materialize(shards), shard_count)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.95,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Find each query's approximate top ``k`` by inner product, or all if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are
        broken by ascending id, and the query's own id is excluded. ``confidence`` is an approximate
        lower bound on the probability of retrieving each true neighbour. The result is empty if
        there are no queries or no indexed vectors.
        """
        valid_queries, query_count = _prepare_vectors(queries)
        block_count = max(ceil(query_count / block_rows), 1)
        blocks = valid_queries.withColumn(
            "block", pmod(xxhash64("vec_id"), block_count)
        )
        group_keys = ["dimension", "shard", "block"]
        candidates = (
            self.shards.withColumn("block", _explode_range(block_count))
            .groupBy(*group_keys)
            .cogroup(
                blocks.withColumn("shard", _explode_range(self.shard_count)).groupBy(
                    *group_keys
                )
            )
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k + 1, confidence),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            candidates.filter(col("query_id") != col("vec_id"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )
