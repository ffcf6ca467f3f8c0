from collections import defaultdict

import numpy as np
import pytest

from chainring.llm.neighbours import CollisionIndex
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, create_df


def _make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 1.0])
def test_recall_across_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = _make_vectors_df(spark, vectors.items())
    index = CollisionIndex.build(vectors_df, shard_rows=1500)
    neighbours = defaultdict(list)
    for row in sorted(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10, block_rows=25).collect()
    ):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], rel=1e-12
        )
    expected = {
        query: dict(brute_force.nearest(vectors, query, 10))
        for query in range(0, 3000, 50)
    }
    assert {len(ids) for ids in neighbours.values()} == {10}
    assert (
        sum(len(expected[query].keys() & neighbours[query]) for query in expected)
        >= 0.9 * 600
    )


def test_search_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = _make_vectors_df(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            *[(1, [1.0, 0.0])] * 2,
            (3, [2.0, 5.0]),
            (2, [2.0, -1.0]),
            (2, [-9.0, 0.0]),
            (4, [-1.0, 0.0]),
            (None, [7.0, 7.0]),
            (20, [1.0, 1.0, 1.0]),
        ],
    )
    neighbours_df = CollisionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])
