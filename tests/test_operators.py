"""Test the shared operators against brute-force results, running across multiple tasks."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from chainring.operators.graphs import (
    connected_components,
    page_rank,
    roll_up,
    shortest_paths,
)
from chainring.operators.joins import find_hot_keys, lookup_join, salted_join, skew_join
from chainring.sources.folders import exists
from chainring.sources.scratch import LoopCheckpoint
from tests.support import assert_same_rows, create_df


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_lookup_and_salted_joins_match_plain_join(spark, many_tasks, how):
    left_df = create_df(
        spark, "k int, a int", [(1, 1), (1, 2), (0, 3), (None, 4), (2, 5)]
    )
    right_df = create_df(spark, "k int, b int", [(1, 6), (1, 7), (None, 8), (3, 9)])
    expected = left_df.join(right_df, "k", how).collect()
    assert_same_rows(skew_join(left_df, right_df, "k", how), expected)
    assert_same_rows(lookup_join(left_df, right_df, "k", "a", how), expected)
    assert_same_rows(
        salted_join(left_df, right_df, "k", how, hot={1: 0.6, 2: 0.001, 3: 0.2}),
        expected,
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, many_tasks):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    df = spark.range(0, 300_000, numPartitions=16).select(join_key)
    assert find_hot_keys(df, "k") == pytest.approx({0: 1 / 3}, abs=0.1)
    joined = salted_join(df, spark.range(300_000).toDF("k"), "k")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 75_000


def test_salted_join_distributes_hot_key_from_single_input_partition(spark, many_tasks):
    df = spark.range(0, 40_000, numPartitions=1).withColumn(
        "k", floor(col("id") / 39_000)
    )
    joined = salted_join(
        df, spark.range(10).toDF("k"), "k", hot={0: 0.97}, spread_by="id"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


def test_connected_components_of_long_chain_star_and_ring(spark, rng):
    nodes = rng.sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:280]
    ring = nodes[280:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges + edges[:9])),
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ],
    )


def test_shortest_paths_with_cycles_and_shortcuts(spark, rng):
    edges = [*pairwise(range(21)), (20, 15), (7, 7), (2, 5), (2, 5), (30, None)]
    expected = []
    for source in range(21):
        visited, frontier, distance = {source}, {source}, 0
        while frontier:
            frontier = {b for a, b in edges if a in frontier} - visited
            visited, distance = visited | frontier, distance + 1
            expected += [(source, target, distance) for target in frontier]
    assert_same_rows(
        shortest_paths(create_df(spark, "source int, target int", edges)), expected
    )


def test_roll_up_counts_each_member_once_with_cycles_and_multiple_parents(spark, rng):
    amounts = {node: rng.randint(-5, 50) for node in range(130)}
    forest = [(node, rng.randrange(max(node - 6, 0), node)) for node in range(1, 80)]
    cycle_with_tail = [*pairwise(range(80, 100)), (99, 93)]
    cycle_with_exit = [*pairwise(range(100, 110)), (109, 104), (106, 40)]
    irregular_edges = [
        (60, 3),
        (60, 3),
        (30, 70),
        (120, 120),
        (121, None),
        (121, 999),
        (122, 123),
        (123, 122),
    ]
    edges = forest + cycle_with_tail + cycle_with_exit + irregular_edges
    expected = []
    for node in amounts:
        members, frontier, height = set(), {node}, -1
        while frontier:
            members, height = members | frontier, height + 1
            frontier = {a for a, b in edges if b in frontier} - members
        expected.append(
            (node, len(members), sum(amounts[member] for member in members), height)
        )
    nodes = create_df(spark, "node int, amount int", list(amounts.items()))
    assert_same_rows(
        roll_up(nodes, create_df(spark, "source int, target int", edges)), expected
    )


def test_roll_up_handles_chain_too_deep_to_enumerate_paths(spark):
    depth = 60_000
    nodes = spark.range(depth).select(col("id").alias("node"), lit(2).alias("amount"))
    totals = roll_up(nodes, nodes.selectExpr("node AS source", "node + 1 AS target"))
    is_correct = "members = node + 1 AND total = 2 * members AND height = node"
    assert totals.filter(is_correct).count() == depth


def test_loop_checkpoint_keeps_only_latest_table(spark):
    checkpoint = LoopCheckpoint()
    first_df, _ = checkpoint.advance(spark.range(3), F.count("*"))
    first_files = first_df.inputFiles()
    second_df, count = checkpoint.advance(first_df.union(first_df), F.count("*"))
    assert count == second_df.count() == 6
    assert first_files and not any(exists(spark, path) for path in first_files)


def test_page_rank(spark):
    edges = [(1, 2, 5), (1, 3, 1), (2, 3, 2), (3, 4, 7), (8, 9, 3)]
    arcs = edges + [(b, a, weight) for a, b, weight in edges]
    out_weights = {node: sum(w for a, _, w in arcs if a == node) for node, _, _ in arcs}
    scores = dict.fromkeys(out_weights, 1 / 6)
    for _ in range(7):
        scores = {
            node: 0.2 / 6
            + 0.8 * sum(scores[a] * w / out_weights[a] for a, b, w in arcs if b == node)
            for node in scores
        }
    degrees = Counter(a for a, _, _ in arcs)
    assert_same_rows(
        page_rank(
            create_df(spark, "a int, b int, weight int", edges),
            iterations=7,
            damping=0.8,
        ),
        [(node, degrees[node], score) for node, score in scores.items()],
    )


def _make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket bigint, item bigint", rows)


def _frequent(baskets, sizes, min_baskets):
    counts = Counter(
        s for b in baskets for size in sizes for s in combinations(sorted(b), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}
