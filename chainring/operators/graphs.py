"""Graph algorithms built on iterative joins and aggregations, never collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chainring.functions.measures import zero_if_null, safe_divide, sum_columns
from chainring.operators.joins import shuffle_partitions, skew_join, union_all
from chainring.sources.scratch import (
    LoopCheckpoint,
    materialize,
    materialize_with_metric,
)

_ITERATIONS_PER_PLAN = 5
_ARCS_PER_SALT = 100_000
_TOTALS_COLUMNS = ("node", "members", "total", "height")


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(F.min("low").alias("least"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. ``moved`` flags edges changed by either step."""
    large_star = skew_join(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )
    needs_relink = col("low") != col("least")
    return (
        skew_join(large_star, _min_neighbours(large_star, "high"), "high")
        .select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected edges ``a``, ``b``.

    Returns ``node`` and ``component``, omitting the minimum nodes themselves. Uses star
    contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), whose
    iteration count grows logarithmically with path length.
    """
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    current_edges = edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    checkpoint = LoopCheckpoint()
    current_edges, num_changed = checkpoint.advance(current_edges, count("*"))
    while num_changed:
        contracted = _contract_edges(current_edges.select("high", "low"))
        current_edges, num_changed = checkpoint.advance(contracted, count_if("moved"))
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Edges are directed. Each iteration doubles the path length covered. Cycles and parallel paths
    are supported. The result has a row per node-ancestor pair, so this is intended for hierarchies
    rather than dense graphs.
    """
    not_self_loop = col("source") != col("target")
    direct_paths = (
        edges.filter(not_self_loop)
        .select("source", "target", lit(1).alias("distance"))
        .distinct()
    )
    checkpoint = LoopCheckpoint()
    paths, max_distance = checkpoint.advance(direct_paths, F.max("distance"))
    depth = 1
    while max_distance == depth:
        frontier = paths.filter(col("distance") == depth)
        joined = skew_join(
            frontier.select("source", col("target").alias("via")),
            paths.withColumnRenamed("source", "via"),
            "via",
        )
        extended = joined.select(
            "source", "target", (col("distance") + depth).alias("distance")
        )
        grouped_paths = paths.unionByName(extended.filter(not_self_loop)).groupBy(
            "source", "target"
        )
        paths, max_distance = checkpoint.advance(
            grouped_paths.agg(F.min("distance").alias("distance")), F.max("distance")
        )
        depth *= 2
    return paths


def _merged(partial_totals: list[DataFrame], *extra_aggs: Column) -> DataFrame:
    totals = [*sum_columns("members", "total"), F.max("height").alias("height")]
    return union_all(partial_totals).groupBy("node").agg(*totals, *extra_aggs)


def _propagate_totals(totals: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate the totals of each path's source to its target."""
    return skew_join(paths.withColumnRenamed("source", "node"), totals, "node").select(
        col("target").alias("node"),
        "members",
        "total",
        (col("height") + col("distance")).alias("height"),
    )


def _aggregate_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Aggregate totals along parent pointers (``jump``), keeping one row per node per iteration.

    Each iteration sends a node's totals to the ancestor it points to, then doubles the pointer's
    stride. Nodes that never stop receiving totals are on a cycle and are flagged as ``tangled``.
    """
    checkpoint = LoopCheckpoint()
    stride = 1
    prev_num_receivers = None
    nodes, num_receivers = checkpoint.advance(
        nodes.withColumn("received", lit(True)), count("*")
    )
    while num_receivers not in (0, prev_num_receivers):
        senders = nodes.filter(col("jump").isNotNull())
        next_pointers = senders.select(
            col("node").alias("jump"), col("jump").alias("onward")
        )
        sender_cols = {"jump": col("onward"), "received": lit(False)}
        message_cols = {
            "node": col("jump"),
            "height": col("height") + stride,
            "received": lit(True),
        }
        partial_totals = [
            nodes.filter(col("jump").isNull()).withColumn("received", lit(False)),
            skew_join(senders, next_pointers, "jump", "left")
            .withColumns(sender_cols)
            .drop("onward"),
            senders.withColumns(message_cols).withColumn("jump", lit(None)),
        ]
        merged = _merged(
            partial_totals,
            *[F.max(name).alias(name) for name in ("jump", "tangled", "received")],
        )
        prev_num_receivers = num_receivers
        stride = 2 * stride
        nodes, num_receivers = checkpoint.advance(merged, count_if("received"))
    return nodes.withColumn("tangled", col("tangled") | col("received"))


def roll_up(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate totals over each node and its descendants, counting each descendant once.

    ``nodes`` has columns ``node`` (unique) and ``amount``, and should be materialized. ``edges``
    point from ``source`` to ``target``; edges with an unknown endpoint are ignored. Returns
    ``node``, its number of ``members``, the ``total`` of their amounts, and ``height``, the maximum
    shortest-path distance from a member to the node.

    Pure subtrees cost one row per node regardless of depth. Paths are enumerated only between
    ``tangled`` nodes: those on a cycle, and those at or above a node with multiple parents.
    """
    valid_edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    for endpoint in ("source", "target"):
        valid_edges = skew_join(
            valid_edges,
            nodes.select(col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    valid_edges = materialize(
        skew_join(valid_edges, valid_edges.groupBy("source").count(), "source")
    )
    single_parent_edges = valid_edges.filter(col("count") == 1)
    multi_parent_edges = valid_edges.filter(col("count") > 1)
    multi_parent_endpoints = multi_parent_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    initial_totals = nodes.select("node", lit(1), "amount", lit(0)).toDF(
        *_TOTALS_COLUMNS
    )
    aggregated = _aggregate_by_pointer_jumping(
        initial_totals.join(
            single_parent_edges.select("source", "target").toDF("node", "jump"),
            "node",
            "left",
        )
        .join(multi_parent_endpoints.withColumn("tangled", lit(True)), "node", "left")
        .fillna(False, ["tangled"])
    )
    subtree_totals = aggregated.filter("NOT tangled").select(*_TOTALS_COLUMNS)
    non_tree_nodes = aggregated.filter("tangled").select("node")
    child_totals = _propagate_totals(
        subtree_totals, single_parent_edges.withColumn("distance", lit(1))
    )
    non_tree_totals = _merged([initial_totals, child_totals]).join(
        non_tree_nodes, "node", "left_semi"
    )
    paths = shortest_paths(
        skew_join(valid_edges, non_tree_nodes.toDF("source"), "source", "left_semi")
    )
    return _merged(
        [subtree_totals, non_tree_totals, _propagate_totals(non_tree_totals, paths)]
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges ``a``, ``b``, ``weight``, each listed once.

    Returns ``node``, its number of ``neighbours`` and its ``score``. Scores sum to 1. Edges are
    partitioned once, with high-degree nodes salted across tasks, and only scores are reshuffled.
    """
    directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    arcs = edges.select(inline(directions), "weight")
    degrees = [count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    nodes, (node_count, arc_count) = materialize_with_metric(
        arcs.groupBy("node").agg(*degrees),
        array(count("*"), zero_if_null(F.sum("neighbours"))),
    )
    num_salts = ceil(col("neighbours") / _ARCS_PER_SALT)
    salt = pmod(xxhash64("neighbour"), num_salts).alias("salt")
    num_partitions = min(arc_count // _ARCS_PER_SALT + 1, shuffle_partitions(edges))
    transitions = (
        skew_join(arcs, nodes, "node")
        .select(
            "node", salt, "neighbour", safe_divide("weight", "strength").alias("share")
        )
        .repartition(num_partitions, "node", "salt")
        .sortWithinPartitions("node", "salt")
        .persist()
    )
    uniform_score = 1 / max(node_count, 1)
    score = (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    scores = nodes.select("node", "neighbours", lit(uniform_score).alias("score"))
    try:
        # The planner only sees the cache's partitioning once the cache is populated.
        transitions.count()
        for iteration in range(1, iterations + 1):
            salted_scores = scores.withColumn(
                "salt", explode(sequence(lit(0), num_salts - 1))
            )
            scores = (
                transitions.join(salted_scores, ["node", "salt"])
                .groupBy(col("neighbour").alias("node"))
                .agg(count("*").alias("neighbours"), score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return scores
