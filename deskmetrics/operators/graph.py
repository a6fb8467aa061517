"""Iterative graph algorithms. Each iteration is a join materialized to shared storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from deskmetrics.operators.joins import find_hot_keys, lookup, salted_left_join
from deskmetrics.sources.sinks import (
    make_loop_materializer,
    materialize,
    collect_aggregates,
)


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links to an id with no parent.

    ``parents`` has one row per node. The result has ``node``, ``root`` and the number of ``hops``;
    the last two are null if the path leads into a cycle.

    Uses pointer jumping: each iteration doubles the length of every active path, so a chain of n
    links needs about log2(n) iterations. The shortest active acyclic path always resolves, so if
    an iteration resolves none, all remaining paths lead into cycles. Resolved paths are not
    rewritten in later iterations.
    """
    active = materialize(
        parents.select(
            "node",
            col("parent").alias("reached"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    resolved, active_count = [], None
    while active_count != 0:
        pointers = reduce(DataFrame.union, resolved, active).select(
            col("node").alias("reached"),
            struct("reached", "hops", "ended").alias("onward"),
        )
        updated = materialize(
            lookup(active, pointers, ["reached"]).select(
                "node",
                coalesce("onward.reached", "reached").alias("reached"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        resolved.append(updated.filter("ended"))
        active = updated.filter("NOT ended")
        active_count, previous_count = active.count(), active_count
        if active_count == previous_count:
            break
    return reduce(DataFrame.union, resolved, active).select(
        "node",
        when(col("ended"), col("reached")).alias("root"),
        when(col("ended"), col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s lowest id."""
    nodes = edges.select(explode(array("a", "b")).alias("node"))
    labels = nodes.withColumn("component", col("node")).unionByName(
        contract_to_stars(edges)
    )
    return labels.groupBy("node").agg(F.min("component").alias("component"))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but omit the node with the lowest id in each component.

    Implements the connect, shortcut and alter loop of Liu and Tarjan (2019). A node's parent is the
    smallest of its neighbours with a lower id. Each iteration redirects the parent edge to the
    grandparent, and every other edge to the parents of its endpoints. This halves path lengths and
    preserves components until only stars remain. A hub's neighbours are aggregated, never
    collected, and its edges are spread across all files, so AQE can split the skewed joins.
    """
    materialize_edges = make_loop_materializer(edges.sparkSession)
    materialize_parents = make_loop_materializer(edges.sparkSession)

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
        return materialize_edges(
            df.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
        )

    edges = canonicalize_edges(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize_parents(
            edges.groupBy("a").agg(F.min("b").alias("above_a"))
        )
        is_parent_edge = col("b") == col("above_a")
        edges = canonicalize_edges(
            edges.join(parents, "a")
            .join(parents.toDF("b", "above_b"), "b", "left")
            .select(
                when(is_parent_edge, col("a")).otherwise(col("above_a")).alias("a"),
                coalesce("above_b", "b").alias("b"),
                (~is_parent_edge | col("above_b").isNotNull()).alias("moved"),
            )
        )
    return edges.select(col("a").alias("node"), col("b").alias("component"))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over edges ``(source, target, weight)``.

    Returns ``node``, ``weight_out``, ``weight_in`` and ``score``. Initial scores are uniform and
    sum to 1. The score of dangling nodes (no outgoing edges) is redistributed evenly to all nodes.
    """
    edges = materialize(edges)
    endpoints = array(
        struct(
            col("source").alias("node"), col("weight").alias("out"), lit(0).alias("in")
        ),
        struct(
            col("target").alias("node"), lit(0).alias("out"), col("weight").alias("in")
        ),
    )
    nodes = materialize(
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in"))
    )
    uniform_score = 1 / max(nodes.count(), 1)
    hot_sources = find_hot_keys(edges, ["source"])
    materialize_scores = make_loop_materializer(edges.sparkSession)
    scores = nodes.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        dangling_score = (
            collect_aggregates(scores.filter("weight_out = 0"), score=F.sum("score"))[
                "score"
            ]
            or 0.0
        )
        score_per_weight = scores.select(
            col("node").alias("source"),
            try_divide(damping * col("score"), "weight_out").alias("per_weight"),
        )
        contributions = salted_left_join(
            edges, score_per_weight, ["source"], hot_sources, {}
        ).select(
            col("target").alias("node"),
            (col("weight") * col("per_weight")).alias("passed"),
        )
        # Every node receives the base score, even if it has no incoming edges.
        base_scores = nodes.withColumn(
            "passed", lit((damping * dangling_score + 1 - damping) * uniform_score)
        )
        scores = materialize_scores(
            base_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("weight_out").alias("weight_out"),
                F.max("weight_in").alias("weight_in"),
                F.sum("passed").alias("score"),
            )
        )
    return scores
