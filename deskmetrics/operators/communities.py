"""Community detection on weighted graphs by greedy modularity maximisation with parallel merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from deskmetrics.operators.graph import contract_to_stars
from deskmetrics.operators.joins import lookup
from deskmetrics.sources.sinks import materialize, collect_aggregates

# Minimum gain for a merge, as a fraction of the community's weight. In a very large graph,
# modularity alone would merge any two communities connected by one edge (the resolution limit).
MIN_MODULARITY_GAIN = 0.02


def detect_communities(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b, weight)`` with its ``community``.

    In every iteration, each community selects the neighbour with the highest modularity gain, and
    the resulting components are contracted, as in affinity clustering (Bateni et al., 2017). The
    number of mergeable communities halves each time. A community's label is its smallest node id.
    """
    reversed_edges = edges.select(col("b").alias("a"), col("a").alias("b"), "weight")
    edges = materialize(edges.select("a", "b", "weight").union(reversed_edges))
    total_weight = collect_aggregates(edges, weight=F.sum("weight"))["weight"]
    labels = edges.select(
        col("a").alias("node"), col("a").alias("community")
    ).distinct()
    while total_weight:
        weighted_degrees = edges.groupBy("a").agg(F.sum("weight").alias("own"))
        candidates = lookup(edges.filter("a != b"), weighted_degrees, ["a"])
        candidates = lookup(
            candidates, weighted_degrees.toDF("b", "other"), ["b"], skew_from=edges
        )
        gain = col("weight") - col("own") * col("other") / total_weight
        eligible_by_node = candidates.filter(
            gain > MIN_MODULARITY_GAIN * col("own")
        ).groupBy("a")
        merges = contract_to_stars(
            eligible_by_node.agg(F.max(struct(F.round(gain, 9), "b"))["b"].alias("b"))
        )
        if merges.isEmpty():
            break
        labels = materialize(_relabel_communities(labels, merges, "community"))
        contracted = _relabel_communities(edges, merges, "a", "b").groupBy("a", "b")
        edges = materialize(contracted.agg(F.sum("weight").alias("weight")))
    return labels


def _relabel_communities(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    relabelled = df
    for column in columns:
        relabelled = lookup(
            relabelled, merges.toDF(column, "component"), [column], skew_from=df
        )
        relabelled = relabelled.withColumn(
            column, coalesce("component", column)
        ).select(*df.columns)
    return relabelled
