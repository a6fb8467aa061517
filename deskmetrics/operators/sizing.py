"""Size estimates and partitioning based on query plans and session config. No jobs are run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Plan nodes that produce the same rows in the same order on every task attempt.
_DETERMINISTIC_SCANS = ("Scan parquet", "Range", "LocalTableScan")

# Approximate ratio of row size in a task's sort buffers to row size in compressed files.
_EXPANSION_FACTOR = 16


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for the table, derived from its input file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(table: DataFrame) -> bool:
    """Whether :func:`estimated_bytes` is within ``spark.sql.autoBroadcastJoinThreshold``.

    A threshold of -1 makes every table count as large.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], *sources: DataFrame
) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count to the file size of ``sources``.

    Spark sizes shuffle partitions by compressed bytes and never exceeds the configured count. This
    targets about ``spark.sql.files.maxPartitionBytes`` of memory per partition. Spark chooses the
    count if the size is unknown, or too small to occupy every core at that partition size.
    """
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    source_bytes = sum(map(_estimate_source_bytes, sources))
    num_partitions = math.ceil(
        source_bytes * _EXPANSION_FACTOR / sql_conf.filesMaxPartitionBytes()
    )
    if (
        source_bytes >= sql_conf.defaultSizeInBytes()
        or num_partitions <= spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _estimate_source_bytes(table: DataFrame) -> int:
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Deduplicate the sizes so that files scanned several times are counted once.
    return sum(
        {int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())}
    )


def get_input_source_types(table: DataFrame) -> set[str]:
    """Return the input types of the plan's final stage: "scan", "shuffle" or "other"."""

    def collect_source_types(node) -> set[str]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return collect_source_types(node.executedPlan())
        if name in ("Exchange", "BroadcastExchange"):
            return {"shuffle"} if name == "Exchange" else set()
        if children.isEmpty():
            return {"scan" if name.startswith(_DETERMINISTIC_SCANS) else "other"}
        return set().union(
            *(collect_source_types(children.apply(i)) for i in range(children.size()))
        )

    return collect_source_types(table._jdf.queryExecution().executedPlan())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
