"""Bootstrap confidence intervals for the mean of clustered observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    shiftrightunsigned,
    when,
    xxhash64,
)

from deskmetrics.functions.ratios import ratio, sum_columns


def cluster_bootstrap_intervals(
    clusters: DataFrame,
    group_col: str,
    num_resamples: int,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the pooled mean and its bootstrap confidence interval for each group.

    Each input row is a cluster with the integer ``count`` and ``total`` of its observations.
    Returns ``clusters``, ``count``, ``mean`` and the bounds ``low`` and ``high`` per ``group_col``.

    Uses the Poisson bootstrap: each cluster gets a Poisson(1) weight per resample. Tasks can draw
    the weights independently, and the result approaches sampling with replacement as groups grow.
    The m clusters with the same count and total form a bucket that takes a single Poisson(m) draw,
    so cost scales with the number of buckets. Each bucket has its own seed for reproducibility.
    """
    buckets = clusters.groupBy(group_col, "count", "total").agg(
        F.count("*").alias("clusters")
    )
    seed_expr = shiftrightunsigned(xxhash64(lit(seed), group_col, "count", "total"), 1)
    buckets = buckets.select(
        group_col, seed_expr.alias("seed"), "clusters", "count", "total"
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_totals: dict[object, np.ndarray] = {}
            for key, bucket_seed, num_clusters, count, total in zip(
                *batch.to_pydict().values()
            ):
                weights = np.random.default_rng(bucket_seed).poisson(
                    num_clusters, num_resamples + 1
                )
                weights[0] = num_clusters
                group_totals[key] = group_totals.get(key, 0) + np.outer(
                    [1, count, total], weights
                )
            for key, totals in group_totals.items():
                keys = pa.repeat(
                    pa.scalar(key, batch.schema.types[0]), num_resamples + 1
                )
                yield pa.record_batch(
                    [keys, np.arange(num_resamples + 1), *totals],
                    [group_col, "resample", "clusters", "count", "total"],
                )

    # Resample 0 includes every cluster exactly once, so it holds the observed statistics.
    is_observed = col("resample") == 0
    tail_prob = (1 - confidence) / 2
    bounds = percentile(when(~is_observed, col("mean")), [tail_prob, 1 - tail_prob])
    schema = buckets.withColumnRenamed("seed", "resample").schema.toNullable()
    return (
        buckets.mapInArrow(resample, schema)
        .groupBy(group_col, "resample")
        .agg(
            *sum_columns("clusters", "count"),
            ratio(F.sum("total"), F.sum("count")).alias("mean"),
        )
        .groupBy(group_col)
        .agg(
            *(
                F.max(when(is_observed, col(c))).alias(c)
                for c in ("clusters", "count", "mean")
            ),
            bounds[0].alias("low"),
            bounds[1].alias("high"),
        )
    )
