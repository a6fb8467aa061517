"""Exact percentiles of groups that don't fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from deskmetrics.operators.ordered import scan_in_order, total_after, total_before


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's non-null ``count``, one ``p<n>`` column per percentile, and ``max``.

    Uses linear interpolation like Spark's ``percentile``, but without holding all of a group's
    distinct values in one task's memory. Cumulative counts give the rank range of each distinct
    value, and the values at the target ranks are selected.
    """
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_equal"))
    )
    ranked = scan_in_order(
        histogram,
        keys,
        [value_col],
        _below=total_before("_equal"),
        _above=total_after("_equal"),
    )
    count_below = col("_below")
    count_equal = col("_equal")
    max_rank = count_below + count_equal + col("_above") - 1

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                rank.between(count_below, count_below + count_equal - 1), col(value_col)
            )
        )

    def interpolate_percentile(p: int) -> Column:
        scaled_rank = max_rank * p
        lower = get_value_at_rank(floor(scaled_rank / 100))
        upper = get_value_at_rank(ceil(scaled_rank / 100))
        return (lower + (upper - lower) * F.max(scaled_rank % 100) / 100).alias(f"p{p}")

    return ranked.groupBy(*keys).agg(
        F.sum(count_equal).alias("count"),
        *map(interpolate_percentile, percentiles),
        F.max(value_col).alias("max"),
    )
