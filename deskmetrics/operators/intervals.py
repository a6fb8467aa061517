"""Sweep-line processing of overlapping time intervals, avoiding pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from deskmetrics.operators.ordered import following, scan_in_order, total_before


def split_into_covered_intervals(
    intervals: DataFrame, keys: Sequence[str], *flag_cols: str
) -> DataFrame:
    """Split each group's intervals at every start and end into disjoint segments, omitting gaps.

    ``intervals`` must have ``start`` before ``end``, and 1 or 0 in each of ``flag_cols``. The
    result has the same columns, with each flag replaced by the count of active flagged intervals.
    """
    sign = col("_sign")
    deltas = (
        intervals.withColumn("_sign", explode(lit([1, -1])))
        .groupBy(
            *keys, when(sign > 0, col("start")).otherwise(col("end")).alias("start")
        )
        .agg(*(F.sum(sign * col(flag)).alias(flag) for flag in flag_cols))
    )
    prefix_sums = {f"_{flag}_before": total_before(flag) for flag in flag_cols}
    active_counts = [
        (col(flag) + col(prefix_col)).alias(flag)
        for flag, prefix_col in zip(flag_cols, prefix_sums)
    ]
    return (
        scan_in_order(deltas, keys, ["start"], end=following("start"), **prefix_sums)
        .select(*keys, "start", "end", *active_counts)
        .filter(sum(map(col, flag_cols)) > 0)
    )
