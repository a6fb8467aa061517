"""Distributed prefix sums over a globally ordered DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from deskmetrics.operators.sizing import is_small
from deskmetrics.sources.sinks import materialize


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], **values: Column | str
) -> DataFrame:
    """Add a column for each entry in ``values`` with that value's sum over all preceding rows.

    The table is range-partitioned and materialized. Each partition is then summed independently and
    offset by the total of the preceding partitions; the offsets take one row per shuffle partition.
    ``rows`` is read twice, as for any sort, and should have no ties in ``order_by``.
    """
    prefix_window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)

    def sum_over(value: Column | str, window) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    if is_small(rows):
        return rows.withColumns(
            {name: sum_over(value, prefix_window) for name, value in values.items()}
        )

    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in values.items()))
        .withColumns(
            {
                f"_{name}": sum_over(f"_{name}", prefix_window.orderBy("_range"))
                for name in values
            }
        )
    )
    local_sums = partitioned.withColumns(
        {
            name: sum_over(value, prefix_window.partitionBy("_range"))
            for name, value in values.items()
        }
    )
    return local_sums.join(broadcast(partition_offsets), "_range").select(
        *rows.columns, *((col(name) + col(f"_{name}")).alias(name) for name in values)
    )
