"""Gap filling for sparse count series, without a cross join to a calendar table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from deskmetrics.functions.clock import to_calendar_date


def ticket_date_bounds(tickets: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest ticket creation dates as scalar subqueries."""
    bounds_expr = struct(
        to_calendar_date(F.min("created_at")).alias("first"),
        to_calendar_date(F.max("created_at")).alias("last"),
    )
    bounds = tickets.agg(bounds_expr).scalar()
    return bounds["first"], bounds["last"]


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step_col: str, start: Column, end: Column
) -> DataFrame:
    """Return one row per group and step from ``start`` to ``end`` inclusive, filling gaps with 0.

    ``step_col`` is a date or integer column within those bounds, and ``counts`` has at most one row
    per group and step, so group size is bounded by the series length. All other columns are counts.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    fill_ranges = counts.withColumns(
        {
            "_from": when(row_number().over(window) == 1, start).otherwise(
                col(step_col)
            ),
            "_to": coalesce(lead(step_col).over(window) - 1, end),
        }
    )
    count_cols = [name for name in counts.columns if name not in (*keys, step_col)]
    is_original_row = col("_step") == col(step_col)
    return fill_ranges.withColumn("_step", explode(sequence("_from", "_to"))).select(
        *keys,
        col("_step").alias(step_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )
