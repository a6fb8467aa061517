"""Raking (iterative proportional fitting): weights that make a sample match its population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from deskmetrics.operators.joins import join_null_safe
from deskmetrics.sources.sinks import make_loop_materializer


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    population_col: str,
    sample_col: str,
    iterations: int,
) -> DataFrame:
    """Add the ``weight`` of each sampled unit to a cross-tabulation.

    ``population_col`` and ``sample_col`` hold each cell's unit counts. Weights start at 1. Each
    iteration rescales them one margin at a time, so that each category's weighted sample matches
    its population. Null is its own category; categories without sampled units are left unchanged.
    """
    materialize_cells = make_loop_materializer(cells.sparkSession)
    cells = materialize_cells(cells.withColumn("weight", lit(1.0)))
    scale_factor = try_divide(
        F.sum(population_col), F.sum(col(sample_col) * col("weight"))
    )
    for margin in [*margins] * iterations:
        margin_factors = cells.groupBy(margin).agg(
            coalesce(scale_factor, lit(1.0)).alias("_scale")
        )
        cells = materialize_cells(
            join_null_safe(cells, margin_factors, [margin], "inner")
            .withColumn("weight", col("weight") * col("_scale"))
            .drop("_scale")
        )
    return cells
