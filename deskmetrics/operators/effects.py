"""Ridge regression on two crossed factors, each of which may have billions of levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from deskmetrics.operators.joins import find_hot_keys, salted_left_join
from deskmetrics.sources.sinks import make_loop_materializer, collect_aggregates


def fit_crossed_effects(
    cells: DataFrame,
    factor: str,
    nuisance: str,
    penalty: float,
    tolerance: float = 5e-5,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each ``factor`` level's totals and estimated ``effect``, controlling for ``nuisance``.

    ``cells`` is a materialized table with the ``count`` and ``total`` of the centred observations
    for each pair of levels. The effects of both factors minimise the squared residuals plus
    ``penalty`` times the squared effects.

    Given the factor's effects, the nuisance effects have a closed form, which leaves one linear
    equation per level. Preconditioned conjugate gradient solves this system in about ten passes,
    whereas backfitting can need hundreds. The system is diagonally dominant by at least
    ``penalty``, so checking the maximum residual guarantees every effect is within ``tolerance``.
    """
    hot_keys = {key: find_hot_keys(cells, [key]) for key in (factor, nuisance)}
    count = col("count")

    def join_to_cells(levels: DataFrame, key: str) -> DataFrame:
        return salted_left_join(cells, levels, [key], hot_keys[key], {})

    def fit_nuisance(df: DataFrame, target: Column) -> DataFrame:
        """Compute the part of ``target`` explained by the nuisance effects, per factor level."""
        fitted = (F.sum(target) / (F.sum(count) + penalty)).alias("fitted")
        return (
            join_to_cells(df.groupBy(nuisance).agg(fitted), nuisance)
            .groupBy(factor)
            .agg(
                F.sum(count).alias("count"),
                F.sum("total").alias("total"),
                F.sum(count * col("fitted")).alias("absorbed"),
            )
        )

    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    diagonal = count + penalty
    materialize_state = make_loop_materializer(cells.sparkSession)
    state = materialize_state(
        fit_nuisance(cells, col("total"))
        .withColumns({"effect": lit(0.0), "residual": col("total") - col("absorbed")})
        .withColumn("direction", residual / diagonal)
        .drop("absorbed")
    )
    for _ in range(max_iterations):
        nuisance_fit = fit_nuisance(
            join_to_cells(state.select(factor, "direction"), factor), count * direction
        )
        state = materialize_state(
            state.join(nuisance_fit.select(factor, "absorbed"), factor)
            .withColumn("image", diagonal * direction - col("absorbed"))
            .drop("absorbed")
        )
        stats = collect_aggregates(
            state,
            worst=coalesce(F.max(F.abs(residual)), lit(0.0)),
            curvature=F.sum(direction * matvec),
            error=F.sum(residual * residual / diagonal),
            overlap=F.sum(residual * matvec / diagonal),
            reach=F.sum(matvec * matvec / diagonal),
        )
        if stats["worst"] <= tolerance * penalty:
            return state.select(factor, "count", "total", "effect")
        step = stats["error"] / stats["curvature"]
        # Derive the next error from the aggregates already collected to avoid a second pass.
        next_error = (
            stats["error"] - 2 * step * stats["overlap"] + step**2 * stats["reach"]
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        ).withColumn(
            "direction", residual / diagonal + next_error / stats["error"] * direction
        )
    raise RuntimeError(f"the effects did not converge in {max_iterations} iterations")
