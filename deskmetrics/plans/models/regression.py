"""A generalized linear model with a learned offset for each team, location, agent or member.

MLlib fits the few dozen fixed-effect coefficients. High-cardinality IDs don't fit in a coefficient
vector, so their offsets are stored in tables that are joined at scoring time and scale with the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, expr, lit

from deskmetrics.operators.joins import lookup
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.sinks import materialize, overwrite_table

_INTERCEPT = "1"
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class ModelSpec:
    """Feature specification for a model.

    ``levels`` lists the values to one-hot encode for each categorical column; any other value maps
    to the reference level. ``offsets`` gives each ID column's shrinkage: the variance-weighted row
    count at which an ID's offset is half of its unregularized estimate.
    """

    is_binary: bool
    levels: Mapping[str, Sequence[str | int]]
    offsets: Mapping[str, float]

    @property
    def terms(self) -> list[str]:
        """SQL expressions for the indicator features, also used as the saved coefficient names."""
        return [
            f"{column} <=> {level!r}"
            for column, levels in self.levels.items()
            for level in levels
        ]


def build_training_table(
    examples: DataFrame, spec: ModelSpec, *extra_cols: str
) -> DataFrame:
    """Materialize the labelled examples, keeping only ``label``, features and ``extra_cols``."""
    labelled = examples.filter("label IS NOT NULL")
    return materialize(
        labelled.select("label", *spec.levels, *spec.offsets, *extra_cols)
    )


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model with one coefficient per term and one offset table per ID column."""

    spec: ModelSpec
    coefficients: Mapping[str, float]
    offsets: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, spec: ModelSpec, train_df: DataFrame, folder: SharedPath
    ) -> "OffsetModel":
        """Fit a model on the output of :func:`build_training_table` and save it to ``folder``.

        Offsets are fitted sequentially, one ID column at a time, each with a single Newton step on
        the current residuals.
        """
        coefficients = _fit_coefficients(spec, train_df)
        coef_df = create_literal_df(
            folder.spark, [*coefficients.items()], "term string, value double"
        )
        overwrite_table(coef_df.coalesce(1), folder, "coefficients")

        model = cls(spec, coefficients, {})
        prediction = col("prediction")
        variance = prediction * (1 - prediction) if spec.is_binary else lit(1.0)
        for key, shrinkage in spec.offsets.items():
            offset = F.sum(col("label") - prediction) / (F.sum(variance) + shrinkage)
            scored = model.score(train_df.dropna(subset=[key]))
            offsets = scored.groupBy(key).agg(offset.alias("offset"))
            saved_offsets = overwrite_table(offsets, folder, f"{key}_offsets")
            model = cls(spec, coefficients, {**model.offsets, key: saved_offsets})
        return model

    @classmethod
    def load(cls, spec: ModelSpec, folder: SharedPath) -> "OffsetModel":
        """Load the model that :meth:`fit` saved to ``folder``."""
        read_parquet = folder.spark.read.parquet
        coefficients = dict(read_parquet(str(folder / "coefficients")).collect())
        offsets = {
            key: read_parquet(str(folder / f"{key}_offsets")) for key in spec.offsets
        }
        return cls(spec, coefficients, offsets)

    def score(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction as column ``name``. Unseen or null IDs get a zero offset."""
        terms = [_INTERCEPT, *self.spec.terms]
        linear_sql = " + ".join(
            f"{self.coefficients[term]:.17e} * double({term})" for term in terms
        )
        scored = df.withColumn(name, expr(linear_sql))
        for key, offsets in self.offsets.items():
            adjusted = col(name) + coalesce("offset", lit(0.0))
            scored = (
                lookup(scored, offsets, [key], df)
                .withColumn(name, adjusted)
                .drop("offset")
            )
        return (
            scored.withColumn(name, _logistic(col(name)))
            if self.spec.is_binary
            else scored
        )


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _fit_coefficients(spec: ModelSpec, df: DataFrame) -> dict[str, float]:
    coefficients = dict.fromkeys([_INTERCEPT, *spec.terms], 0.0)
    # Aggregate identical feature rows into weighted rows so solver cost doesn't grow with history.
    grouped = materialize(
        df.groupBy(*spec.levels).agg(
            avg("label").alias("label"), F.count("*").alias("weight")
        )
    )
    total, *counts = grouped.selectExpr(
        "count(*)", *(f"count_if({t})" for t in spec.terms)
    ).first()
    if not total:
        return coefficients
    # Drop constant terms, which would make the system singular. The solver needs at least one term.
    terms = [
        term for term, count in zip(spec.terms, counts) if 0 < count < total
    ] or spec.terms[:1]
    features = expr(f"array({', '.join(f'double({term})' for term in terms)})")
    glm = GeneralizedLinearRegression(
        family="binomial" if spec.is_binary else "gaussian",
        weightCol="weight",
        regParam=_RIDGE_PENALTY,
    ).fit(
        grouped.select(array_to_vector(features).alias("features"), "label", "weight")
    )
    fitted_coefficients = dict(zip(terms, glm.coefficients.tolist()))
    return coefficients | fitted_coefficients | {_INTERCEPT: glm.intercept}
