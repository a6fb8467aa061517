"""Predict a ticket's SLA outcome, resolution time and rating.

Each job trains on all but the last eight weeks of tickets, scores those eight weeks as a holdout
set, and compares its holdout error with that of a naive baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, least, lit, sqrt

from deskmetrics.functions.measures import (
    MAX_RATING,
    MIN_RATING,
    resolution_minutes,
    sla_met,
)
from deskmetrics.operators.quantiles import exact_percentiles
from deskmetrics.plans.models.evaluation import (
    report_evaluation,
    split_by_recency,
    with_channel_baseline,
)
from deskmetrics.plans.models.features import (
    LOG_MINUTES_SPEC,
    RATING_SPEC,
    SLA_MISS_SPEC,
    log_minutes,
    build_opening_examples,
    build_rating_examples,
)
from deskmetrics.plans.models.regression import OffsetModel, build_training_table
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

HOLDOUT_DAYS = 56
QUOTED_PERCENTILE = 90


def _compute_rmse(scored: DataFrame) -> DataFrame:
    """Compute the RMSE of ``prediction`` and of ``baseline`` against ``label``."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("label")) ** 2))

    return scored.agg(
        count("label").alias("judged_tickets"),
        rmse("prediction").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )


def compute_quote_margin(model: OffsetModel, train_df: DataFrame) -> DataFrame:
    """Compute ``margin`` as the 90th percentile of log-scale training residuals, floored at 0."""
    residuals = model.score(train_df).select(
        lit(QUOTED_PERCENTILE).alias("percentile"),
        F.round(col("label") - col("prediction"), 3).alias("overrun"),
    )
    percentiles = exact_percentiles(
        materialize(residuals), ["percentile"], "overrun", [QUOTED_PERCENTILE]
    )
    return percentiles.agg(
        greatest(F.max(f"p{QUOTED_PERCENTILE}"), lit(0.0)).alias("margin")
    )


def clamp_rating(rating: Column | str) -> Column:
    """Clamp the rating to the range from ``MIN_RATING`` to ``MAX_RATING``."""
    return least(greatest(rating, lit(MIN_RATING)), lit(MAX_RATING))


def sla_miss_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict at creation time which tickets will miss the SLA, so they can be escalated early."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "sla_miss_prediction")
    train_df, holdout_df = (
        build_opening_examples(split_df, catalog.agents, 1 - sla_met())
        for split_df in split_by_recency(catalog.tickets, HOLDOUT_DAYS)
    )
    train_df = build_training_table(train_df, SLA_MISS_SPEC, "channel")
    model = OffsetModel.fit(SLA_MISS_SPEC, train_df, folder / "sla_miss_model")

    scored = model.score(holdout_df).select(
        "ticket_id", "channel", "label", "prediction"
    )
    scored = overwrite_table(scored, folder, "sla_miss_scores")
    report_evaluation(
        _compute_rmse(with_channel_baseline(scored, train_df)), folder, "sla_miss"
    )
    return scored.drop("channel").toDF("ticket_id", "missed", "miss_probability")


def resolution_time_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a ticket's resolution time at creation, with a conservative upper estimate to quote.

    The target is ln(1 + minutes), so that a few tickets open for months don't dominate the fit.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "resolution_time_prediction")
    model_folder = folder / "resolution_time_model"
    train_df, holdout_df = (
        build_opening_examples(split_df, catalog.agents, log_minutes())
        for split_df in split_by_recency(catalog.tickets, HOLDOUT_DAYS)
    )
    train_df = build_training_table(train_df, LOG_MINUTES_SPEC, "channel")
    model = OffsetModel.fit(LOG_MINUTES_SPEC, train_df, model_folder)
    margin = overwrite_table(
        compute_quote_margin(model, train_df), model_folder, "quote_margin"
    ).scalar()

    scored = model.score(holdout_df).select(
        "ticket_id",
        "channel",
        "label",
        "prediction",
        resolution_minutes().alias("actual_minutes"),
    )
    scored = overwrite_table(scored, folder, "resolution_time_scores")
    report_evaluation(
        _compute_rmse(with_channel_baseline(scored, train_df)),
        folder,
        "resolution_time",
    )
    predicted_log_minutes = greatest("prediction", lit(0.0))
    return scored.select(
        "ticket_id",
        "actual_minutes",
        expm1(predicted_log_minutes).alias("predicted_minutes"),
        expm1(predicted_log_minutes + margin).alias("upper_minutes"),
    )


def csat_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rating of every recent closed ticket to find dissatisfied non-respondents."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "csat_prediction")
    train_df, holdout_df = (
        build_rating_examples(
            split_df, catalog.agents, catalog.members, catalog.surveys
        )
        for split_df in split_by_recency(catalog.tickets, HOLDOUT_DAYS)
    )
    train_df = build_training_table(train_df, RATING_SPEC)
    model = OffsetModel.fit(RATING_SPEC, train_df, folder / "csat_model")

    scored = model.score(holdout_df).select(
        "ticket_id", "label", clamp_rating("prediction").alias("prediction")
    )
    scored = overwrite_table(scored, folder, "csat_scores")
    baseline = train_df.agg(avg("label")).scalar()
    report_evaluation(
        _compute_rmse(scored.withColumn("baseline", baseline)), folder, "csat"
    )
    return scored.toDF("ticket_id", "actual_csat", "predicted_csat")
