"""Daily ticket volume forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    regr_slope,
    sqrt,
    unix_date,
    weekday,
    when,
)

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.functions.ratios import ratio
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.plans.models.evaluation import report_evaluation
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.schemas import CHANNELS
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

HORIZON_DAYS = 28
OTHER_CHANNELS = "Other"

# With less history than this, the fitted slope would mostly be noise.
MIN_DAYS_FOR_TREND = 84


def channel_group() -> Column:
    """Return ``channel`` if it exactly matches a valid channel, otherwise "Other"."""
    channel = col("channel")
    return (
        when(channel.isin(*CHANNELS), channel)
        .otherwise(OTHER_CHANNELS)
        .alias("channel_group")
    )


def daily_group_counts(tickets: DataFrame) -> DataFrame:
    """Count distinct tickets per ``channel_group`` and ``day``, omitting days with no tickets."""
    return (
        deduplicate_tickets(
            tickets, channel_group(), to_calendar_date("created_at").alias("day")
        )
        .groupBy("channel_group", "day")
        .agg(count("*").alias("tickets"))
    )


def get_date_bounds(counts: DataFrame) -> tuple[date, date]:
    """Return the minimum and maximum ``day``, both defaulting to today for empty input."""
    first_day, last_day = counts.agg(F.min("day"), F.max("day")).first()
    return first_day or date.today(), last_day or date.today()


def fill_missing_days(counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return zero-filled counts for every group and day from ``start`` to ``end``, inclusive."""
    days = counts.sparkSession.range(max((end - start).days + 1, 0), numPartitions=1)
    date_spine = days.select(
        explode(lit([*CHANNELS, OTHER_CHANNELS])).alias("channel_group"),
        date_add(lit(start), col("id").cast("int")).alias("day"),
    )
    return date_spine.join(counts, ["channel_group", "day"], "left").fillna(0)


def fit_volume_model(series: DataFrame) -> DataFrame:
    """Fit a linear trend per channel group, with a seasonal ``factor`` for each weekday.

    To limit distortion from incidents and outages, daily counts are first clipped to their
    weekday's median, plus or minus the sum of half that median and four Poisson standard deviations.
    """
    by_group = Window.partitionBy("channel_group")
    by_weekday = Window.partitionBy("channel_group", "weekday")
    median = F.median("tickets").over(by_weekday)
    margin = median / 2 + 4 * sqrt(median + 1)
    seasonal_factor = ratio(
        avg("steady").over(by_weekday), avg("steady").over(by_group)
    )
    epoch_day = unix_date("day")
    level = ratio("steady", "factor")
    slope = when(
        count("*").over(by_group) >= MIN_DAYS_FOR_TREND,
        regr_slope(level, epoch_day).over(by_group),
    )
    return (
        series.withColumn("weekday", weekday("day"))
        .withColumn(
            "steady", greatest(least("tickets", median + margin), median - margin)
        )
        .withColumn("factor", seasonal_factor)
        .withColumn("slope", coalesce(slope, lit(0.0)))
        .withColumn("intercept", avg(level - col("slope") * epoch_day).over(by_group))
        .select("channel_group", "weekday", "factor", "intercept", "slope")
        .distinct()
    )


def forecast_days(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_tickets`` for each ``channel_group`` and ``day``; 0 if there is no history."""
    prediction = (col("intercept") + col("slope") * unix_date("day")) * col("factor")
    return (
        days.withColumn("weekday", weekday("day"))
        .join(model, ["channel_group", "weekday"], "left")
        .select(*days.columns, greatest(prediction, lit(0.0)).alias("forecast_tickets"))
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily volume per channel four weeks ahead, backtested on the last four weeks."""
    folder = resolve_output_folder(spark, output_dir, "volume_forecast")
    counts = materialize(daily_group_counts(DeskCatalog(spark, data_dir).tickets))
    first_day, last_day = get_date_bounds(counts)
    train_end = last_day - timedelta(days=HORIZON_DAYS)
    train_df = fill_missing_days(counts, first_day, train_end)
    model = overwrite_table(fit_volume_model(train_df), folder, "volume_model")

    test_df = fill_missing_days(counts, train_end + timedelta(days=1), last_day)
    forecast = forecast_days(
        test_df.withColumnRenamed("tickets", "actual_tickets"), model
    )
    forecast = overwrite_table(forecast, folder, "volume_forecast")

    recent = train_df.filter(col("day") > train_end - timedelta(days=HORIZON_DAYS))
    baseline = recent.groupBy("channel_group").agg(avg("tickets").alias("baseline"))
    metrics = forecast.join(baseline, "channel_group", "left").agg(
        avg(F.abs(col("forecast_tickets") - col("actual_tickets"))).alias("model_mae"),
        avg(F.abs(col("baseline") - col("actual_tickets"))).alias("baseline_mae"),
    )
    report_evaluation(metrics, folder, "volume")
    return forecast
