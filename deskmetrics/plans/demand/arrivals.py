"""Weekly seasonality and daily volume anomalies in ticket arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    date_from_unix_date,
    element_at,
    floor,
    get,
    greatest,
    hour,
    lit,
    pmod,
    sort_array,
    transform,
    unix_date,
    weekday,
)

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.operators.series import fill_gaps, ticket_date_bounds
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.sources.tables import DeskCatalog


def arrivals_by_hour(tickets: DataFrame) -> DataFrame:
    """Compute mean, 90th percentile and peak arrivals per channel, weekday (1 is Monday) and hour.

    Hours without tickets count as 0. Each group holds one count per week in the date range.
    """
    hour_number = unix_date(to_calendar_date("created_at")) * 24 + hour("created_at")
    hourly_counts = (
        deduplicate_tickets(tickets, "channel", hour_number.alias("hour_number"))
        .groupBy("channel", "hour_number")
        .agg(F.count("*").alias("tickets"))
    )
    first_day, last_day = map(unix_date, ticket_date_bounds(tickets))
    day = date_from_unix_date(floor(col("hour_number") / 24).cast("int"))
    p90_position = ceil(F.count("*") * 9 / 10).cast("int")
    p90 = element_at(sort_array(collect_list("tickets")), p90_position)
    return (
        fill_gaps(
            hourly_counts,
            ["channel"],
            "hour_number",
            first_day * 24,
            last_day * 24 + 23,
        )
        .groupBy(
            "channel",
            (weekday(day) + 1).alias("weekday"),
            pmod("hour_number", lit(24)).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("days"),
            avg("tickets").alias("avg_tickets"),
            p90.alias("p90_tickets"),
            F.max("tickets").alias("max_tickets"),
        )
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2


def detect_volume_anomalies(
    tickets: DataFrame, lookback_weeks: int = 8, threshold: float = 5.0
) -> DataFrame:
    """Find days when a channel's volume deviates from the same weekday in the lookback window.

    The score is the distance from the median in median absolute deviations (MAD), so a single past
    incident neither inflates the baseline nor masks the next one.
    """
    daily_counts = (
        deduplicate_tickets(
            tickets, "channel", to_calendar_date("created_at").alias("day")
        )
        .groupBy("channel", "day")
        .agg(F.count("*").alias("tickets"))
    )
    lookback_window = (
        Window.partitionBy("channel", weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    deviations = transform("history", lambda count: F.abs(count - col("expected")))
    score = (col("tickets") - col("expected")) / greatest("spread", lit(1.0))
    return (
        fill_gaps(daily_counts, ["channel"], "day", *ticket_date_bounds(tickets))
        .withColumn("history", collect_list("tickets").over(lookback_window))
        .filter(F.size("history") == lookback_weeks)
        .withColumn("expected", _median(col("history"), lookback_weeks))
        .withColumn("spread", _median(deviations, lookback_weeks))
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
        .drop("history")
    )


def hourly_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and peak arrivals for each channel, weekday and hour."""
    return arrivals_by_hour(DeskCatalog(spark, data_dir).tickets)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a channel's volume spikes or drops sharply."""
    return detect_volume_anomalies(DeskCatalog(spark, data_dir).tickets)
