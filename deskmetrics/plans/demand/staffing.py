"""Hourly staffing requirements for the coming week, based on the Erlang C queueing model.

Tickets, work logs and shifts are each aggregated to a few hundred rows before they are joined.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    median,
    sequence,
    sqrt,
    struct,
    weekday,
    when,
)

from deskmetrics.functions.clock import (
    to_calendar_date,
    seconds_between,
    timestamp_from_day_offset,
)
from deskmetrics.functions.measures import SLA_MINUTES
from deskmetrics.functions.ratios import ratio, sum_columns
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.plans.models import forecast
from deskmetrics.plans.models.forecast import channel_group, fill_missing_days
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog

# Maximum fraction of tickets allowed to wait too long to be resolved within the SLA.
MAX_LATE_FRACTION = 0.2

# A long-term trend reacts slowly to level shifts, so the forecast is clamped to within a fraction
# (MAX_DEPARTURE) of the same weekday's median over the last RECENT_WEEKS weeks.
RECENT_WEEKS = 8
MAX_DEPARTURE = 0.3

_STAFFING_KEYS = ["channel_group", "weekday", "hour_of_day"]


def _weekday(day: Column | str) -> Column:
    return (weekday(day) + 1).alias("weekday")


def agents_needed(tickets_per_hour: Column, handle_minutes: Column) -> Column:
    """Return the minimum agent count that meets the service level, or 0 if there is no load.

    The count must exceed the offered load and leave at most ``MAX_LATE_FRACTION`` of tickets late.

    The wait probability is derived from the Erlang B recurrence. Starting ``10 * sqrt(load)`` below
    the load makes the effect of the initial value negligible, and the result is at most
    ``2 * sqrt(load)`` above the load, so the iteration count is O(sqrt(load)).
    """
    load = tickets_per_hour * handle_minutes / 60
    max_wait_ratio = greatest(SLA_MINUTES - handle_minutes, lit(0.0)) / handle_minutes
    lower_bound = greatest(floor(load - 10 * sqrt(load)), lit(0))

    def add_agent(acc: Column, num_agents: Column) -> Column:
        blocking_prob = load * acc["blocked"] / (num_agents + load * acc["blocked"])
        wait_prob = (
            num_agents * blocking_prob / (num_agents - load * (1 - blocking_prob))
        )
        meets_target = (num_agents > load) & (
            wait_prob * exp((load - num_agents) * max_wait_ratio) <= MAX_LATE_FRACTION
        )
        required_agents = coalesce(acc["needed"], when(meets_target, num_agents))
        return struct(blocking_prob.alias("blocked"), required_agents.alias("needed"))

    initial_state = struct(
        (1 - lower_bound / load).alias("blocked"),
        lit(None).cast("bigint").alias("needed"),
    )
    candidate_counts = sequence(lower_bound + 1, ceil(load + 2 * sqrt(load)) + 2)
    return when(
        load > 0, aggregate(candidate_counts, initial_state, add_agent)["needed"]
    ).otherwise(0)


def forecast_next_week(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast ``daily_tickets`` per channel group and weekday for the week after ``last_day``."""
    history = fill_missing_days(daily_counts, first_day, last_day)
    recent_medians = (
        history.filter(col("day") > last_day - timedelta(weeks=RECENT_WEEKS))
        .groupBy("channel_group", _weekday("day"))
        .agg(median("tickets").alias("usual"))
    )
    future_days = fill_missing_days(
        daily_counts.limit(0),
        last_day + timedelta(days=1),
        last_day + timedelta(days=7),
    )
    lower_bound, upper_bound = (
        col("usual") * (1 + sign * MAX_DEPARTURE) + sign for sign in (-1, 1)
    )
    clamped_forecast = greatest(least("forecast_tickets", upper_bound), lower_bound)
    return (
        forecast.forecast_days(future_days, forecast.fit_volume_model(history))
        .withColumn("weekday", _weekday("day"))
        .join(recent_medians, _STAFFING_KEYS[:2], "left")
        .select(*_STAFFING_KEYS[:2], clamped_forecast.alias("daily_tickets"))
    )


def compute_handle_times(tickets: DataFrame, work_log: DataFrame) -> DataFrame:
    """Compute mean ``handle_minutes`` per channel group over tickets with logged work."""
    seconds = seconds_between("started_at", "ended_at").alias("seconds")
    work_entries = (
        work_log.select("work_id", "ticket_id", seconds)
        .filter("seconds > 0")
        .distinct()
    )
    return (
        deduplicate_tickets(tickets, channel_group())
        .join(
            work_entries.groupBy("ticket_id").agg(*sum_columns("seconds")), "ticket_id"
        )
        .groupBy("channel_group")
        .agg(ratio(F.sum("seconds"), count("*") * 60).alias("handle_minutes"))
    )


def count_scheduled_agents(shifts: DataFrame, first_day: date) -> DataFrame:
    """Count agents on shift per channel group at the start of each hour.

    Covers the week beginning on ``first_day``.
    """
    week_start = lit(first_day).cast("timestamp_ntz")
    first_hour = greatest(
        floor(seconds_between(week_start, "starts_at") / 3600), lit(0)
    )
    last_hour = least(
        floor(seconds_between(week_start, "ends_at") / 3600), lit(7 * 24 - 1)
    )
    hour_start = timestamp_from_day_offset(lit(first_day), col("hour_number") * 3600)
    return (
        shifts.filter(col("ends_at").isNotNull() & (first_hour <= last_hour))
        .withColumn(
            "hour_number",
            explode(sequence(first_hour.cast("int"), last_hour.cast("int"))),
        )
        .filter((col("starts_at") <= hour_start) & (hour_start < col("ends_at")))
        .groupBy(
            channel_group(),
            _weekday(to_calendar_date(hour_start)),
            hour(hour_start).alias("hour_of_day"),
        )
        .agg(count_distinct("agent_id").alias("scheduled_agents"))
    )


def staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next week's required and scheduled agents per channel group, weekday and hour."""
    catalog = DeskCatalog(spark, data_dir)
    arrival_columns = to_calendar_date("created_at").alias("day"), hour(
        "created_at"
    ).alias("hour_of_day")
    hourly_counts = materialize(
        deduplicate_tickets(catalog.tickets, channel_group(), *arrival_columns)
        .groupBy("channel_group", "day", "hour_of_day")
        .agg(count("*").alias("tickets"))
    )
    first_day, last_day = forecast.get_date_bounds(hourly_counts)
    daily_counts = hourly_counts.groupBy("channel_group", "day").agg(
        *sum_columns("tickets")
    )
    weekday_total = F.sum("tickets").over(Window.partitionBy(*_STAFFING_KEYS[:2]))
    hourly_shares = (
        hourly_counts.groupBy("channel_group", _weekday("day"), "hour_of_day")
        .agg(*sum_columns("tickets"))
        .select(*_STAFFING_KEYS, ratio("tickets", weekday_total).alias("hour_share"))
    )
    required_agents = agents_needed(col("forecast_tickets"), col("handle_minutes"))
    return (
        forecast_next_week(daily_counts, first_day, last_day)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(hourly_shares, _STAFFING_KEYS, "left")
        .join(
            compute_handle_times(catalog.tickets, catalog.work_log),
            "channel_group",
            "left",
        )
        .join(
            count_scheduled_agents(catalog.shifts, last_day + timedelta(days=1)),
            _STAFFING_KEYS,
            "left",
        )
        .fillna(0)
        .withColumn("forecast_tickets", col("hour_share") * col("daily_tickets"))
        .select(
            *_STAFFING_KEYS,
            "hour_share",
            "handle_minutes",
            "forecast_tickets",
            required_agents.alias("agents_needed"),
            "scheduled_agents",
        )
    )
