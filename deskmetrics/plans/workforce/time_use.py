"""Ticket time breakdowns and agent shift utilization, derived from the work log.

Timestamps are truncated to whole seconds, and time covered by overlapping entries is counted once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from deskmetrics.functions.clock import SECONDS_PER_DAY, epoch_seconds
from deskmetrics.functions.measures import SLA_MINUTES
from deskmetrics.functions.ratios import percent
from deskmetrics.operators.intervals import split_into_covered_intervals
from deskmetrics.operators.joins import lookup
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# Monday, 5 January 1970, in days since the Unix epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def _epoch_interval(start: str, end: str) -> list[Column]:
    return [epoch_seconds(start).alias("start"), epoch_seconds(end).alias("end")]


def compute_time_breakdown(tickets: DataFrame, work_log: DataFrame) -> DataFrame:
    """Split resolution time into queue, work and idle time for each closed ticket with logged work.

    Work entries are clipped to the ticket's open interval. For a ticket that breached the SLA,
    ``miss_cause`` names the longest of the three components.
    """
    ticket_intervals = deduplicate_tickets(
        tickets.filter("closed_at IS NOT NULL"),
        epoch_seconds("created_at").alias("opened"),
        epoch_seconds("closed_at").alias("closed"),
    )
    work_intervals = work_log.select(
        "work_id", "ticket_id", "agent_id", *_epoch_interval("started_at", "ended_at")
    )
    clipped = materialize(
        lookup(
            work_intervals.filter("end > start").distinct(),
            ticket_intervals,
            ["ticket_id"],
            skew_from=work_log,
        )
        .withColumns(
            {"start": greatest("start", "opened"), "end": least("end", "closed")}
        )
        .filter("closed IS NOT NULL AND end > start")
    )
    work_totals = (
        split_into_covered_intervals(
            clipped.withColumn("entries", lit(1)), ["ticket_id"], "entries"
        )
        .groupBy("ticket_id")
        .agg(F.sum(col("end") - col("start")).alias("work_seconds"))
    )
    queue, work, idle = map(col, ("queue_seconds", "work_seconds", "idle_seconds"))
    longest_component = when(queue >= greatest(work, idle), "queue").when(
        work >= idle, "work"
    )
    is_breach = col("life") > SLA_MINUTES * 60
    return (
        clipped.groupBy("ticket_id", (col("closed") - col("opened")).alias("life"))
        .agg(
            count("*").alias("touches"),
            count_distinct("agent_id").alias("agent_count"),
            F.min(col("start") - col("opened")).alias("queue_seconds"),
        )
        .join(work_totals, "ticket_id")
        .withColumn("idle_seconds", col("life") - queue - work)
        .withColumn("miss_cause", when(is_breach, longest_component.otherwise("idle")))
        .drop("life")
    )


def compute_weekly_utilization(shifts: DataFrame, work_log: DataFrame) -> DataFrame:
    """Compute seconds scheduled and seconds worked on and off shift, per agent and week."""
    shift_intervals = shifts.select(
        "agent_id", *_epoch_interval("starts_at", "ends_at"), lit(1).alias("shifts")
    )
    work_intervals = work_log.select(
        "agent_id", *_epoch_interval("started_at", "ended_at"), lit(0).alias("shifts")
    )
    intervals = shift_intervals.union(work_intervals).filter(
        "agent_id IS NOT NULL AND end > start"
    )
    intervals = intervals.withColumn("entries", 1 - col("shifts"))

    def week_number(epoch_second: Column) -> Column:
        return floor(
            (epoch_second - _FIRST_MONDAY_EPOCH_DAY * SECONDS_PER_DAY)
            / SECONDS_PER_WEEK
        )

    week_start_day = col("week") * 7 + _FIRST_MONDAY_EPOCH_DAY
    week_start_second = week_start_day * SECONDS_PER_DAY
    overlap_seconds = least("end", week_start_second + SECONDS_PER_WEEK) - greatest(
        "start", week_start_second
    )

    def sum_seconds_if(condition: str) -> Column:
        return F.sum(when(expr(condition), overlap_seconds).otherwise(0))

    weeks = sequence(week_number(col("start")), week_number(col("end") - 1))
    return (
        split_into_covered_intervals(intervals, ["agent_id"], "shifts", "entries")
        .withColumn("week", explode(weeks))
        .groupBy(
            "agent_id",
            date_from_unix_date(week_start_day.cast("int")).alias("week_start"),
        )
        .agg(
            sum_seconds_if("shifts > 0").alias("scheduled_seconds"),
            sum_seconds_if("shifts > 0 AND entries > 0").alias("on_shift_seconds"),
            sum_seconds_if("shifts = 0").alias("off_shift_seconds"),
        )
        .withColumn("utilization_pct", percent("on_shift_seconds", "scheduled_seconds"))
    )


def ticket_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticket's queue, work and idle time, and the main cause of any SLA breach."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_time_breakdown(catalog.tickets, catalog.work_log)


def shift_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shift utilization and off-shift work per agent and week."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_weekly_utilization(catalog.shifts, catalog.work_log)
