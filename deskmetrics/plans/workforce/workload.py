"""Concurrent open tickets per agent.

Both jobs use a sweep line, keeping a running count over each agent's open and close events to
avoid a self-join on tickets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    when,
)

from deskmetrics.functions.clock import SECONDS_PER_DAY, epoch_seconds
from deskmetrics.functions.measures import sla_met
from deskmetrics.functions.ratios import percent, ratio, sum_columns
from deskmetrics.operators.ordered import following, scan_in_order, total_before
from deskmetrics.operators.tickets import get_assigned_tickets
from deskmetrics.sources.tables import DeskCatalog


def _count_interval_events(
    intervals: DataFrame, *start_aggregates: Column
) -> DataFrame:
    """Count interval starts (``opens``) and ends (``closes``) per agent and timestamp.

    An interval with a null end stays open, and one with ``end <= start`` never counts as open.
    ``start_aggregates`` are additional aggregates, which should filter on ``is_start``.
    """
    is_non_empty = coalesce(col("end") > col("start"), lit(True))
    is_start = col("is_start")
    return (
        intervals.withColumn("is_start", explode(lit([True, False])))
        .filter(is_start | (col("end") > col("start")))
        .groupBy(
            "agent_id", when(is_start, col("start")).otherwise(col("end")).alias("at")
        )
        .agg(
            count_if(is_start & is_non_empty).alias("opens"),
            count_if(~is_start).alias("closes"),
            *start_aggregates,
        )
    )


def compute_daily_occupancy(tickets: DataFrame) -> DataFrame:
    """Compute active ticket count, busy seconds and peak concurrency per agent and day.

    Only closed tickets are included. An agent is busy while at least one of them is open.
    """
    intervals = get_assigned_tickets(
        tickets,
        epoch_seconds("created_at").alias("start"),
        epoch_seconds("closed_at").alias("end"),
    ).filter(col("end") > col("start"))
    net_change = col("opens") - col("closes")
    busy_intervals = (
        scan_in_order(
            _count_interval_events(intervals),
            ["agent_id"],
            ["at"],
            open_before=total_before(net_change),
            until=following("at"),
        )
        .withColumn("in_hand", col("open_before") + net_change)
        .filter("in_hand > 0")
    )

    # An agent's busy intervals are disjoint, so splitting at midnight adds at most one row per day.
    days = sequence(
        floor(col("at") / SECONDS_PER_DAY), floor((col("until") - 1) / SECONDS_PER_DAY)
    )
    day_start = col("day_number") * SECONDS_PER_DAY
    overlap_seconds = least("until", day_start + SECONDS_PER_DAY) - greatest(
        "at", day_start
    )
    ticket_increment = when(col("at") <= day_start, col("in_hand")).otherwise(
        col("opens")
    )
    return (
        busy_intervals.withColumn("day_number", explode(days))
        .groupBy(
            "agent_id", date_from_unix_date(col("day_number").cast("int")).alias("day")
        )
        .agg(
            F.sum(ticket_increment).alias("tickets"),
            F.sum(overlap_seconds).alias("busy_seconds"),
            F.max("in_hand").alias("peak_open"),
        )
    )


def compute_compliance_by_load(tickets: DataFrame) -> DataFrame:
    """Compute compliance by how many tickets the agent already had open, in power-of-two bands."""
    intervals = get_assigned_tickets(
        tickets,
        col("created_at").alias("start"),
        col("closed_at").alias("end"),
        sla_met(),
    )
    event_counts = _count_interval_events(
        intervals,
        count_if("is_start").alias("tickets"),
        count_if(col("is_start") & (col("sla_met") == 1)).alias("met"),
    )
    open_before = total_before(col("opens") - col("closes"))
    load = col("open_before") - col("closes")
    load_band = when(load > 0, F.pow(lit(2), length(F.bin(load)) - 1)).otherwise(0)
    return (
        scan_in_order(event_counts, ["agent_id"], ["at"], open_before=open_before)
        .filter("tickets > 0")
        .withColumn("load_total", load.cast("double") * col("tickets"))
        .groupBy(load_band.cast("bigint").alias("load_band"))
        .agg(*sum_columns("tickets", "met", "load_total"))
        .select(
            "load_band",
            "tickets",
            ratio("load_total", "tickets").alias("avg_load"),
            percent("met", "tickets").alias("sla_pct"),
        )
    )


def agent_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's daily busy time and peak number of concurrent tickets."""
    return compute_daily_occupancy(DeskCatalog(spark, data_dir).tickets)


def sla_by_agent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance by the number of tickets an agent already had open."""
    return compute_compliance_by_load(DeskCatalog(spark, data_dir).tickets)
