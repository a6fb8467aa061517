"""Audit the rota and work log for invalid records that the reports exclude or deduplicate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskmetrics.functions.text import matching_condition_names
from deskmetrics.operators.intervals import split_into_covered_intervals
from deskmetrics.operators.joins import SkewProfile, lookup
from deskmetrics.operators.tickets import deduplicate_tickets, with_agent
from deskmetrics.sources.tables import DeskCatalog

# A work entry cannot exceed the longest shift, so a longer one means a timer was left running.
MAX_SHIFT_DURATION = timedelta(hours=8)


def find_overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Return the intervals where an agent's ``shifts`` overlap, split at each shift boundary."""
    intervals = shifts.filter("agent_id IS NOT NULL AND ends_at > starts_at").select(
        "agent_id",
        col("starts_at").alias("start"),
        col("ends_at").alias("end"),
        lit(1).alias("shifts"),
    )
    overlaps = split_into_covered_intervals(intervals, ["agent_id"], "shifts").filter(
        "shifts > 1"
    )
    return overlaps.withColumnsRenamed({"start": "starts_at", "end": "ends_at"})


def find_invalid_work_entries(
    work_log: DataFrame, tickets: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return the distinct work log entries that fail validation, with their ``problems``."""
    started_at = col("started_at")
    ended_at = col("ended_at")
    checks = {
        "unknown_ticket": col("created_at").isNull(),
        "unknown_agent": col("on_roster").isNull(),
        "never_stopped": ended_at.isNull(),
        "no_length": ended_at <= started_at,
        "left_running": ended_at > started_at + MAX_SHIFT_DURATION,
        "before_opening": started_at < col("created_at"),
        "after_closing": started_at > col("closed_at"),
    }
    skew = SkewProfile(work_log, ["ticket_id"], ["agent_id"])
    ticket_times = deduplicate_tickets(tickets, "created_at", "closed_at")
    entries = lookup(work_log.distinct(), ticket_times, ["ticket_id"], skew)
    return (
        with_agent(entries, agents, lit(True).alias("on_roster"), skew_from=skew)
        .select(
            "work_id",
            "ticket_id",
            "agent_id",
            matching_condition_names(checks).alias("problems"),
        )
        .filter("problems != ''")
    )


def rota_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which an agent is scheduled for overlapping shifts."""
    return find_overlapping_shifts(DeskCatalog(spark, data_dir).shifts)


def work_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List work entries with a timer error, an unknown ticket or agent, or invalid timestamps."""
    catalog = DeskCatalog(spark, data_dir)
    return find_invalid_work_entries(catalog.work_log, catalog.tickets, catalog.agents)
