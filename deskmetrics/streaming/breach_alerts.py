"""Alerts for tickets that are still open at their SLA deadline.

A late-arriving update can become a ticket's earliest and move its deadline, after which any of its
other updates may be the state as of the deadline. Streaming state therefore tracks each ticket's
earliest update, and the full history is stored in a table partitioned by day. A micro-batch reads
only the partitions between the earliest update and the deadline of each affected ticket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from deskmetrics.functions.measures import SLA_MINUTES
from deskmetrics.operators.joins import anti_join, lookup
from deskmetrics.operators.tickets import CHANGE_ORDER, is_open_after_change
from deskmetrics.sources.folders import (
    SharedPath,
    resolve_output_folder,
    temporary_folder,
)
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable, partition_by_period
from deskmetrics.streaming.feeds import open_feed
from deskmetrics.streaming.runs import run_streams, build_foreach_batch_writer

_ALERT_STATE_COLUMNS = ("agent_id", "priority", "status")
HISTORY_SCHEMA = (
    "ticket_id string, changed_at timestamp_ntz, update_id bigint, is_open boolean, "
    "agent_id string, priority string, status string"
)
ALERT_SCHEMA = "ticket_id string, due_at timestamp_ntz, agent_id string, priority string, status string"


def build_deadline_stream(
    updates: DataFrame, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Union the update stream with one ``first_at`` and ``due_at`` row per updated ticket."""
    first_update = F.min(struct(*CHANGE_ORDER, "created_at"))
    deadlines = updates.groupBy("ticket_id").agg(
        first_update["changed_at"].alias("first_at"),
        (first_update["created_at"] + timedelta(minutes=sla_minutes)).alias("due_at"),
    )
    states = updates.select(
        "ticket_id", *CHANGE_ORDER, is_open_after_change(), *_ALERT_STATE_COLUMNS
    )
    return states.unionByName(deadlines, allowMissingColumns=True)


def find_open_at_deadline(history: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Return the tickets that were open as of their ``due_at``, with their state at that time."""
    return (
        lookup(history, deadlines.select("ticket_id", "due_at"), ["ticket_id"])
        .filter("changed_at <= due_at")
        .groupBy("ticket_id", "due_at")
        .agg(
            F.max(struct(*CHANGE_ORDER, "is_open", *_ALERT_STATE_COLUMNS)).alias(
                "state"
            )
        )
        .filter("state.is_open")
        .select(
            "ticket_id", "due_at", *(f"state.{name}" for name in _ALERT_STATE_COLUMNS)
        )
    )


class BreachMonitor:
    """Maintains raised ``alerts`` and ``pending`` alerts that are not yet due in event time."""

    def __init__(self, folder: SharedPath):
        day_partition = partition_by_period("changed_at", 1)
        self.history = VersionedTable(
            folder / "update_history", HISTORY_SCHEMA, day_partition
        )
        self.alerts = PatchedTable(
            folder / "breach_alerts", ALERT_SCHEMA, ["ticket_id"]
        )
        self.pending = VersionedTable(folder / "pending_alerts", ALERT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from :func:`build_deadline_stream` and raise any alerts now due.

        ``pending`` is committed last, so a batch replayed after a failure starts from the same
        pending alerts as the original attempt.
        """
        last_event_time = lit(self.history.notes.get("clock")).cast("timestamp_ntz")
        (now,) = batch_df.agg(
            greatest(F.max("changed_at"), last_event_time).cast("string")
        ).first()
        self.history.append(
            batch_df.filter("update_id IS NOT NULL"), batch_id, clock=now
        )

        # An update after the deadline matters only if it is the earliest, which sets the deadline.
        affected_tickets = (
            batch_df.groupBy("ticket_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("first_at", "due_at", "changed_at")
                )
            )
            .filter(col("changed_at") <= greatest("first_at", "due_at"))
        )
        day_bounds = partition_by_period("first_at", 1), partition_by_period(
            "due_at", 1
        )
        day_ranges = affected_tickets.select(*day_bounds).distinct().collect()
        days = [
            day
            for day in self.history.partitions
            if any(a <= day <= b for a, b in day_ranges)
        ]
        recomputed = find_open_at_deadline(self.history.read(days), affected_tickets)
        unchanged = anti_join(self.pending.read(), affected_tickets, ["ticket_id"])
        is_due = col("due_at") < lit(now).cast("timestamp_ntz")
        with temporary_folder(batch_df.sparkSession, "micro-batch") as scratch:
            candidates = overwrite_table(
                recomputed.unionByName(unchanged), scratch, "candidates"
            )
            self.alerts.patch(candidates.filter(is_due), affected_tickets, batch_id)
            self.pending.overwrite(candidates.filter(~is_due), batch_id)


def stream_sla_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise one alert for each ticket still open when its 60-minute deadline passes.

    The current event time is the latest ``changed_at`` across the feed, so a ticket can be flagged
    without receiving another update. A late update corrects or retracts its ticket's alert.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_sla_breach_alerts")
    feed = open_feed(DeskCatalog(spark, data_dir), "ticket_updates", folder)
    monitor = BreachMonitor(folder)
    writer = build_foreach_batch_writer(
        build_deadline_stream(feed.stream), monitor.apply
    )
    run_streams(feed, folder, every, breach_alerts=writer)
    return monitor.alerts.read()
