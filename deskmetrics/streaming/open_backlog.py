"""Streaming job that maintains the backlog of open tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deskmetrics.operators.tickets import (
    CHANGE_ORDER,
    deduplicate_tickets,
    get_latest_changes,
    is_open_after_change,
    with_agent,
)
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable
from deskmetrics.streaming.feeds import open_feed
from deskmetrics.streaming.runs import run_streams, build_foreach_batch_writer

_OPEN_TICKET_COLUMNS = ("created_at", "agent_id", "priority")
BACKLOG_SCHEMA = (
    "team string, priority string, open_tickets bigint, unassigned bigint, "
    "oldest_created_at timestamp_ntz"
)


class Backlog:
    """Versioned tables of open tickets and their counts per team and priority.

    Closing a group's oldest ticket requires finding the next oldest, so the aggregates are
    recomputed from the open tickets. The cost of a micro-batch scales with the size of the backlog,
    not the full ticket history.
    """

    def __init__(self, folder: SharedPath, snapshot_df: DataFrame, agents: DataFrame):
        open_df = deduplicate_tickets(
            snapshot_df.filter("closed_at IS NULL"), *_OPEN_TICKET_COLUMNS
        )
        self.agents = agents
        self.open_tickets = VersionedTable(folder / "open_tickets", open_df.schema)
        self.counts = VersionedTable(folder / "open_backlog", BACKLOG_SCHEMA)
        self._publish(open_df, version=0)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update the backlog with the latest state of each ticket changed in a micro-batch."""
        unchanged_df = self.open_tickets.read().join(
            changes_df, "ticket_id", "left_anti"
        )
        upserts_df = changes_df.filter("is_open").select(*unchanged_df.columns)
        self._publish(unchanged_df.unionByName(upserts_df), version=batch_id + 1)

    def _publish(self, open_df: DataFrame, version: int) -> None:
        self.open_tickets.overwrite(open_df, version)
        counts_df = (
            with_agent(self.open_tickets.read(), self.agents, "team")
            .groupBy("team", "priority")
            .agg(
                count("*").alias("open_tickets"),
                count_if(col("agent_id").isNull()).alias("unassigned"),
                F.min("created_at").alias("oldest_created_at"),
            )
        )
        self.counts.overwrite(counts_df, version)


def stream_open_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain open ticket counts per team and priority, starting from the snapshot.

    The state store holds each ticket's latest change, so older out-of-order changes have no effect.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_open_backlog")
    backlog = Backlog(folder, catalog.tickets, catalog.agents)
    feed = open_feed(catalog, "ticket_updates", folder)
    changes_df = get_latest_changes(
        feed.stream.select(
            "ticket_id", *CHANGE_ORDER, *_OPEN_TICKET_COLUMNS, is_open_after_change()
        )
    )
    run_streams(
        feed,
        folder,
        every,
        open_backlog=build_foreach_batch_writer(changes_df, backlog.apply),
    )
    return backlog.counts.read()
