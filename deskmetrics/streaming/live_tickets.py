"""Streaming jobs for ticket enrichment, daily metrics and sliding-window SLA compliance.

Agents and members are static tables. If they are too large to broadcast, the joins salt the hot
keys found in the files available at startup. Restart the job to pick up new hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window, year

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.functions.measures import resolution_seconds, sla_counts, sla_met
from deskmetrics.functions.ratios import percent, rounded_percent, rounded_ratio
from deskmetrics.operators.joins import SkewProfile
from deskmetrics.operators.tickets import with_agent, with_member
from deskmetrics.plans.dashboard.wide_table import with_sla_measures
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import read_with_schema_of
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable, partition_by_period
from deskmetrics.streaming.feeds import Feed, deduplicate_stream, open_feed
from deskmetrics.streaming.runs import (
    run_streams,
    build_parquet_writer,
    build_upsert_writer,
)

_ID_COLUMNS = ("ticket_id", "member_id", "agent_id")


def enriched_tickets(
    feed: Feed, agents: DataFrame, members: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate the ticket stream and add SLA measures and agent and member attributes."""
    df = with_sla_measures(deduplicate_stream(feed.stream, "ticket_id", forget_after))
    skew_profile = SkewProfile(feed.so_far, ["agent_id"], ["member_id"])
    df = with_agent(df, agents, "team", "location", skew_from=skew_profile)
    df = with_member(df, members, "age", "gender", "state", skew_from=skew_profile)
    return df.select(
        *_ID_COLUMNS, *(name for name in df.columns if name not in _ID_COLUMNS)
    )


def aggregate_daily_metrics(feed: Feed, forget_after: str | None = None) -> DataFrame:
    """Aggregate ticket volume, mean resolution time and SLA compliance by creation date."""
    df = feed.stream.select(
        "ticket_id",
        to_calendar_date("created_at").alias("date"),
        resolution_seconds(),
        sla_met(),
    )
    return (
        deduplicate_stream(df, "ticket_id", forget_after)
        .groupBy("date")
        .agg(
            count("*").alias("total_tickets"),
            rounded_ratio(F.sum("seconds"), count("seconds") * 60).alias(
                "avg_resolution_time"
            ),
            rounded_percent(F.sum("sla_met"), count("*")).alias("sla_compliance_pct"),
        )
    )


def aggregate_team_windows(
    feed: Feed,
    agents: DataFrame,
    length: str = "4 hours",
    slide: str = "1 hour",
    forget_after: str | None = None,
) -> DataFrame:
    """Aggregate SLA compliance per team over sliding windows of ticket creation time."""
    df = feed.stream.select("ticket_id", "agent_id", "created_at", sla_met())
    df = deduplicate_stream(df, "ticket_id", forget_after)
    return (
        with_agent(df, agents, "team", skew_from=feed.so_far)
        .groupBy("team", window("created_at", length, slide))
        .agg(*sla_counts())
        .select(
            "team",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "tickets",
            "sla_met_count",
            percent("sla_met_count", "tickets").alias("sla_pct"),
        )
    )


def stream_ticket_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Enrich tickets as they arrive, and append each exactly once to a table."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_ticket_enrichment")
    feed = open_feed(catalog, "support_tickets", folder)
    enriched_df = enriched_tickets(feed, catalog.agents, catalog.members, forget_after)
    table_path = folder / "enriched_tickets"
    run_streams(
        feed,
        folder,
        every,
        enriched_tickets=build_parquet_writer(enriched_df, table_path),
    )
    return read_with_schema_of(enriched_df, table_path)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Upsert daily metrics as tickets arrive, updating past dates for late-arriving rows."""
    folder = resolve_output_folder(spark, output_dir, "stream_daily_metrics")
    feed = open_feed(DeskCatalog(spark, data_dir), "support_tickets", folder)
    daily_df = aggregate_daily_metrics(feed, forget_after)
    table = VersionedTable(folder / "live_daily_metrics", daily_df.schema, year("date"))
    run_streams(
        feed,
        folder,
        every,
        live_daily_metrics=build_upsert_writer(daily_df, table, ["date"]),
    )
    return table.read()


def stream_team_sla_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Monitor each team's SLA compliance over four-hour windows that slide by one hour."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_team_sla_windows")
    feed = open_feed(catalog, "support_tickets", folder)
    windows_df = aggregate_team_windows(feed, catalog.agents, forget_after=forget_after)
    table = VersionedTable(
        folder / "team_windows",
        windows_df.schema,
        partition_by_period("window_start", 91),
    )
    writer = build_upsert_writer(windows_df, table, ["team", "window_start"])
    run_streams(feed, folder, every, team_windows=writer)
    return table.read()
