"""Ingest the ticket change feed and monitor its lag and redeliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, year

from deskmetrics.functions.clock import to_calendar_date, hour_of, seconds_between
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable
from deskmetrics.streaming.feeds import deduplicate_stream, open_feed
from deskmetrics.streaming.runs import (
    run_streams,
    build_parquet_writer,
    build_upsert_writer,
)

LATE_AFTER_SECONDS = 3600


def _lag_seconds() -> Column:
    return seconds_between("changed_at", "received_at")


def _is_late() -> Column:
    return _lag_seconds() > LATE_AFTER_SECONDS


def hourly_intake(updates_df: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Aggregate unique updates, redeliveries, late updates and maximum lag by hour received."""
    deliveries_df = updates_df.select("update_id", "changed_at", "received_at")
    deduped_df = deduplicate_stream(deliveries_df, "update_id", forget_after)
    is_first = col("is_first")
    return (
        deliveries_df.withColumn("is_first", lit(False))
        .unionByName(deduped_df.withColumn("is_first", lit(True)))
        .groupBy(hour_of("received_at").alias("received_hour"))
        .agg(
            count_if(is_first).alias("updates"),
            (count_if(~is_first) - count_if(is_first)).alias("redeliveries"),
            count_if(is_first & _is_late()).alias("late_updates"),
            F.max(_lag_seconds()).cast("double").alias("max_lag_seconds"),
        )
    )


def stream_update_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Deduplicate updates into on-time and late tables, and report hourly redeliveries and lag.

    Duplicates of an update are either all late or all on time, so the two queries keep state for
    disjoint sets of IDs. The ``hourly_intake`` report table is updated after every micro-batch.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_update_intake")
    feed = open_feed(DeskCatalog(spark, data_dir), "ticket_updates", folder)
    updates_df = feed.stream
    late_df = deduplicate_stream(
        updates_df.filter(_is_late()), "update_id", forget_after
    )
    on_time_df = deduplicate_stream(
        updates_df.filter(~_is_late()), "update_id", forget_after
    )
    on_time_df = on_time_df.withColumn("received_day", to_calendar_date("received_at"))
    hourly_df = hourly_intake(updates_df, forget_after)

    report_table = VersionedTable(
        folder / "hourly_intake", hourly_df.schema, year("received_hour")
    )
    run_streams(
        feed,
        folder,
        every,
        timely_updates=build_parquet_writer(
            on_time_df, folder / "timely_updates"
        ).partitionBy("received_day"),
        late_updates=build_parquet_writer(late_df, folder / "late_updates"),
        hourly_intake=build_upsert_writer(hourly_df, report_table, ["received_hour"]),
    )
    return report_table.read()
