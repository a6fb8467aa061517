"""Resumable backfill of the wide table into monthly partitions."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_distinct, lit

from deskmetrics.functions.clock import month_start
from deskmetrics.plans.dashboard.wide_table import denormalize_tickets
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.sinks import read_with_schema_of
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable

MANIFEST_SCHEMA = (
    "month date, row_count bigint, tickets bigint, sla_met_count bigint, "
    "rated_rows bigint, team_rows bigint, age_rows bigint"
)


def overwrite_month_partitions(
    catalog: DeskCatalog, history_path: SharedPath, months: Sequence[date]
) -> DataFrame:
    """Overwrite only the partitions for ``months`` and return the written rows."""
    created_at = col("created_at")
    # The range predicate enables Parquet data skipping; the month list then selects the exact rows.
    start = lit(min(months))
    end = add_months(lit(max(months)), 1)
    tickets = catalog.tickets.filter(
        (created_at >= start.cast("timestamp_ntz"))
        & (created_at < end.cast("timestamp_ntz"))
        & month_start(created_at).isin(*months)
    )
    wide_df = denormalize_tickets(
        tickets, catalog.agents, catalog.members, catalog.surveys
    )
    wide_df = wide_df.withColumn("month", month_start(created_at))
    writer = wide_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(str(history_path))
    return read_with_schema_of(wide_df, history_path).filter(col("month").isin(*months))


def build_manifest_entries(written_df: DataFrame) -> DataFrame:
    """Build one manifest entry per written month."""
    return written_df.groupBy("month").agg(
        count("*").alias("row_count"),
        count_distinct("ticket_id").alias("tickets"),
        F.sum("sla_met").alias("sla_met_count"),
        count("csat_rating").alias("rated_rows"),
        count("team").alias("team_rows"),
        count("age").alias("age_rows"),
    )


def wide_table_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_step: int = 6,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill the wide table, partitioned by month, and return the manifest.

    A month is complete once it is in the manifest. A restart skips completed months and rewrites
    the rest. Months in ``redo``, identified by their first day, are removed from the manifest first.

    Surveys and members have no date to filter on, so every batch scans them in full. A larger
    ``months_per_step`` means fewer full scans, but more lost work if the job is interrupted.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "wide_table_backfill")
    manifest = VersionedTable(folder / "wide_history_manifest", MANIFEST_SCHEMA)
    if redo:
        manifest.overwrite(manifest.read().filter(~col("month").isin(*redo)))

    months = catalog.tickets.select(month_start("created_at").alias("month")).distinct()
    pending_months = sorted(
        month for (month,) in months.join(manifest.read(), "month", "anti").collect()
    )
    for offset in range(0, len(pending_months), months_per_step):
        batch = pending_months[offset : offset + months_per_step]
        manifest.append(
            build_manifest_entries(
                overwrite_month_partitions(catalog, folder / "wide_history", batch)
            )
        )
    return manifest.read()
