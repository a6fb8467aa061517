"""Atomically replace the published wide table without interrupting dashboard reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from deskmetrics.functions.clock import month_start
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.plans.dashboard.wide_table import (
    DATABASE,
    WIDE_TABLE,
    resolve_database_location,
    save_wide_table,
    denormalize_tickets,
)
from deskmetrics.plans.maintenance.changes import updated_tickets
from deskmetrics.sources.catalog import StagedTable, read_published
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def compute_monthly_totals(wide_df: DataFrame) -> DataFrame:
    """Count rows, distinct tickets and rows populated by each source per creation month."""
    by_month = wide_df.groupBy(month_start("created_at").alias("month"))
    # Run the distinct count separately, or all the other counts would be shuffled once per ticket.
    ticket_counts = by_month.agg(count_distinct("ticket_id").alias("tickets"))
    row_counts = by_month.agg(
        count("*").alias("row_count"),
        count("closed_at").alias("closed_rows"),
        count("csat_rating").alias("rated_rows"),
        count("team").alias("team_rows"),
        count("age").alias("age_rows"),
    )
    return join_null_safe(row_counts, ticket_counts, ["month"], "inner").select(
        "month",
        "row_count",
        "tickets",
        "closed_rows",
        "rated_rows",
        "team_rows",
        "age_rows",
    )


def wide_table_atomic_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Atomically swap the published wide table from the snapshot to the updated tickets.

    Returns the monthly totals visible to readers ``before`` the refresh, once the new rows are
    ``staged``, and ``after`` the swap. The first two are identical.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_database_location(spark, output_dir, database)

    def capture_published_totals(stage: str) -> DataFrame:
        totals = compute_monthly_totals(read_published(spark, database, WIDE_TABLE))
        return materialize(totals.select(lit(stage).alias("stage"), "*"))

    save_wide_table(catalog, database, folder)
    before_totals = capture_published_totals("before")
    tickets = updated_tickets(catalog.tickets, catalog.updates)
    wide_df = denormalize_tickets(
        tickets, catalog.agents, catalog.members, catalog.surveys
    )
    staged_table = StagedTable.write(wide_df, folder / WIDE_TABLE)
    staged_totals = capture_published_totals("staged")
    staged_table.publish(database, WIDE_TABLE)
    return before_totals.union(staged_totals).union(capture_published_totals("after"))
