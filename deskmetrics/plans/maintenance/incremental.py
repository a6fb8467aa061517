"""Apply ticket changes incrementally to the saved wide table and the daily counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, year

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.functions.measures import sla_met
from deskmetrics.functions.ratios import sum_columns
from deskmetrics.operators.bloom import possible_hits
from deskmetrics.operators.joins import semi_join, prefilter_lookup_table
from deskmetrics.operators.sizing import is_small
from deskmetrics.operators.tickets import (
    CHANGE_ORDER,
    deduplicate_tickets,
    is_delete,
    get_latest_changes,
)
from deskmetrics.plans.dashboard.wide_table import (
    WIDE_COLUMNS,
    WIDE_SCHEMA,
    denormalize_tickets,
)
from deskmetrics.plans.maintenance.upserts import (
    with_initial_feed_position,
    filter_unapplied_changes,
)
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.schemas import TICKET_COLUMNS
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable

DAILY_COUNT_COLUMNS = ("tickets", "closed", "sla_met")

# The wide schema plus each row's change feed position. A deleted ticket keeps one tombstone row.
TRACKED_WIDE_SCHEMA = (
    f"{WIDE_SCHEMA}, changed_at timestamp_ntz, update_id bigint, deleted boolean"
)


def denormalize_ticket_subset(
    tickets: DataFrame, agents: DataFrame, members: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Denormalize already materialized ``tickets`` and materialize the result.

    If the subset is small, no large table is shuffled.
    """
    members = prefilter_lookup_table(members, tickets, ["member_id"])
    surveys = prefilter_lookup_table(surveys, tickets, ["ticket_id"])
    if not is_small(tickets.select("ticket_id")):
        surveys = materialize(possible_hits(surveys, tickets, ["ticket_id"]))
    return materialize(denormalize_tickets(tickets, agents, members, surveys))


def refresh_wide_table(
    table: PatchedTable,
    updates: DataFrame,
    agents: DataFrame,
    members: DataFrame,
    surveys: DataFrame,
) -> None:
    """Upsert wide table rows for tickets with unapplied changes in ``updates``.

    Only those tickets are rejoined and written. Batches may arrive out of order or be replayed.
    """
    changes = filter_unapplied_changes(get_latest_changes(updates), table, CHANGE_ORDER)
    if changes.isEmpty():
        return
    changes = changes.select(
        *TICKET_COLUMNS, *CHANGE_ORDER, is_delete().alias("deleted")
    )
    upserts = denormalize_ticket_subset(
        changes.filter("NOT deleted"), agents, members, surveys
    )
    tombstones = changes.filter("deleted").select("ticket_id", *CHANGE_ORDER, "deleted")
    table.patch(upserts.unionByName(tombstones, allowMissingColumns=True))


def daily_counts(tickets: DataFrame) -> DataFrame:
    """Count distinct tickets, closed tickets and tickets that met the SLA per creation date."""
    is_closed = col("closed_at").isNotNull().cast("int").alias("closed")
    return (
        deduplicate_tickets(
            tickets, to_calendar_date("created_at").alias("date"), is_closed, sla_met()
        )
        .groupBy("date")
        .agg(count("*").alias("tickets"), *sum_columns("closed", "sla_met"))
    )


def restated_days(
    stored_counts: DataFrame, tickets: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the old and new counts for each date changed by ``updates``.

    ``stored_counts`` is the saved output of :func:`daily_counts`. The changed tickets' old
    rows are subtracted and their new rows added, so no date is recomputed in full.
    """
    added_counts = daily_counts(get_latest_changes(updates).filter(~is_delete()))
    removed_counts = daily_counts(semi_join(tickets, updates, ["ticket_id"]))
    deltas = (
        added_counts.unionByName(
            removed_counts.withColumns(
                {name: -col(name) for name in DAILY_COUNT_COLUMNS}
            )
        )
        .groupBy("date")
        .agg(struct(*sum_columns(*DAILY_COUNT_COLUMNS)).alias("difference"))
        .filter(
            greatest(*(F.abs(col("difference")[name]) for name in DAILY_COUNT_COLUMNS))
            > 0
        )
    )

    def build_comparison_columns(name: str) -> list[Column]:
        old_count = coalesce(name, lit(0))
        return [
            old_count.alias(f"old_{name}"),
            (old_count + col("difference")[name]).alias(f"new_{name}"),
        ]

    columns = [
        column
        for name in DAILY_COUNT_COLUMNS
        for column in build_comparison_columns(name)
    ]
    return deltas.join(stored_counts, "date", "left").select("date", *columns)


def wide_table_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the saved wide table from the change feed.

    The table is initialized from the snapshot only if it does not exist yet.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "wide_table_incremental_refresh")
    table = PatchedTable(
        folder / "current_wide_table", TRACKED_WIDE_SCHEMA, ["ticket_id"]
    )
    if table.version < 0:
        wide_df = denormalize_tickets(
            catalog.tickets, catalog.agents, catalog.members, catalog.surveys
        )
        table.overwrite(
            with_initial_feed_position(wide_df, CHANGE_ORDER).withColumn(
                "deleted", lit(False)
            )
        )
    refresh_wide_table(
        table, catalog.updates, catalog.agents, catalog.members, catalog.surveys
    )
    return table.read().filter("NOT deleted").select(*WIDE_COLUMNS)


def daily_metrics_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored daily counts from the change feed and return the old and new values."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "daily_metrics_restatement")
    snapshot_counts = daily_counts(catalog.tickets)
    table = VersionedTable(
        folder / "daily_counts", snapshot_counts.schema, year("date")
    )
    table.overwrite(snapshot_counts)

    restated = restated_days(table.read(), catalog.tickets, catalog.updates)
    restated = overwrite_table(restated, folder, "restated_days")
    new_counts = restated.select(
        "date", *(col(f"new_{c}").alias(c) for c in DAILY_COUNT_COLUMNS)
    )
    table.merge(new_counts.filter("tickets > 0"), ["date"], replacing=new_counts)
    return restated
