"""Upsert the ticket and survey change feeds into their target tables.

Each target row records the feed position of its last applied change and is only replaced by a later
change. Merges are therefore idempotent and independent of arrival order and batch boundaries. Only
changed rows are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from deskmetrics.operators.joins import prefilter_lookup_table
from deskmetrics.operators.tickets import CHANGE_ORDER, is_delete, get_latest_changes
from deskmetrics.plans.maintenance.changes import ANSWER_ORDER, newest_answers
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.schemas import SURVEY_COLUMNS, SURVEY_KEY, TICKET_COLUMNS
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def with_initial_feed_position(
    snapshot: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Add the feed position columns ``order_cols`` to ``snapshot``, set to null."""
    timestamp_col, sequence_col = order_cols
    return snapshot.withColumns(
        {
            timestamp_col: lit(None).cast("timestamp_ntz"),
            sequence_col: lit(None).cast("bigint"),
        }
    )


def filter_unapplied_changes(
    changes: DataFrame, table: PatchedTable, order_cols: Sequence[str]
) -> DataFrame:
    """Keep the ``changes`` (one per key) newer than the rows in ``table`` by ``order_cols``."""
    position = struct(*order_cols)
    prior_changes = table.entries().filter(col(order_cols[-1]).isNotNull())
    applied = (
        prefilter_lookup_table(prior_changes, changes, table.keys)
        .groupBy(*table.keys)
        .agg(F.max(position).alias("applied"))
    )
    is_newer = col("applied").isNull() | (position > col("applied"))
    return materialize(
        changes.join(applied, table.keys, "left").filter(is_newer).drop("applied")
    )


def _open_or_create_table(
    path: SharedPath,
    snapshot: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> PatchedTable:
    """Open the table at ``path``, creating it from ``snapshot`` if it does not exist."""
    initial_df = with_initial_feed_position(snapshot, order_cols)
    table = PatchedTable(path, initial_df.schema, keys)
    table.overwrite(initial_df, version=0)
    return table


def open_ticket_table(path: SharedPath, tickets: DataFrame) -> PatchedTable:
    """Open the ticket table, creating it from the ``tickets`` snapshot if it does not exist."""
    snapshot = tickets.distinct().withColumn("deleted", lit(False))
    return _open_or_create_table(path, snapshot, ["ticket_id"], CHANGE_ORDER)


def merge_ticket_updates(table: PatchedTable, updates: DataFrame) -> None:
    """Merge one batch of the ticket change feed into ``table``.

    Deleted tickets are kept as tombstones so a late-arriving older update can't restore them.
    """
    changes = get_latest_changes(updates).withColumn("deleted", is_delete())
    table.patch(filter_unapplied_changes(changes, table, CHANGE_ORDER))


def current_tickets(table: PatchedTable) -> DataFrame:
    """Return the non-deleted tickets, each with its ``last_update_id``."""
    current = table.read().filter(~col("deleted"))
    return current.select(*TICKET_COLUMNS, col("update_id").alias("last_update_id"))


def open_survey_table(path: SharedPath, surveys: DataFrame) -> PatchedTable:
    """Open the survey table, creating it from the ``surveys`` snapshot if it does not exist."""
    return _open_or_create_table(path, surveys, SURVEY_KEY, ANSWER_ORDER)


def merge_survey_messages(table: PatchedTable, messages: DataFrame) -> None:
    """Upsert the latest message per survey key, among those with both IDs and a valid rating."""
    table.patch(
        filter_unapplied_changes(
            materialize(newest_answers(messages)), table, ANSWER_ORDER
        )
    )


def split_into_arrival_batches(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal ``received_at`` intervals, earliest first."""
    start, end = feed.agg(F.min("received_at"), F.max("received_at")).first()
    if start is None:
        return []
    batch_dfs, remaining = [], feed
    for i in range(1, batches):
        boundary = lit(str(start + (end - start) * i / batches)).cast("timestamp_ntz")
        batch_dfs.append(remaining.filter(col("received_at") < boundary))
        remaining = feed.filter(col("received_at") >= boundary)
    return [*batch_dfs, remaining]


def ticket_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the ticket table."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "ticket_upsert")
    table = open_ticket_table(folder / "current_tickets", catalog.tickets)
    for batch in split_into_arrival_batches(catalog.updates, batches):
        merge_ticket_updates(table, batch)
    return current_tickets(table)


def survey_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and updated responses into the survey table."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "survey_upsert")
    table = open_survey_table(folder / "current_surveys", catalog.surveys)
    merge_survey_messages(table, catalog.messages)
    return table.read().select(*SURVEY_COLUMNS, "message_id")
