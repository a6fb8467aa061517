"""Propagate agent, member and survey changes to the saved wide table.

Stale rows are detected by comparing the table with the values expected from the change feeds. There
is no separate checkpoint to get out of sync, and no-op changes cause no writes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators.joins import semi_join, join_null_safe
from deskmetrics.plans.dashboard.wide_table import WIDE_SCHEMA, denormalize_tickets
from deskmetrics.plans.maintenance import changes
from deskmetrics.plans.maintenance.incremental import denormalize_ticket_subset
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.schemas import SURVEY_COLUMNS, SURVEY_KEY
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def _find_mismatched_keys(
    actual: DataFrame, expected: DataFrame, key: str
) -> DataFrame:
    return materialize(
        join_null_safe(actual, expected, actual.columns, "left_anti").select(key)
    )


def find_stale_ids(
    wide_df: DataFrame, dimension: DataFrame, change_feed: DataFrame, key: str
) -> DataFrame:
    """Return the IDs in ``change_feed`` whose values in ``wide_df`` differ from ``dimension``.

    IDs missing from the dimension table are expected to have null attributes.
    """
    changed_rows = semi_join(dimension, change_feed, [key], sparse=True)
    expected = change_feed.select(key).distinct().join(changed_rows, key, "left")
    actual = semi_join(
        wide_df.select(*dimension.columns), change_feed, [key], sparse=True
    ).distinct()
    return _find_mismatched_keys(actual, expected, key)


def find_stale_survey_tickets(
    wide_df: DataFrame, tickets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the IDs of tickets whose survey data in ``wide_df`` is stale.

    An up-to-date ticket has only the new response, exactly once per source ticket row.
    """

    def count_matching_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        matched = semi_join(df.select(*columns), responses, SURVEY_KEY, sparse=True)
        return matched.groupBy(*columns).count()

    expected = count_matching_rows(tickets, SURVEY_KEY).join(
        responses, list(SURVEY_KEY)
    )
    return _find_mismatched_keys(
        count_matching_rows(wide_df, SURVEY_COLUMNS), expected, "ticket_id"
    )


def refresh_dimensions(table: PatchedTable, catalog: DeskCatalog) -> None:
    """Rebuild and upsert rows only for tickets whose agent, member or survey response changed."""
    wide_df, tickets = table.read(), catalog.tickets
    agents = changes.moved_agents(catalog.agents, catalog.moves)
    members = changes.updated_members(catalog.members, catalog.member_updates)
    responses = materialize(changes.newest_answers(catalog.messages))
    stale_id_dfs = (
        find_stale_ids(wide_df, agents, catalog.moves, "agent_id"),
        find_stale_ids(wide_df, members, catalog.member_updates, "member_id"),
        find_stale_survey_tickets(wide_df, tickets, responses),
    )
    affected_dfs = (
        semi_join(tickets, ids, ids.columns, sparse=True) for ids in stale_id_dfs
    )
    ticket_ids = materialize(
        reduce(DataFrame.union, affected_dfs).select("ticket_id").distinct()
    )
    if not ticket_ids.isEmpty():
        affected_tickets = materialize(
            semi_join(tickets, ticket_ids, ["ticket_id"], sparse=True)
        )
        surveys = changes.updated_surveys(catalog.surveys, responses)
        table.patch(
            denormalize_ticket_subset(
                affected_tickets, materialize(agents), members, surveys
            )
        )


def wide_table_dimension_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the saved wide table with agent, member and survey changes.

    The table is initialized from the snapshot only if it does not exist yet.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "wide_table_dimension_refresh")
    table = PatchedTable(folder / "refreshed_wide_table", WIDE_SCHEMA, ["ticket_id"])
    if table.version < 0:
        table.overwrite(
            denormalize_tickets(
                catalog.tickets, catalog.agents, catalog.members, catalog.surveys
            )
        )
    refresh_dimensions(table, catalog)
    return table.read()
