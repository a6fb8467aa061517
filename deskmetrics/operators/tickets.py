"""Common ticket preparation: deduplication and joins to agents, members and surveys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct

from deskmetrics.functions.measures import has_valid_rating
from deskmetrics.operators.joins import SkewSource, lookup
from deskmetrics.sources.schemas import SURVEY_KEY

# Orders a ticket's changes by event time, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "update_id")


def deduplicate_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ticket, with ``ticket_id`` and ``columns``.

    Rows with the same id are exact duplicates, so the projection can be applied first. Only the
    selected columns are shuffled, after map-side deduplication.
    """
    return tickets.select("ticket_id", *columns).distinct()


def get_assigned_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply :func:`deduplicate_tickets` to tickets that have an agent, keeping ``agent_id``."""
    return deduplicate_tickets(
        tickets.filter("agent_id IS NOT NULL"), "agent_id", *columns
    )


def get_member_tickets(tickets: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply :func:`deduplicate_tickets` to tickets that have a member, keeping ``member_id``."""
    return deduplicate_tickets(
        tickets.filter("member_id IS NOT NULL"), "member_id", *columns
    )


def with_agent(
    df: DataFrame,
    agents: DataFrame,
    *columns: Column | str,
    skew_from: SkewSource = None
) -> DataFrame:
    """Add ``columns`` from ``agents``, null where ``agent_id`` is null or unmatched."""
    return lookup(df, agents.select("agent_id", *columns), ["agent_id"], skew_from)


def with_member(
    df: DataFrame,
    members: DataFrame,
    *columns: Column | str,
    skew_from: SkewSource = None
) -> DataFrame:
    """Add ``columns`` from ``members``, null where ``member_id`` is null or unmatched."""
    return lookup(df, members.select("member_id", *columns), ["member_id"], skew_from)


def get_tickets_with_team(
    tickets: DataFrame, agents: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per ticket, with ``columns`` and its agent's current ``team``."""
    deduplicated = deduplicate_tickets(tickets, "agent_id", *columns)
    return with_agent(deduplicated, agents, "team", skew_from=tickets)


def aggregate_surveys(surveys: DataFrame) -> DataFrame:
    """Compute ``survey_rows``, non-null ``ratings`` and ``rating_sum`` per ticket and member."""
    return surveys.groupBy(*SURVEY_KEY).agg(
        count("*").alias("survey_rows"),
        count("csat_rating").alias("ratings"),
        F.sum("csat_rating").alias("rating_sum"),
    )


def deduplicate_by_survey_key(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets by the survey key, recording each ticket's row count in ``copies``.

    The result is co-partitioned with the aggregated surveys, so the join needs no extra shuffle.
    """
    first_values = [
        first(name).alias(name) for name in tickets.columns if name not in SURVEY_KEY
    ]
    return tickets.groupBy(*SURVEY_KEY).agg(count("*").alias("copies"), *first_values)


def join_survey_totals(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per ticket with ``copies`` and the totals from :func:`aggregate_surveys`.

    The totals are null for tickets with no survey response.
    """
    return deduplicate_by_survey_key(tickets).join(
        aggregate_surveys(surveys), list(SURVEY_KEY), "left"
    )


def get_rated_tickets(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return one row per ticket that has valid ratings, totalled by :func:`aggregate_surveys`."""
    valid_totals = aggregate_surveys(surveys.filter(has_valid_rating()))
    return deduplicate_by_survey_key(tickets).join(valid_totals, list(SURVEY_KEY))


def is_delete() -> Column:
    """Check whether a change feed row deletes its ticket."""
    return col("op") == "delete"


def is_open_after_change() -> Column:
    """Check whether a change feed row leaves its ticket open, regardless of the status column."""
    return (col("closed_at").isNull() & ~is_delete()).alias("is_open")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``.

    Partial aggregation reduces a hot key's rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(struct(*order_by, *value_cols))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each ticket."""
    return get_latest_per_key(updates, ["ticket_id"], CHANGE_ORDER)
