"""Consistency checks for the ticket change feed and the agent move log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from deskmetrics.functions.text import matching_condition_names, parse_date
from deskmetrics.operators.joins import lookup, prefilter_lookup_table
from deskmetrics.operators.ordered import previous, scan_in_order
from deskmetrics.operators.tickets import CHANGE_ORDER
from deskmetrics.sources.schemas import TICKET_COLUMNS
from deskmetrics.sources.tables import DeskCatalog


def find_inconsistent_updates(updates: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the distinct updates inconsistent with the prior state, with their ``problems``.

    The prior state is the ticket's previous update, or the snapshot row for its first update.
    """
    row_image = struct(*TICKET_COLUMNS[1:]).alias("image")
    changes = updates.select(
        "ticket_id", *CHANGE_ORDER, "op", "received_at", row_image
    ).distinct()
    changes = scan_in_order(
        changes, ["ticket_id"], CHANGE_ORDER, before=previous(struct("op", "image"))
    )
    snapshot = (
        prefilter_lookup_table(tickets, updates, ["ticket_id"])
        .select(
            "ticket_id",
            struct(lit("snapshot").alias("op"), row_image).alias("snapshot"),
        )
        .distinct()
    )
    op = col("op")
    prior_state = coalesce("before", "snapshot")
    checks = {
        "missing_insert": prior_state.isNull() & (op != "insert"),
        "repeated_insert": (op == "insert") & (prior_state["op"] != "delete"),
        "after_delete": (op != "insert") & (prior_state["op"] == "delete"),
        "no_change": (op == "update") & (col("image") == prior_state["image"]),
        "opening_moved": col("image.created_at") != prior_state["image"]["created_at"],
        "received_early": col("received_at") < col("changed_at"),
    }
    return (
        lookup(changes, snapshot, ["ticket_id"], skew_from=updates)
        .select(
            "update_id",
            "ticket_id",
            "op",
            matching_condition_names(checks).alias("problems"),
        )
        .filter("problems != ''")
    )


def find_roster_mismatches(
    agents: DataFrame, moves: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return agents whose roster, move log and ticket records disagree, with their ``problems``."""
    latest_move = F.max(struct("effective_at", "move_id", "team", "location"))
    latest_moves = moves.groupBy("agent_id").agg(latest_move.alias("logged"))
    first_tickets = (
        tickets.filter("agent_id IS NOT NULL")
        .groupBy("agent_id")
        .agg(F.min("created_at").alias("first_ticket_at"))
    )
    on_roster = col("on_roster").isNotNull()
    in_log = col("logged").isNotNull()
    checks = {
        "not_on_roster": ~on_roster,
        "not_in_log": ~in_log,
        **{
            f"{name}_differs": on_roster
            & in_log
            & ~col(name).eqNullSafe(col("logged")[name])
            for name in ("team", "location")
        },
        "worked_before_hire": col("first_ticket_at").cast("date")
        < parse_date("hire_date"),
    }
    return (
        agents.withColumn("on_roster", lit(True))
        .join(latest_moves.join(first_tickets, "agent_id", "full"), "agent_id", "full")
        .select(
            "agent_id",
            matching_condition_names(checks).alias("problems"),
            "team",
            col("logged.team").alias("logged_team"),
            "location",
            col("logged.location").alias("logged_location"),
            "hire_date",
            "first_ticket_at",
        )
        .filter("problems != ''")
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List updates that indicate a faulty producer, such as changes with no preceding insert."""
    catalog = DeskCatalog(spark, data_dir)
    return find_inconsistent_updates(catalog.updates, catalog.tickets)


def roster_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List agents whose roster entry is inconsistent with the move log or with their tickets."""
    catalog = DeskCatalog(spark, data_dir)
    return find_roster_mismatches(catalog.agents, catalog.moves, catalog.tickets)
