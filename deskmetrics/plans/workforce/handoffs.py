"""Ticket hand-offs and status transitions, derived from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lower, struct, trim, when

from deskmetrics.functions.clock import seconds_between
from deskmetrics.functions.measures import resolution_minutes, sla_met
from deskmetrics.functions.ratios import percent
from deskmetrics.operators.graph import page_rank
from deskmetrics.operators.ordered import previous, scan_in_order
from deskmetrics.operators.tickets import CHANGE_ORDER, is_delete, get_latest_changes
from deskmetrics.sources.tables import DeskCatalog


def _deduplicate_changes(updates: DataFrame, *columns: Column | str) -> DataFrame:
    return (
        updates.filter(~is_delete())
        .select("ticket_id", *CHANGE_ORDER, *columns)
        .distinct()
    )


def summarise_lifecycles(updates: DataFrame) -> DataFrame:
    """Summarise each ticket's updates, hand-offs, reopenings, and seconds spent open and pending.

    The time between two updates is attributed to the status set by the earlier one.
    """
    changes = _deduplicate_changes(
        updates,
        "agent_id",
        col("closed_at").isNotNull().alias("is_closed"),
        lower(trim("status")).alias("status"),
    )
    transitions = scan_in_order(
        changes,
        ["ticket_id"],
        CHANGE_ORDER,
        last_agent=previous("agent_id"),
        before=previous(struct("changed_at", "is_closed", "status")),
    )

    def seconds_in_status(status: str) -> Column:
        duration = seconds_between("before.changed_at", "changed_at")
        return F.sum(when(col("before.status") == status, duration).otherwise(0)).cast(
            "double"
        )

    return transitions.groupBy("ticket_id").agg(
        count("*").alias("updates"),
        count_if(col("agent_id") != col("last_agent")).alias("handoffs"),
        count_if(col("before.is_closed") & ~col("is_closed")).alias("reopenings"),
        seconds_in_status("open").alias("open_seconds"),
        seconds_in_status("pending").alias("pending_seconds"),
    )


def count_handoffs(updates: DataFrame) -> DataFrame:
    """Count hand-offs between agents as an edge list of ``source``, ``target`` and ``weight``."""
    changes = _deduplicate_changes(updates.filter("agent_id IS NOT NULL"), "agent_id")
    return (
        scan_in_order(changes, ["ticket_id"], CHANGE_ORDER, source=previous("agent_id"))
        .filter("source != agent_id")
        .groupBy("source", col("agent_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_handoff_pagerank(updates: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each agent's PageRank in the hand-off graph."""
    return page_rank(count_handoffs(updates), iterations).withColumnsRenamed(
        {"node": "agent_id", "weight_out": "handed_out", "weight_in": "handed_in"}
    )


def compute_metrics_by_handoffs(updates: DataFrame) -> DataFrame:
    """Compute resolution time and compliance of the feed's closed tickets by hand-off count."""
    outcomes = updates.select(
        "ticket_id", *CHANGE_ORDER, "op", resolution_minutes(), sla_met()
    )
    closed_tickets = get_latest_changes(outcomes).filter(~is_delete()).dropna()
    return (
        summarise_lifecycles(updates)
        .join(closed_tickets, "ticket_id")
        .groupBy("handoffs")
        .agg(
            count("*").alias("tickets"),
            avg("resolution_time_min").alias("avg_resolution"),
            percent(F.sum("sla_met"), count("*")).alias("sla_pct"),
            percent(count_if(col("reopenings") > 0), count("*")).alias("reopened_pct"),
        )
    )


def ticket_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticket's hand-offs, reopenings and time spent open or pending."""
    return summarise_lifecycles(DeskCatalog(spark, data_dir).updates)


def handoff_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution time, compliance and reopen rate by number of hand-offs."""
    return compute_metrics_by_handoffs(DeskCatalog(spark, data_dir).updates)


def agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents by centrality in the hand-off graph to identify potential bottlenecks."""
    return compute_handoff_pagerank(DeskCatalog(spark, data_dir).updates)
