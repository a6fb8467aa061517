"""Group linked tickets into cases and trace each ticket to its root ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from deskmetrics.operators.graph import connected_components, find_roots
from deskmetrics.operators.joins import lookup, prefilter_lookup_table
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def group_into_cases(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Label each linked id with its case's id (lowest ticket id), size and earliest open time."""
    labels = connected_components(
        links.select("ticket_id", "parent_ticket_id").toDF("a", "b")
    )
    labels = labels.select(
        col("node").alias("ticket_id"), col("component").alias("case_id")
    )
    creation_times = deduplicate_tickets(
        prefilter_lookup_table(tickets, labels, ["ticket_id"]), "created_at"
    )
    cases = (
        labels.join(creation_times, "ticket_id", "left")
        .groupBy("case_id")
        .agg(count("*").alias("case_size"), F.min("created_at").alias("case_opened_at"))
    )
    return lookup(labels, materialize(cases), ["case_id"]).select(
        "ticket_id", "case_id", "case_size", "case_opened_at"
    )


def get_current_parents(links: DataFrame) -> DataFrame:
    """Return the latest linked ``parent`` of each ticket (``node``), breaking ties by lowest id."""
    link_age = lit("9999-12-31").cast("timestamp_ntz") - col("linked_at")
    latest_link = F.min(struct(link_age, "parent_ticket_id"))
    return (
        links.filter("ticket_id != parent_ticket_id")
        .groupBy(col("ticket_id").alias("node"))
        .agg(latest_link["parent_ticket_id"].alias("parent"))
    )


def find_root_tickets(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find the root ticket and the root's agent for every ticket that has a parent."""
    roots = find_roots(get_current_parents(links))
    root_agents = tickets.select("ticket_id", "agent_id").toDF(
        "root", "origin_agent_id"
    )
    root_agents = prefilter_lookup_table(root_agents, roots, ["root"]).distinct()
    return lookup(roots, root_agents, ["root"]).select(
        col("node").alias("ticket_id"),
        col("root").alias("origin_ticket_id"),
        col("hops").cast("int"),
        "origin_agent_id",
        col("root").isNull().alias("in_cycle"),
    )


def linked_ticket_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked tickets into cases, so that each incident is reported as a single case."""
    catalog = DeskCatalog(spark, data_dir)
    return group_into_cases(catalog.links, catalog.tickets)


def ticket_origin_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every duplicate or follow-up ticket back to its root ticket."""
    catalog = DeskCatalog(spark, data_dir)
    return find_root_tickets(catalog.links, catalog.tickets)
