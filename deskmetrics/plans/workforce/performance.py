"""Agent SLA performance comparisons and ticket sampling for quality review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    row_number,
    struct,
)

from deskmetrics.functions.clock import to_calendar_date, month_start
from deskmetrics.functions.draws import DEFAULT_SEED, random_bits
from deskmetrics.functions.measures import resolution_seconds, sla_counts, sla_met
from deskmetrics.functions.ratios import percent, ratio, sum_columns
from deskmetrics.functions.text import parse_date
from deskmetrics.operators.joins import lookup_null_safe
from deskmetrics.operators.ordered import scan_in_order, total_after
from deskmetrics.operators.tickets import get_assigned_tickets, with_agent
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def compare_to_peers(tickets: DataFrame) -> DataFrame:
    """Compare each agent's SLA results with those of other agents in the same ticket stratum.

    Tickets are stratified by channel, priority and month. Single-agent strata are excluded.
    """
    stratum_keys = ["channel", "priority", "month"]
    month = month_start("created_at").alias("month")
    assigned_tickets = get_assigned_tickets(
        tickets, "channel", "priority", month, sla_met()
    )
    agent_totals = materialize(
        assigned_tickets.groupBy("agent_id", *stratum_keys).agg(*sla_counts())
    )
    stratum_totals = agent_totals.groupBy(*stratum_keys).agg(
        F.sum("tickets").alias("all_tickets"), F.sum("sla_met_count").alias("all_met")
    )
    peer_tickets = col("all_tickets") - col("tickets")
    peer_rate = ratio(col("all_met") - col("sla_met_count"), peer_tickets)
    return (
        lookup_null_safe(agent_totals, stratum_totals, stratum_keys)
        .filter(peer_tickets > 0)
        .withColumn("expected_met", col("tickets") * peer_rate)
        .groupBy("agent_id")
        .agg(*sum_columns("tickets", "sla_met_count", "expected_met"))
        .withColumn("performance_ratio", ratio("sla_met_count", "expected_met"))
    )


def get_top_agents(
    tickets: DataFrame, agents: DataFrame, top_n: int = 3, min_tickets: int = 10
) -> DataFrame:
    """Return the ``top_n`` agents per team and month by compliance, then volume, then id."""
    eligible_agents = (
        get_assigned_tickets(
            tickets, month_start("created_at").alias("month"), sla_met()
        )
        .groupBy("agent_id", "month")
        .agg(*sla_counts())
        .filter(col("tickets") >= min_tickets)
        .withColumn("sla_pct", percent("sla_met_count", "tickets"))
    )
    # Spark pushes the row_number limit down into each task, so a large team is reduced to a few
    # candidates per task before the shuffle.
    rank_window = Window.partitionBy("team", "month").orderBy(
        desc("sla_pct"), desc("tickets"), "agent_id"
    )
    return (
        eligible_agents.join(agents.filter("team IS NOT NULL"), "agent_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumnRenamed("name", "agent_name")
        .select(
            "team", "month", "place", "agent_id", "agent_name", "tickets", "sla_pct"
        )
    )


def compute_metrics_by_tenure(
    tickets: DataFrame, agents: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compute resolution time and compliance by agent tenure, in whole periods since hire date."""
    assigned_tickets = get_assigned_tickets(
        tickets,
        to_calendar_date("created_at").alias("day"),
        resolution_seconds(),
        sla_met(),
    )
    period = floor(datediff("day", "hired") / period_days).cast("int")
    return (
        with_agent(
            assigned_tickets,
            agents,
            parse_date("hire_date").alias("hired"),
            skew_from=tickets,
        )
        .filter("hired <= day")
        .groupBy(period.alias("tenure_period"))
        .agg(
            count_distinct("agent_id").alias("agent_count"),
            count("*").alias("tickets"),
            ratio(F.sum("seconds"), count("seconds") * 60).alias("avg_resolution"),
            percent(F.sum("sla_met"), count("*")).alias("sla_pct"),
        )
    )


def find_breach_streaks(tickets: DataFrame, min_length: int = 5) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive SLA breaches per agent.

    Uses gaps-and-islands grouping: all breaches in a streak are followed by the same number of
    tickets that met the SLA. That number is 0 for an ongoing streak.
    """
    assigned_tickets = get_assigned_tickets(tickets, "created_at", sla_met())
    sort_keys = ["created_at", "ticket_id"]
    return (
        scan_in_order(
            assigned_tickets, ["agent_id"], sort_keys, met_later=total_after("sla_met")
        )
        .filter("sla_met = 0")
        .groupBy("agent_id", "met_later")
        .agg(
            F.min(struct(*sort_keys))["ticket_id"].alias("first_ticket_id"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("tickets"),
        )
        .filter(col("tickets") >= min_length)
        .withColumn("ongoing", col("met_later") == 0)
        .drop("met_later")
    )


def sample_tickets_for_review(
    tickets: DataFrame, sample_size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select a reproducible random sample of ``sample_size`` closed tickets per agent and month."""
    stratum_keys = ["agent_id", "month"]
    closed_tickets = tickets.filter("closed_at IS NOT NULL")
    eligible = get_assigned_tickets(
        closed_tickets, month_start("created_at").alias("month")
    )
    sampling_window = Window.partitionBy(*stratum_keys).orderBy(
        random_bits("ticket_id", "review", seed), "ticket_id"
    )
    # Count outside the window so Spark can apply the row_number limit per task before the shuffle.
    sampled = eligible.withColumn("slot", row_number().over(sampling_window)).filter(
        col("slot") <= sample_size
    )
    stratum_sizes = eligible.groupBy(*stratum_keys).agg(count("*").alias("eligible"))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "slot", "ticket_id", "eligible"
    )


def case_mix_adjusted_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's SLA performance relative to peers, adjusted for case mix."""
    return compare_to_peers(DeskCatalog(spark, data_dir).tickets)


def top_agents_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three agents per team and month by SLA compliance."""
    catalog = DeskCatalog(spark, data_dir)
    return get_top_agents(catalog.tickets, catalog.agents)


def agent_tenure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution time and compliance by agent tenure."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_metrics_by_tenure(catalog.tickets, catalog.agents)


def sla_miss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive SLA breaches per agent."""
    return find_breach_streaks(DeskCatalog(spark, data_dir).tickets)


def quality_review_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample three closed tickets per agent and month for quality review."""
    return sample_tickets_for_review(DeskCatalog(spark, data_dir).tickets, seed=seed)
