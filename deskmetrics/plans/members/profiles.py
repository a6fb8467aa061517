"""Member service profiles and cohort contact rates.

Tickets are pre-aggregated per member before the join to the member table, so a high-volume account
contributes only one row, or one per month, and does not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, struct, when

from deskmetrics.functions.clock import month_start
from deskmetrics.functions.measures import sla_met
from deskmetrics.functions.ratios import percent, ratio, sum_columns
from deskmetrics.functions.text import parse_date
from deskmetrics.operators.tickets import get_member_tickets, join_survey_totals
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog


def build_service_profiles(
    members: DataFrame, tickets: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Build one service profile per member, including members with no tickets."""
    by_channel = (
        join_survey_totals(tickets, surveys)
        .groupBy("member_id", "channel")
        .agg(
            count("*").alias("tickets"),
            F.sum(1 - sla_met()).alias("sla_misses"),
            F.min("created_at").alias("first_contact"),
            F.max(struct("created_at", "ticket_id", "agent_id")).alias("latest"),
            *sum_columns("ratings", "rating_sum"),
        )
    )
    usage_sort_key = when(
        col("channel").isNotNull(), struct(-col("tickets"), "channel")
    )
    by_member = by_channel.groupBy("member_id").agg(
        *sum_columns("tickets", "sla_misses"),
        F.min("first_contact").alias("first_contact"),
        F.max("latest")["created_at"].alias("last_contact"),
        F.min(usage_sort_key)["channel"].alias("usual_channel"),
        F.max("latest")["agent_id"].alias("last_agent_id"),
        ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_csat"),
    )
    profiles = members.select("member_id").join(by_member, "member_id", "left")
    return profiles.fillna(0, ["tickets", "sla_misses"])


def count_cohort_contacts(members: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count members who opened tickets, by cohort month and months since joining."""
    cohorts = members.select(
        "member_id", month_start(parse_date("join_date")).alias("cohort_month")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    months_since_join = months_between("month", "cohort_month").cast("int")
    return (
        get_member_tickets(tickets, month_start("created_at").alias("month"))
        .groupBy("member_id", "month")
        .agg(count("*").alias("tickets"))
        .join(cohorts, "member_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", months_since_join.alias("months_since_join"))
        .agg(count("*").alias("active_members"), *sum_columns("tickets"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since_join",
            "cohort_size",
            "active_members",
            "tickets",
        )
        .withColumn("active_pct", percent("active_members", "cohort_size"))
    )


def member_service_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each member's contact history, SLA misses, CSAT, most-used channel and last agent."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "member_service_profile")
    profiles = build_service_profiles(catalog.members, catalog.tickets, catalog.surveys)
    return overwrite_table(profiles, folder, "member_profiles")


def member_cohort_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that contacts support per month of membership."""
    catalog = DeskCatalog(spark, data_dir)
    return count_cohort_contacts(catalog.members, catalog.tickets)
