"""Audit the wide table for dropped surveys and double-counted tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, when

from deskmetrics.functions.measures import sla_met
from deskmetrics.functions.ratios import percent
from deskmetrics.operators.joins import lookup
from deskmetrics.operators.tickets import join_survey_totals, with_agent
from deskmetrics.sources.schemas import SURVEY_KEY
from deskmetrics.sources.tables import DeskCatalog


def audit_survey_matches(surveys: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each unmatched or duplicated survey key with its most severe ``problem``."""
    survey_stats = surveys.groupBy(*SURVEY_KEY).agg(
        count("*").alias("survey_rows"),
        (F.min("csat_rating") != F.max("csat_rating")).alias("ratings_differ"),
    )
    ticket_members = tickets.groupBy("ticket_id").agg(
        first("member_id").alias("ticket_member_id"), lit(True).alias("ticket_exists")
    )
    survey_member = col("member_id")
    ticket_member = col("ticket_member_id")
    problem = (
        when(col("ticket_exists").isNull(), "no_ticket")
        .when(survey_member.isNull() | ticket_member.isNull(), "no_member")
        .when(survey_member != ticket_member, "wrong_member")
        .when(col("ratings_differ"), "conflicting")
        .when(col("survey_rows") > 1, "repeated")
    )
    return (
        lookup(survey_stats, ticket_members, ["ticket_id"], skew_from=surveys)
        .select(
            *SURVEY_KEY, problem.alias("problem"), "survey_rows", "ticket_member_id"
        )
        .filter("problem IS NOT NULL")
    )


def compute_inflation_by_team(
    tickets: DataFrame, agents: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Compare each team's deduplicated ticket count and SLA compliance with the reported values."""
    enriched = with_agent(
        join_survey_totals(tickets, surveys), agents, "team", skew_from=tickets
    )
    copies, within_sla = col("copies"), sla_met()
    reported_rows = copies * coalesce("survey_rows", lit(1))
    return enriched.groupBy("team").agg(
        count("*").alias("tickets"),
        F.sum(reported_rows).alias("reported_tickets"),
        F.sum(copies - 1).alias("extra_from_tickets"),
        F.sum(reported_rows - copies).alias("extra_from_surveys"),
        percent(F.sum(within_sla), count("*")).alias("sla_pct"),
        percent(F.sum(reported_rows * within_sla), F.sum(reported_rows)).alias(
            "reported_sla_pct"
        ),
    )


def survey_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surveys that the wide table drops or double-counts, with the reason."""
    catalog = DeskCatalog(spark, data_dir)
    return audit_survey_matches(catalog.surveys, catalog.tickets)


def report_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much duplicate tickets and surveys inflate each team's reported metrics."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_inflation_by_team(catalog.tickets, catalog.agents, catalog.surveys)
