"""Incidents: cases large enough to indicate an outage rather than a single member's issue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from deskmetrics.functions.measures import has_valid_rating, sla_met
from deskmetrics.functions.ratios import percent, ratio
from deskmetrics.operators.joins import prefilter_lookup_table
from deskmetrics.operators.tickets import join_survey_totals
from deskmetrics.plans.cases.links import group_into_cases
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def compute_case_outcomes(
    cases: DataFrame, tickets: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Compute ticket and member counts, time range, SLA compliance and CSAT per ``case_id``.

    Linked ids that are missing from ``tickets`` are excluded.
    """
    tickets = prefilter_lookup_table(tickets, cases, ["ticket_id"])
    surveys = prefilter_lookup_table(surveys, cases, ["ticket_id"])
    return (
        join_survey_totals(tickets, surveys.filter(has_valid_rating()))
        .join(cases, "ticket_id")
        .groupBy("case_id")
        .agg(
            count("*").alias("tickets"),
            count_distinct("member_id").alias("members"),
            F.min("created_at").alias("first_opened_at"),
            F.max("created_at").alias("last_opened_at"),
            count_if(col("closed_at").isNull()).alias("still_open"),
            percent(F.sum(sla_met()), count("*")).alias("sla_pct"),
            ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_csat"),
        )
    )


def incident_impact(
    spark: SparkSession, data_dir: str, min_size: int = 10
) -> DataFrame:
    """Report affected members and outcomes for cases with at least ``min_size`` linked tickets."""
    catalog = DeskCatalog(spark, data_dir)
    large_cases = group_into_cases(catalog.links, catalog.tickets).filter(
        col("case_size") >= min_size
    )
    incidents = materialize(large_cases.select("ticket_id", "case_id"))
    return compute_case_outcomes(incidents, catalog.tickets, catalog.surveys)
