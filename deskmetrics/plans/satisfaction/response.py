"""Survey invitation sampling, response rates and non-response weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deskmetrics.functions.draws import DEFAULT_SEED, random_fraction
from deskmetrics.functions.measures import age_band, has_valid_rating
from deskmetrics.functions.ratios import percent, ratio, sum_columns
from deskmetrics.operators.raking import rake
from deskmetrics.operators.tickets import (
    deduplicate_tickets,
    join_survey_totals,
    with_agent,
    with_member,
)
from deskmetrics.sources.tables import DeskCatalog

SEGMENT_DIMENSIONS = ("channel", "priority", "gender", "state", "age_band")
RAKING_MARGINS = ("age_band", "gender", "channel")


def sample_tickets_for_survey(
    tickets: DataFrame, rate: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample tickets deterministically by id, each with probability ``rate``.

    For a given seed, a lower rate returns a subset of the sample at a higher rate.
    """
    sampled = tickets.filter(random_fraction("ticket_id", "invite", seed) < rate)
    return deduplicate_tickets(sampled, "member_id", "created_at", "channel")


def compute_response_rates(
    tickets: DataFrame, members: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Compute the percentage of rated tickets per value (``segment``) of each ``dimension``."""
    enriched = join_survey_totals(tickets, surveys)
    return (
        with_member(enriched, members, "gender", "state", age_band(), skew_from=tickets)
        .groupBy(*(col(name).cast("string").alias(name) for name in SEGMENT_DIMENSIONS))
        .agg(
            count("*").alias("tickets"), count_if(col("ratings") > 0).alias("answered")
        )
        .unpivot(
            ["tickets", "answered"], list(SEGMENT_DIMENSIONS), "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(*sum_columns("tickets", "answered"))
        .withColumn("response_pct", percent("answered", "tickets"))
    )


def compute_raked_team_ratings(
    tickets: DataFrame,
    agents: DataFrame,
    members: DataFrame,
    surveys: DataFrame,
    iterations: int = 20,
) -> DataFrame:
    """Compute each team's mean ticket rating, raw and raked to match all tickets on three margins.

    Tickets with the same value for every margin get the same weight, so raking runs on aggregated
    counts and the tickets are read only once.
    """
    enriched = join_survey_totals(tickets, surveys.filter(has_valid_rating()))
    enriched = with_agent(enriched, agents, "team", skew_from=tickets)
    enriched = with_member(enriched, members, "gender", age_band(), skew_from=tickets)
    cell_totals = enriched.groupBy("team", *RAKING_MARGINS).agg(
        count("*").alias("tickets"),
        count("ratings").alias("rated_tickets"),
        F.sum(ratio("rating_sum", "ratings")).alias("rating_total"),
    )
    weight_total = F.sum(col("weight") * col("rated_tickets"))
    weighted_rating_total = F.sum(col("weight") * col("rating_total"))
    return (
        rake(cell_totals, RAKING_MARGINS, "tickets", "rated_tickets", iterations)
        .filter("rated_tickets > 0")
        .groupBy("team")
        .agg(
            *sum_columns("rated_tickets"),
            ratio(F.sum("rating_total"), F.sum("rated_tickets")).alias("raw_csat"),
            ratio(weighted_rating_total, weight_total).alias("weighted_csat"),
            weight_total.alias("weight_total"),
        )
    )


def survey_invite_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select a reproducible random sample of tickets (80% by default) for the CSAT survey."""
    return sample_tickets_for_survey(DeskCatalog(spark, data_dir).tickets, rate, seed)


def survey_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey response rates by channel, priority and demographics."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_response_rates(catalog.tickets, catalog.members, catalog.surveys)


def weighted_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's CSAT, weighted for non-response by age, gender and channel."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_raked_team_ratings(
        catalog.tickets, catalog.agents, catalog.members, catalog.surveys
    )
