"""Rating analysis: correlation with resolution time, rater bias and confidence intervals.

A response is a survey row with a valid rating that matches a ticket.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt, when

from deskmetrics.functions.draws import DEFAULT_SEED
from deskmetrics.functions.measures import RATINGS, has_valid_rating, resolution_seconds
from deskmetrics.functions.ratios import ratio, sum_columns
from deskmetrics.operators.bootstrap import cluster_bootstrap_intervals
from deskmetrics.operators.effects import fit_crossed_effects
from deskmetrics.operators.ordered import scan_in_order, total_after, total_before
from deskmetrics.operators.tickets import (
    deduplicate_by_survey_key,
    get_rated_tickets,
    with_agent,
)
from deskmetrics.sources.schemas import SURVEY_KEY
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog


def correlate_rating_with_wait(
    tickets: DataFrame, agents: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Correlate rating with resolution time per team: Pearson, Spearman and the slope per hour.

    Responses are counted per distinct resolution time and rating, and ranks are derived from
    running totals of those counts, which avoids sorting a team's responses in a single task. A
    rank is stored as the number of responses below minus the number above, which equals the
    tie-adjusted rank, centred and doubled.
    """
    rating_columns = [str(rating) for rating in RATINGS]
    rating_counts = (
        surveys.filter(has_valid_rating())
        .groupBy(*SURVEY_KEY)
        .agg(
            *(
                count_if(col("csat_rating") == int(rating)).alias(rating)
                for rating in rating_columns
            )
        )
    )
    rated_tickets = deduplicate_by_survey_key(
        tickets.filter(resolution_seconds() >= 0)
    ).join(rating_counts, list(SURVEY_KEY))
    counts_by_wait = materialize(
        with_agent(rated_tickets, agents, "team", skew_from=tickets)
        .groupBy("team", resolution_seconds())
        .agg(*sum_columns(*rating_columns))
    )
    tie_count = sum(col(rating) for rating in rating_columns)
    ranked = scan_in_order(
        counts_by_wait,
        ["team"],
        ["seconds"],
        below=total_before(tie_count),
        above=total_after(tie_count),
    )

    n = col("n")
    wait = col("seconds").cast("double")
    wait_rank = (col("below") - col("above")).cast("double")
    by_rating = (
        ranked.unpivot(
            ["team", "seconds", "below", "above"], rating_columns, "rating", "n"
        )
        .filter(n > 0)
        .groupBy("team", col("rating").cast("int").alias("rating"))
        .agg(
            *sum_columns("n"),
            F.sum(n * wait).alias("waits"),
            F.sum(n * wait * wait).alias("squared_waits"),
            F.sum(n * wait_rank).alias("ranks"),
            F.sum(n * wait_rank * wait_rank).alias("squared_ranks"),
        )
    )
    team_window = Window.partitionBy("team")
    centred = by_rating.withColumns(
        {
            "points": col("rating")
            - F.sum(n * col("rating")).over(team_window) / F.sum(n).over(team_window),
            "points_rank": 2 * F.sum(n).over(team_window.orderBy("rating"))
            - n
            - F.sum(n).over(team_window),
        }
    )

    def correlation(sum_column: str, sum_of_squares: Column, rating: Column) -> Column:
        denominator = sqrt(sum_of_squares * F.sum(n * rating * rating))
        return ratio(F.sum(col(sum_column) * rating), denominator)

    rank_sum_of_squares = F.sum("squared_ranks")
    wait_sum_of_squares = when(
        rank_sum_of_squares > 0, F.sum("squared_waits") - F.sum("waits") ** 2 / F.sum(n)
    )
    return centred.groupBy("team").agg(
        F.sum(n).alias("responses"),
        correlation("waits", wait_sum_of_squares, col("points")).alias("pearson"),
        correlation(
            "ranks", rank_sum_of_squares, col("points_rank").cast("double")
        ).alias("spearman"),
        ratio(F.sum(col("waits") * col("points")) * 3600, wait_sum_of_squares).alias(
            "points_per_hour"
        ),
    )


def compute_member_adjusted_ratings(
    tickets: DataFrame, surveys: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Compute each agent's mean rating, both raw and adjusted for each member's rating bias.

    ``penalty`` is the regularization strength, equivalent to adding that many average responses
    for each agent and each member.
    """
    agent_member_totals = materialize(
        get_rated_tickets(tickets.filter("agent_id IS NOT NULL"), surveys)
        .groupBy("agent_id", "member_id")
        .agg(F.sum("ratings").alias("count"), *sum_columns("rating_sum"))
    )
    global_mean = lit(
        agent_member_totals.agg(ratio(F.sum("rating_sum"), F.sum("count"))).first()[0]
    ).cast("double")
    agent_member_totals = agent_member_totals.withColumn(
        "total", col("rating_sum") - global_mean * col("count")
    )
    return fit_crossed_effects(
        agent_member_totals, "agent_id", "member_id", penalty
    ).select(
        "agent_id",
        col("count").alias("responses"),
        (global_mean + ratio("total", "count")).alias("raw_csat"),
        (global_mean + col("effect")).alias("adjusted_csat"),
    )


def bootstrap_location_intervals(
    tickets: DataFrame,
    agents: DataFrame,
    surveys: DataFrame,
    resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each location's mean rating with a 95% bootstrap interval, clustered by member."""
    respondents = (
        with_agent(
            get_rated_tickets(tickets, surveys), agents, "location", skew_from=tickets
        )
        .groupBy("location", "member_id")
        .agg(F.sum("ratings").alias("count"), F.sum("rating_sum").alias("total"))
    )
    return (
        cluster_bootstrap_intervals(respondents, "location", resamples, seed)
        .select("location", "count", "clusters", "mean", "low", "high")
        .toDF("location", "responses", "respondents", "avg_csat", "ci_low", "ci_high")
    )


def csat_resolution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between CSAT and resolution time for each team."""
    catalog = DeskCatalog(spark, data_dir)
    return correlate_rating_with_wait(catalog.tickets, catalog.agents, catalog.surveys)


def agent_csat_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's CSAT, adjusted for member rating bias."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_member_adjusted_ratings(catalog.tickets, catalog.surveys)


def csat_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 95% confidence intervals for CSAT by location, accounting for repeat respondents."""
    catalog = DeskCatalog(spark, data_dir)
    return bootstrap_location_intervals(
        catalog.tickets, catalog.agents, catalog.surveys
    )
