"""Resolution time percentiles and survival curves, which capture the long tail the mean misses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    product,
)

from deskmetrics.functions.clock import month_start, seconds_between
from deskmetrics.functions.measures import resolution_minutes, resolution_seconds
from deskmetrics.functions.ratios import sum_columns
from deskmetrics.operators.quantiles import exact_percentiles
from deskmetrics.operators.tickets import deduplicate_tickets, get_tickets_with_team
from deskmetrics.sources.tables import DeskCatalog

PERCENTILES = (50, 90, 99)

# A KLL sketch of this size has a normalized rank error well under 0.1%.
SKETCH_SIZE = 8_000


def compute_exact_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute exact resolution time percentiles per channel and priority.

    Open tickets and negative durations are excluded.
    """
    minutes = resolution_minutes().alias("minutes")
    durations = deduplicate_tickets(tickets, "channel", "priority", minutes).filter(
        "minutes >= 0"
    )
    percentiles = exact_percentiles(
        durations, ["channel", "priority"], "minutes", PERCENTILES
    )
    return percentiles.withColumnsRenamed({"count": "tickets", "max": "max_minutes"})


def compute_approx_percentiles(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Estimate percentiles per team and month, plus an all-time row per team with a null month.

    Each ticket is added to one sketch of bounded size, and a team's monthly sketches are merged.
    """
    monthly_sketches = (
        get_tickets_with_team(
            tickets,
            agents,
            month_start("created_at").alias("month"),
            resolution_seconds(),
        )
        .filter("seconds >= 0")
        .groupBy("team", "month")
        .agg(
            count("*").alias("tickets"),
            kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    percentile_seconds = {
        p: kll_sketch_get_quantile_bigint(merged_sketch, lit(p / 100))
        for p in PERCENTILES
    }
    return monthly_sketches.groupingSets(
        [["team", "month"], ["team"]], "team", "month"
    ).agg(
        *sum_columns("tickets"),
        *((value / 60).alias(f"p{p}") for p, value in percentile_seconds.items()),
    )


def compute_survival_curves(tickets: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per priority: the share of tickets still open by elapsed minute.

    Open tickets are right-censored at the latest timestamp in the table. Tickets are first counted
    per whole minute, so a curve's length depends on the time span rather than the ticket volume.
    """
    censoring_time = tickets.agg(
        greatest(F.max("created_at"), F.max("closed_at"))
    ).scalar()
    seconds = seconds_between("created_at", coalesce("closed_at", censoring_time))
    durations = (
        deduplicate_tickets(tickets, "priority", "created_at", "closed_at")
        .filter("closed_at IS NULL OR closed_at >= created_at")
        .withColumn("minutes", ceil(ceil(seconds).cast("bigint") / 60))
        .groupBy("priority", "minutes")
        .agg(count("*").alias("ended"), count("closed_at").alias("resolved"))
    )
    priority_window = Window.partitionBy("priority")
    conditional_survival = (col("at_risk") - col("resolved")) / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(priority_window.orderBy(desc("minutes")))
        )
        .filter("resolved > 0")
        .withColumn(
            "still_open",
            product(conditional_survival).over(priority_window.orderBy("minutes")),
        )
        .select("priority", "minutes", "at_risk", "resolved", "still_open")
    )


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact median and tail resolution times per channel and priority."""
    return compute_exact_percentiles(DeskCatalog(spark, data_dir).tickets)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per team and month, without sorting tickets."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_approx_percentiles(catalog.tickets, catalog.agents)


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long tickets of each priority stay open, including unresolved tickets."""
    return compute_survival_curves(DeskCatalog(spark, data_dir).tickets)
