"""What-if analysis of SLA compliance under alternative thresholds or counting only office hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, least, lit, when

from deskmetrics.functions.measures import SLA_MINUTES, resolution_seconds
from deskmetrics.functions.office_hours import OfficeHours
from deskmetrics.functions.ratios import percent
from deskmetrics.operators.series import fill_gaps
from deskmetrics.operators.tickets import deduplicate_tickets, get_tickets_with_team
from deskmetrics.sources.tables import DeskCatalog

DEFAULT_OFFICE_HOURS = OfficeHours()


def compute_compliance_curve(
    tickets: DataFrame, agents: DataFrame, step_minutes: int = 5, steps: int = 48
) -> DataFrame:
    """Compute each team's compliance at ``steps`` SLA thresholds, in multiples of ``step_minutes``.

    Each ticket is counted once, at the lowest threshold it meets, followed by a cumulative sum.
    """
    overflow_step = lit(steps + 1)
    required_step = coalesce(
        ceil(resolution_seconds() / (step_minutes * 60)), overflow_step
    )
    clamped_step = (
        least(greatest(required_step, lit(1)), overflow_step).cast("int").alias("step")
    )
    counts = (
        get_tickets_with_team(tickets, agents, clamped_step)
        .groupBy("team", "step")
        .count()
    )
    team_window = Window.partitionBy("team")
    return (
        fill_gaps(counts, ["team"], "step", lit(1), overflow_step)
        .select(
            "team",
            (col("step") * step_minutes).alias("sla_minutes"),
            F.sum("count").over(team_window).alias("tickets"),
            F.sum("count").over(team_window.orderBy("step")).alias("met_count"),
        )
        .filter(col("sla_minutes") <= steps * step_minutes)
        .withColumn("sla_pct", percent("met_count", "tickets"))
    )


def compute_office_hours_sla(
    tickets: DataFrame,
    hours: OfficeHours = DEFAULT_OFFICE_HOURS,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Compute each ticket's deadline, resolution time and SLA flag, counting only office hours."""
    with_office_seconds = deduplicate_tickets(
        tickets, "created_at", "closed_at"
    ).withColumns(
        {
            "opened": hours.reading_at("created_at"),
            "closed": hours.reading_at("closed_at"),
        }
    )
    elapsed_seconds = greatest(col("closed") - col("opened"), lit(0))
    minutes = when(col("closed_at").isNotNull(), elapsed_seconds / 60)
    return with_office_seconds.select(
        "ticket_id",
        hours.first_instant_at(col("opened") + sla_minutes * 60).alias("due_at"),
        minutes.alias("business_minutes"),
        when(minutes <= sla_minutes, 1).otherwise(0).alias("sla_met"),
    )


def sla_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's compliance at SLA thresholds from 5 to 240 minutes."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_compliance_curve(catalog.tickets, catalog.agents)


def business_hours_sla(
    spark: SparkSession, data_dir: str, hours: OfficeHours = DEFAULT_OFFICE_HOURS
) -> DataFrame:
    """Report each ticket's deadline and SLA result, counting only office hours."""
    return compute_office_hours_sla(DeskCatalog(spark, data_dir).tickets, hours)
