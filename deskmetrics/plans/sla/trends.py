"""SLA compliance trends and their drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lit,
    max_by,
    weekofyear,
    when,
)

from deskmetrics.functions.clock import (
    to_calendar_date,
    iso_year_of,
    month_start,
    week_of,
)
from deskmetrics.functions.measures import sla_counts, sla_met
from deskmetrics.functions.ratios import percent, ratio
from deskmetrics.operators.as_of import join_as_of
from deskmetrics.operators.series import fill_gaps, ticket_date_bounds
from deskmetrics.operators.tickets import deduplicate_tickets, get_tickets_with_team
from deskmetrics.sources.tables import DeskCatalog


def compute_weekly_changes(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute each team's weekly volume and compliance, with week-over-week changes.

    Changes are null if the team had no tickets in the previous week.
    """
    weekly = (
        get_tickets_with_team(
            tickets, agents, week_of("created_at").alias("monday"), sla_met()
        )
        .groupBy("team", "monday")
        .agg(*sla_counts())
        .withColumn("sla_pct", percent("sla_met_count", "tickets"))
    )
    team_window = Window.partitionBy("team").orderBy("monday")
    has_previous_week = lag("monday").over(team_window) == date_sub("monday", 7)

    def weekly_change(name: str):
        return when(has_previous_week, col(name) - lag(name).over(team_window))

    return weekly.select(
        "team",
        iso_year_of("monday").alias("iso_year"),
        weekofyear("monday").alias("iso_week"),
        "tickets",
        "sla_pct",
        weekly_change("tickets").alias("ticket_change"),
        weekly_change("sla_pct").alias("sla_pct_change"),
    )


def compute_rolling_compliance(
    tickets: DataFrame, agents: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each team's daily volume and compliance over trailing ``window_days``-day windows."""
    daily = (
        get_tickets_with_team(
            tickets, agents, to_calendar_date("created_at").alias("day"), sla_met()
        )
        .groupBy("team", "day")
        .agg(*sla_counts())
    )
    rolling_columns = []
    for days in window_days:
        rolling_window = (
            Window.partitionBy("team").orderBy("day").rowsBetween(1 - days, 0)
        )
        volume = F.sum("tickets").over(rolling_window)
        compliance = percent(F.sum("sla_met_count").over(rolling_window), volume)
        rolling_columns += [
            volume.alias(f"tickets_{days}d"),
            compliance.alias(f"sla_pct_{days}d"),
        ]
    gap_filled = fill_gaps(daily, ["team"], "day", *ticket_date_bounds(tickets))
    return gap_filled.select("team", "day", "tickets", *rolling_columns)


def compute_point_in_time_compliance(tickets: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute monthly compliance by the agent's team as of each ticket's creation time."""
    deduplicated = deduplicate_tickets(tickets, "agent_id", "created_at", sla_met())
    team_history = moves.groupBy("agent_id", "effective_at").agg(
        max_by("team", "move_id").alias("team")
    )
    return (
        join_as_of(
            deduplicated,
            team_history,
            "agent_id",
            at="created_at",
            since="effective_at",
        )
        .groupBy("team", month_start("created_at").alias("month"))
        .agg(*sla_counts())
        .withColumn("sla_pct", percent("sla_met_count", "tickets"))
    )


def decompose_compliance_change(tickets: DataFrame) -> DataFrame:
    """Decompose each month's compliance change into additive mix and rate effects per channel.

    ``mix_effect`` is due to the change in the channel's share of tickets, and ``rate_effect`` to
    the change in its own compliance. A channel absent from either month has only a mix effect.
    """
    monthly = (
        deduplicate_tickets(
            tickets, month_start("created_at").alias("month"), "channel", sla_met()
        )
        .groupBy("month", "channel")
        .agg(*sla_counts())
    )

    def sum_for_month(name: str, months_ago: int):
        return F.sum(when(col("months_ago") == months_ago, col(name)).otherwise(0))

    # Emit each row twice: once for its own month and once as the next month's prior period.
    with_prior_month = (
        monthly.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(add_months("month", col("months_ago")).alias("month"), "channel")
        .agg(
            sum_for_month("tickets", 0).alias("now"),
            sum_for_month("tickets", 1).alias("before"),
            percent(
                sum_for_month("sla_met_count", 0), sum_for_month("tickets", 0)
            ).alias("pct_now"),
            percent(
                sum_for_month("sla_met_count", 1), sum_for_month("tickets", 1)
            ).alias("pct_before"),
        )
    )
    month_window = Window.partitionBy("month")
    shares = with_prior_month.select(
        "month",
        "channel",
        ratio("now", F.sum("now").over(month_window)).alias("share"),
        ratio("before", F.sum("before").over(month_window)).alias("prior_share"),
        coalesce("pct_now", "pct_before").alias("sla_pct"),
        coalesce("pct_before", "pct_now").alias("prior_sla_pct"),
    ).dropna(subset=["share", "prior_share"])
    return shares.withColumns(
        {
            "mix_effect": (col("share") - col("prior_share")) * col("prior_sla_pct"),
            "rate_effect": col("share") * (col("sla_pct") - col("prior_sla_pct")),
        }
    )


def team_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's week-over-week change in volume and compliance, by ISO year and week."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_weekly_changes(catalog.tickets, catalog.agents)


def rolling_team_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's trailing 7-day and 28-day volume and compliance for every calendar day."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_rolling_compliance(catalog.tickets, catalog.agents)


def team_sla_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly compliance by point-in-time team, so transfers don't change past results."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_point_in_time_compliance(catalog.tickets, catalog.moves)


def sla_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's change in compliance to channel mix and within-channel changes."""
    return decompose_compliance_change(DeskCatalog(spark, data_dir).tickets)
