"""Daily backlog snapshots, reconstructed from ticket open and close timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.operators.series import fill_gaps, ticket_date_bounds
from deskmetrics.operators.tickets import get_tickets_with_team
from deskmetrics.sources.tables import DeskCatalog


def compute_backlog_by_age(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Count each team's open tickets at the end of each day (midnight), by age bucket.

    To avoid exploding a ticket into one row per open day, it emits +1 on the day it reaches an age
    threshold and -1 on the day it closes. Running sums of these deltas give the daily counts.
    """
    opened_date = to_calendar_date("created_at")
    closed_date = to_calendar_date("closed_at")
    opened_at_midnight = col("created_at") == opened_date.cast("timestamp_ntz")
    counter_start_dates = {
        "open_tickets": opened_date,
        "a_day_or_more": when(opened_at_midnight, opened_date).otherwise(
            opened_date + 1
        ),
        "over_7_days": opened_date + 7,
    }
    delta_events = [
        struct(
            lit(counter).alias("counter"),
            when(closed_date.isNull() | (closed_date > start), day).alias("day"),
            lit(delta).alias("step"),
        )
        for counter, start in counter_start_dates.items()
        for day, delta in ((start, 1), (closed_date, -1))
    ]
    first_day, last_day = ticket_date_bounds(tickets)
    overnight_tickets = tickets.filter(
        closed_date.isNull() | (closed_date > opened_date)
    )
    daily_deltas = (
        get_tickets_with_team(overnight_tickets, agents, "created_at", "closed_at")
        .select("team", inline(array(*delta_events)))
        .filter(col("day") <= last_day)
        .groupBy("team", "day")
        .agg(
            *(
                F.sum(when(col("counter") == name, col("step")).otherwise(0)).alias(
                    name
                )
                for name in counter_start_dates
            )
        )
    )
    cumulative_window = Window.partitionBy("team").orderBy("day")
    return (
        fill_gaps(daily_deltas, ["team"], "day", first_day, last_day)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in counter_start_dates}
        )
        .filter("open_tickets > 0")
        .select(
            "team",
            "day",
            "open_tickets",
            (col("open_tickets") - col("a_day_or_more")).alias("under_1_day"),
            (col("a_day_or_more") - col("over_7_days")).alias("days_1_to_7"),
            "over_7_days",
        )
    )


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's end-of-day backlog by age bucket."""
    catalog = DeskCatalog(spark, data_dir)
    return compute_backlog_by_age(catalog.tickets, catalog.agents)
