"""Synthetic support desk data at any scale, generated on the executors.

Every value is derived from the row's index or ID, so the output depends only on the seed and table
sizes, not on partitioning. All random values are uniform and independent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_add, format_string, lit

from deskmetrics.functions.clock import timestamp_from_day_offset
from deskmetrics.functions.draws import (
    DEFAULT_SEED,
    random_choice,
    random_fraction,
    random_integer,
)
from deskmetrics.functions.measures import MAX_RATING, MIN_RATING
from deskmetrics.sources.schemas import CHANNELS, GENDERS, PRIORITIES, SURVEY_KEY
from deskmetrics.sources.tables import DeskCatalog

# Teams, locations, member states and canned survey comments used in the demo data.
TEAMS = ("East", "West", "Central")
LOCATIONS = ("New York", "Texas", "California", "Florida")
STATES = ("CA", "NY", "TX", "FL", "IL", "WA")
COMMENTS = (
    "Very satisfied",
    "Helpful",
    "Quick resolution",
    "Could be better",
    "Unsatisfied",
    "Excellent support",
)

# Default row counts, ID offsets, start dates and sampling ranges.
AGENTS, MEMBERS, TICKETS = 25, 300, 500
ID_OFFSETS = {"A": 100, "M": 1000, "T": 1000}
FIRST_HIRE = date(2019, 1, 1)
DAYS_BETWEEN_HIRES = 90
FIRST_JOIN = date(2022, 1, 1)
DAYS_BETWEEN_JOINS = 3
FIRST_TICKET_DAY = date(2024, 1, 1)
TICKET_DAYS = 181
AGE_RANGE = (18, 70)
RESOLUTION_MINUTES_RANGE = (5, 240)
RESPONSE_RATE = 0.8


def _format_id(prefix: str, index: Column) -> Column:
    return concat(lit(prefix), (index + ID_OFFSETS[prefix]).cast("string"))


def _staggered_date(start_date: date, step_days: int, cycle_length: int) -> Column:
    """Return date strings that repeat every ``cycle_length`` rows to stay realistic at scale."""
    offset_days = col("id") % cycle_length * step_days
    return date_add(lit(start_date), offset_days.cast("int")).cast("string")


def generate_agents(
    spark: SparkSession, num_rows: int = AGENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` agents."""
    return spark.range(num_rows).select(
        _format_id("A", col("id")).alias("agent_id"),
        format_string("Agent_%d", "id").alias("name"),
        random_choice("id", "team", seed, TEAMS).alias("team"),
        random_choice("id", "location", seed, LOCATIONS).alias("location"),
        _staggered_date(FIRST_HIRE, DAYS_BETWEEN_HIRES, AGENTS).alias("hire_date"),
    )


def generate_members(
    spark: SparkSession, num_rows: int = MEMBERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` members."""
    return spark.range(num_rows).select(
        _format_id("M", col("id")).alias("member_id"),
        random_integer("id", "age", seed, *AGE_RANGE).alias("age"),
        random_choice("id", "gender", seed, GENDERS).alias("gender"),
        random_choice("id", "state", seed, STATES).alias("state"),
        _staggered_date(FIRST_JOIN, DAYS_BETWEEN_JOINS, MEMBERS).alias("join_date"),
    )


def generate_tickets(
    spark: SparkSession,
    num_rows: int = TICKETS,
    agents: int = AGENTS,
    members: int = MEMBERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``num_rows`` closed tickets across the given numbers of agents and members."""
    open_minute = random_integer("id", "opened", seed, 0, TICKET_DAYS * 24 * 60 - 1)
    close_minute = open_minute + random_integer(
        "id", "resolution", seed, *RESOLUTION_MINUTES_RANGE
    )
    return spark.range(num_rows).select(
        _format_id("T", col("id")).alias("ticket_id"),
        timestamp_from_day_offset(lit(FIRST_TICKET_DAY), open_minute * 60).alias(
            "created_at"
        ),
        timestamp_from_day_offset(lit(FIRST_TICKET_DAY), close_minute * 60).alias(
            "closed_at"
        ),
        random_choice("id", "channel", seed, CHANNELS).alias("channel"),
        _format_id("A", random_integer("id", "agent", seed, 0, agents - 1)).alias(
            "agent_id"
        ),
        _format_id("M", random_integer("id", "member", seed, 0, members - 1)).alias(
            "member_id"
        ),
        random_choice("id", "priority", seed, PRIORITIES).alias("priority"),
        lit("Closed").alias("status"),
    )


def generate_surveys(
    tickets: DataFrame, response_rate: float = RESPONSE_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``tickets`` at ``response_rate`` and generate one response from each one's member."""
    rating = random_integer("ticket_id", "rating", seed, MIN_RATING, MAX_RATING)
    return tickets.filter(
        random_fraction("ticket_id", "answers", seed) < response_rate
    ).select(
        *SURVEY_KEY,
        rating.alias("csat_rating"),
        random_choice("ticket_id", "comment", seed, COMMENTS).alias("comments"),
    )


def write_demo_desk(
    spark: SparkSession,
    data_dir: str,
    tickets: int = TICKETS,
    agents: int = AGENTS,
    members: int = MEMBERS,
    seed: int = DEFAULT_SEED,
) -> DeskCatalog:
    """Write the four source tables to ``data_dir``, failing if a table already exists."""
    catalog = DeskCatalog(spark, data_dir)
    tickets_df = generate_tickets(spark, tickets, agents, members, seed)
    tables = {
        "support_tickets": tickets_df,
        "agents": generate_agents(spark, agents, seed),
        "members": generate_members(spark, members, seed),
        "survey_responses": generate_surveys(tickets_df, seed=seed),
    }
    for name, df in tables.items():
        df.write.parquet(catalog.path(name))
    return catalog
