"""Headline KPIs, precomputed for every filter combination in the interactive charts.

A single ``cube`` with a distinct count would shuffle sixteen copies of nearly every ticket. Instead,
additive measures are rolled up from the finest grain and distinct members are counted separately.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    grouping,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from deskmetrics.functions.clock import month_start
from deskmetrics.functions.measures import resolution_seconds, sla_met
from deskmetrics.functions.ratios import percent, ratio, sum_columns
from deskmetrics.functions.text import matching_condition_names
from deskmetrics.operators.joins import SkewProfile
from deskmetrics.operators.tickets import join_survey_totals, with_agent
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog

CUBE_DIMENSIONS = ("month", "team", "channel", "priority")

# A cell key concatenates one token per dimension: its encoded value, or this wildcard if rolled up.
_WILDCARD = "*"


def _encode_dimension(name: str) -> Column:
    """Encode a dimension value with a length prefix so that concatenated keys are unambiguous."""
    value_str = col(name).cast("string")
    return coalesce(concat(octet_length(value_str), lit(":"), value_str), lit("-"))


def _aggregate_additive_measures(
    tickets: DataFrame, agents: DataFrame, surveys: DataFrame, skew: SkewProfile
) -> DataFrame:
    month = month_start("created_at").alias("month")
    columns = (
        "agent_id",
        month,
        "channel",
        "priority",
        resolution_seconds(),
        sla_met(),
    )
    facts = join_survey_totals(
        tickets.select("ticket_id", "member_id", *columns), surveys
    )
    base_aggregates = (
        with_agent(facts, agents, "team", skew_from=skew)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("tickets"),
            count("seconds").alias("closed"),
            *sum_columns("seconds", "sla_met", "ratings", "rating_sum"),
        )
    )
    grouped_by = matching_condition_names(
        {name: grouping(name) == 0 for name in CUBE_DIMENSIONS}
    )
    tokens = [
        when(grouping(name) == 0, _encode_dimension(name)).otherwise(_WILDCARD)
        for name in CUBE_DIMENSIONS
    ]
    return base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"),
        concat(*tokens).alias("cell"),
        *sum_columns("tickets"),
        ratio(F.sum("seconds"), F.sum("closed") * 60).alias("avg_resolution"),
        percent(F.sum("sla_met"), F.sum("tickets")).alias("sla_pct"),
        ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_csat"),
    )


def _count_distinct_members(
    tickets: DataFrame, agents: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Count distinct members per cell. Each member's cell list is bounded by the cube size."""

    def build_rollup_keys(base_cell: Column) -> Column:
        token_options = [(base_cell[name], lit(_WILDCARD)) for name in CUBE_DIMENSIONS]
        return array(*(concat(*tokens) for tokens in product(*token_options)))

    member_tickets = tickets.filter("member_id IS NOT NULL").withColumn(
        "month", month_start("created_at")
    )
    return (
        with_agent(member_tickets, agents, "team", skew_from=skew)
        .select("member_id", *CUBE_DIMENSIONS)
        .distinct()
        .groupBy("member_id")
        .agg(
            collect_list(
                struct(
                    *(_encode_dimension(name).alias(name) for name in CUBE_DIMENSIONS)
                )
            ).alias("own")
        )
        .select(explode(array_distinct(flatten(transform("own", build_rollup_keys)))))
        .groupBy(col("col").alias("cell"))
        .agg(count("*").alias("member_count"))
    )


def build_cube(tickets: DataFrame, agents: DataFrame, surveys: DataFrame) -> DataFrame:
    """Compute the KPIs for every grouping set. ``grouped_by`` lists the set's dimensions."""
    skew = SkewProfile(tickets, ["agent_id"])
    return (
        _aggregate_additive_measures(tickets, agents, surveys, skew)
        .join(_count_distinct_members(tickets, agents, skew), "cell", "left")
        .fillna(0, ["member_count"])
        .select(
            "grouped_by",
            *CUBE_DIMENSIONS,
            "tickets",
            "member_count",
            "avg_resolution",
            "sla_pct",
            "avg_csat",
        )
    )


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the KPIs for every combination of month, team, channel and priority filters."""
    catalog = DeskCatalog(spark, data_dir)
    cube = build_cube(catalog.tickets, catalog.agents, catalog.surveys)
    return overwrite_table(
        cube, resolve_output_folder(spark, output_dir, "kpi_cube"), "kpi_cube"
    )
