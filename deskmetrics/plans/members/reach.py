"""Approximate distinct member counts and heavy hitters, using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.operators.tickets import deduplicate_tickets
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog

# A HyperLogLog sketch with 2**14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The frequent-items sketch undercounts a member by at most 3.5 / MAX_TRACKED_MEMBERS of all rows.
MAX_TRACKED_MEMBERS = 20_000

# Partial sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def build_daily_member_sketches(tickets: DataFrame) -> DataFrame:
    """Return each day's ``tickets`` count and a HyperLogLog sketch of its distinct ``members``."""
    # Hash the IDs because the sketch ignores empty strings.
    member_hash = when(col("member_id").isNotNull(), xxhash64("member_id"))
    deduped = deduplicate_tickets(
        tickets,
        to_calendar_date("created_at").alias("day"),
        member_hash.alias("member"),
    )
    return deduped.groupBy("day").agg(
        count("*").alias("tickets"),
        hll_sketch_agg("member", SKETCH_BITS).alias("members"),
    )


def estimate_rolling_distinct_members(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct members over trailing ``windows`` (in days) ending on each calendar day."""
    age = col("age")

    def estimate(days: int) -> Column:
        merged = hll_union_agg(when(age < days, col("members")), True)
        return hll_sketch_estimate(merged).alias(f"members_{days}d")

    rolling = (
        sketches.withColumn("age", explode(lit(list(range(max(windows))))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("tickets"))).alias("tickets"),
            *map(estimate, windows),
        )
    )
    date_range = sketches.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return (
        date_range.select(explode("days").alias("day"))
        .join(rolling, "day", "left")
        .fillna(0)
    )


def find_heavy_hitters(tickets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find members with at least ``min_share`` of the ticket rows in a single pass.

    The threshold is 25% below ``min_share``, a margin that covers the sketch's error bound. There
    are no false negatives, and no member with less than half of ``min_share`` is reported.
    """
    if min_share / 4 < 3.5 / MAX_TRACKED_MEMBERS:
        raise ValueError(
            f"a sketch of {MAX_TRACKED_MEMBERS} members can't resolve {min_share}"
        )
    threshold = 0.75 * min_share
    capacity = lit(MAX_TRACKED_MEMBERS)
    top_k = lit(int(2 / min_share))
    merged = call_function("approx_top_k_combine", col("sketch"), capacity)
    return (
        tickets.filter("member_id IS NOT NULL")
        .select("member_id", (spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("member_id"), capacity).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty input yields no rows instead of an undefined sketch.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_rows",
        )
        .toDF("member_id", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )


def approx_members_served(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct members served over 1, 7 and 28 days from persisted daily sketches."""
    folder = resolve_output_folder(spark, output_dir, "approx_members_served")
    sketches = build_daily_member_sketches(DeskCatalog(spark, data_dir).tickets)
    return estimate_rolling_distinct_members(
        overwrite_table(sketches, folder, "daily_member_sketches")
    )


def frequent_contact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who account for at least 0.2% of all ticket rows, using bounded memory."""
    return find_heavy_hitters(DeskCatalog(spark, data_dir).tickets)
