"""Shared metric definitions: resolution time, SLA compliance, valid ratings and age bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, try_subtract, when

from deskmetrics.functions.clock import epoch_seconds

SLA_MINUTES = 60
MIN_RATING = 1
MAX_RATING = 5
LOW_RATING_THRESHOLD = 2
RATINGS = range(MIN_RATING, MAX_RATING + 1)


def resolution_seconds() -> Column:
    """Return seconds from creation to closure, flooring both timestamps; null for open tickets."""
    return (epoch_seconds("closed_at") - epoch_seconds("created_at")).alias("seconds")


def resolution_minutes() -> Column:
    """Return :func:`resolution_seconds` in fractional minutes."""
    return (resolution_seconds() / 60).alias("resolution_time_min")


def sla_met(sla_minutes: int = SLA_MINUTES) -> Column:
    """Return 1 if the ticket closed within the SLA, else 0. Open tickets count as misses."""
    return (
        when(resolution_seconds() <= sla_minutes * 60, 1).otherwise(0).alias("sla_met")
    )


def sla_counts() -> list[Column]:
    """Return the ``tickets`` and ``sla_met_count`` aggregates. Requires an ``sla_met`` column."""
    return [count("*").alias("tickets"), F.sum("sla_met").alias("sla_met_count")]


def has_valid_rating() -> Column:
    """Check whether ``csat_rating`` is within the survey's rating scale."""
    return col("csat_rating").between(MIN_RATING, MAX_RATING)


def has_low_rating() -> Column:
    """Check whether ``csat_rating`` is valid and at most ``LOW_RATING_THRESHOLD``."""
    return col("csat_rating").between(MIN_RATING, LOW_RATING_THRESHOLD)


def age_band() -> Column:
    """Round ``age`` down to a multiple of ten."""
    return try_subtract("age", pmod("age", lit(10))).alias("age_band")
