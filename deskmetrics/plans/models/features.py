"""Feature engineering and feature specifications for the ticket models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    least,
    lit,
    log1p,
    log2,
    lower,
    trim,
    weekday,
    when,
)

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.functions.measures import (
    age_band,
    has_valid_rating,
    resolution_minutes,
)
from deskmetrics.functions.ratios import ratio
from deskmetrics.functions.text import normalize_label, parse_date
from deskmetrics.operators.tickets import join_survey_totals, with_agent, with_member
from deskmetrics.plans.models.regression import ModelSpec
from deskmetrics.sources.schemas import CHANNELS, GENDERS, PRIORITIES

# Tenure (months) and wait time (minutes) are bucketed into log2 bands, capped at these values.
_LAST_TENURE_BAND = 5
_LAST_WAIT_BAND = 12

_OPENING_FEATURE_LEVELS = {
    "channel_label": CHANNELS,
    "priority_label": PRIORITIES,
    "shift": range(13),
    "tenure_band": range(_LAST_TENURE_BAND + 1),
}

# Teams and locations have no fixed set of levels, so they use offset tables, as agents do.
_AGENT_FEATURES = ("team_label", "location_label", "agent_id")

SLA_MISS_SPEC = ModelSpec(
    is_binary=True,
    levels=_OPENING_FEATURE_LEVELS,
    offsets=dict.fromkeys(_AGENT_FEATURES, 4),
)
LOG_MINUTES_SPEC = ModelSpec(
    is_binary=False,
    levels=_OPENING_FEATURE_LEVELS,
    offsets=dict.fromkeys(_AGENT_FEATURES, 10),
)
RATING_SPEC = ModelSpec(
    is_binary=False,
    levels={
        "channel_label": CHANNELS,
        "priority_label": PRIORITIES,
        "wait_band": range(_LAST_WAIT_BAND + 1),
        "age_band": range(10, 100, 10),
        "gender_label": GENDERS,
    },
    offsets={"team_label": 10, "agent_id": 10, "member_id": 5},
)


def log_minutes() -> Column:
    """Return ln(1 + resolution minutes), or null for an open ticket or a negative duration."""
    return when(resolution_minutes() >= 0, log1p(resolution_minutes()))


def wait_band(minutes: Column) -> Column:
    """Return the log2 band of a wait time, or null if it is negative."""
    return _log2_band(minutes, _LAST_WAIT_BAND)


def _log2_band(value: Column, max_band: int) -> Column:
    return when(value >= 0, least(floor(log2(value + 1)), lit(max_band)))


def with_opening_features(
    df: DataFrame, agents: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Add the features available at ticket creation, normalizing categorical labels."""
    hire_date = parse_date("hire_date").alias("hired")
    labels = (lower(trim(name)).alias(f"{name}_label") for name in ("team", "location"))
    tenure_months = datediff(to_calendar_date("created_at"), "hired") / 30
    # Shifts 0-11 are two-hour weekday buckets; shift 12 is the weekend.
    shift = when(weekday("created_at") < 5, floor(hour("created_at") / 2)).otherwise(12)
    return with_agent(df, agents, hire_date, *labels, skew_from=skew_from).withColumns(
        {
            "channel_label": normalize_label("channel", CHANNELS),
            "priority_label": normalize_label("priority", PRIORITIES),
            "shift": shift,
            "tenure_band": _log2_band(tenure_months, _LAST_TENURE_BAND),
        }
    )


def with_member_features(
    df: DataFrame, members: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Add the member's age band and gender."""
    gender = normalize_label("gender", GENDERS).alias("gender_label")
    return with_member(df, members, age_band(), gender, skew_from=skew_from)


def build_opening_examples(
    tickets: DataFrame, agents: DataFrame, label: Column
) -> DataFrame:
    """Build one example per ticket with its creation-time features and ``label``."""
    df = with_opening_features(
        tickets.drop("member_id", "status").distinct(), agents, tickets
    )
    return df.withColumn("label", label)


def build_rating_examples(
    tickets: DataFrame, agents: DataFrame, members: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Build one example per closed ticket with all features and mean valid rating as ``label``."""
    closed = tickets.filter("closed_at IS NOT NULL")
    df = join_survey_totals(closed, surveys.filter(has_valid_rating()))
    df = with_member_features(
        with_opening_features(df, agents, closed), members, closed
    )
    return df.withColumns(
        {
            "wait_band": wait_band(resolution_minutes()),
            "label": ratio("rating_sum", "ratings"),
        }
    )
