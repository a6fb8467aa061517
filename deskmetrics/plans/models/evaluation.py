"""Time-based train/test splits and model evaluation reporting."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.operators.joins import lookup_null_safe
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.sinks import materialize, overwrite_table

log = logging.getLogger(__name__)


def get_recency_cutoff(tickets: DataFrame, days: int) -> date:
    """Return the start date of the ``days``-day window ending on the latest creation date."""
    (last_day,) = tickets.agg(to_calendar_date(F.max("created_at"))).first()
    return (last_day or date.today()) - timedelta(days=days - 1)


def split_by_recency(tickets: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split tickets into (train, test) sets, holding out the last ``days`` days for testing."""
    cutoff = lit(get_recency_cutoff(tickets, days)).cast("timestamp_ntz")
    return tickets.filter(col("created_at") < cutoff), tickets.filter(
        col("created_at") >= cutoff
    )


def with_channel_baseline(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline``: the channel's mean training ``label``, or the global mean if unseen."""
    stats = materialize(
        train_df.groupBy("channel").agg(
            avg("label").alias("baseline"), count("*").alias("rows")
        )
    )
    global_mean = stats.agg(
        F.sum(col("baseline") * col("rows")) / F.sum("rows")
    ).scalar()
    joined = lookup_null_safe(test_df, stats.drop("rows"), ["channel"])
    return joined.withColumn("baseline", coalesce("baseline", global_mean))


def report_evaluation(metrics: DataFrame, folder: SharedPath, model_name: str) -> None:
    """Write the single row of ``metrics`` to table ``<model_name>_evaluation`` and log it."""
    saved_metrics = overwrite_table(metrics, folder, f"{model_name}_evaluation")
    log.info("%s evaluation: %s", model_name, saved_metrics.first().asDict())
