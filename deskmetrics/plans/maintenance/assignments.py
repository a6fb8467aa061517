"""Agent team and location history as a Type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from deskmetrics.operators.ordered import (
    following,
    previous,
    scan_in_order,
    total_before,
)
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog


def build_assignment_periods(moves: DataFrame) -> DataFrame:
    """Return one row per period in which an agent's team and location were unchanged.

    If an agent's moves share an effective time, the highest ``move_id`` is used. Each agent's
    periods are contiguous, and the current one has a null ``valid_to``.
    """
    partition_keys = ["agent_id"]
    sort_keys = ["valid_from"]
    deduplicated_moves = moves.groupBy(
        *partition_keys, col("effective_at").alias("valid_from")
    ).agg(max_by(struct("team", "location"), "move_id").alias("assignment"))
    changes = materialize(
        scan_in_order(
            deduplicated_moves, partition_keys, sort_keys, before=previous("assignment")
        )
        .filter(~col("assignment").eqNullSafe(col("before")))
        .drop("before")
    )
    periods = scan_in_order(
        changes,
        partition_keys,
        sort_keys,
        earlier=total_before(lit(1)),
        valid_to=following("valid_from"),
    )
    return periods.select(
        *partition_keys,
        (col("earlier") + 1).cast("int").alias("version"),
        "assignment.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def agent_assignment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each agent's team and location assignments with their validity periods."""
    folder = resolve_output_folder(spark, output_dir, "agent_assignment_history")
    periods = build_assignment_periods(DeskCatalog(spark, data_dir).moves)
    return overwrite_table(periods, folder, "agent_assignments")
