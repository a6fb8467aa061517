"""Clean and load the raw agent roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, struct, trim

from deskmetrics.functions.text import matching_condition_names, parse_date
from deskmetrics.operators.joins import lookup
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog

_LABEL_COLUMNS = ("team", "location")


def clean_agents(agents: DataFrame) -> DataFrame:
    """Parse hire dates and normalize each team and location to a canonical spelling.

    There is no reference list of teams or locations, so among spellings that differ only in case
    and surrounding spaces the most frequent is used, with ties broken by code point order. Blank
    strings become null. ``corrected`` lists the columns that were normalized or set to null.
    """
    join_keys = {
        f"{name}_key": nullif(lower(trim(name)), lit("")) for name in _LABEL_COLUMNS
    }
    joined = keyed_agents = agents.withColumns(join_keys)
    for name, key in zip(_LABEL_COLUMNS, join_keys):
        canonical_labels = (
            keyed_agents.groupBy(key, trim(name).alias("spelling"))
            .count()
            .groupBy(key)
            .agg(
                F.min(struct(-col("count"), "spelling"))["spelling"].alias(
                    f"usual_{name}"
                )
            )
        )
        joined = lookup(joined, canonical_labels, [key], skew_from=keyed_agents)

    hire_date = parse_date("hire_date")
    correction_flags = {
        name: ~col(name).eqNullSafe(col(f"usual_{name}")) for name in _LABEL_COLUMNS
    }
    correction_flags["hire_date"] = col("hire_date").isNotNull() & hire_date.isNull()
    return joined.select(
        "agent_id",
        "name",
        *(col(f"usual_{name}").alias(name) for name in _LABEL_COLUMNS),
        hire_date.alias("hire_date"),
        matching_condition_names(correction_flags).alias("corrected"),
    )


def agent_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the roster as a typed table with normalized team and location names."""
    folder = resolve_output_folder(spark, output_dir, "agent_typed_load")
    return overwrite_table(
        clean_agents(DeskCatalog(spark, data_dir).agents), folder, "typed_agents"
    )
