"""Clean and load the raw member list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, upper, when

from deskmetrics.functions.text import (
    normalize_label,
    matching_condition_names,
    parse_date,
)
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.schemas import GENDERS
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog

MIN_AGE = 18
MAX_AGE = 120


def clean_members(members: DataFrame) -> DataFrame:
    """Normalize member demographics. ``rejected`` lists the columns set to null as invalid."""
    state = trim("state")
    cleaned_columns = {
        "age": when(col("age").between(MIN_AGE, MAX_AGE), col("age")),
        "gender": normalize_label("gender", GENDERS),
        "state": when(state.rlike(r"\A[A-Za-z]{2}\z"), upper(state)),
        "join_date": parse_date("join_date"),
    }
    rejection_flags = {
        name: col(name).isNotNull() & value.isNull()
        for name, value in cleaned_columns.items()
    }
    return members.select(
        "member_id",
        *(value.alias(name) for name, value in cleaned_columns.items()),
        matching_condition_names(rejection_flags).alias("rejected"),
    )


def member_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the member list as a typed table, flagging rejected values."""
    folder = resolve_output_folder(spark, output_dir, "member_typed_load")
    return overwrite_table(
        clean_members(DeskCatalog(spark, data_dir).members), folder, "typed_members"
    )
