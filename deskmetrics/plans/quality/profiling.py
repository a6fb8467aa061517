"""Profile columns to detect nulls, skew and oversized values before they affect a refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, when

from deskmetrics.sources.tables import CORE_TABLES, DeskCatalog


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for every column.

    All columns are profiled in a single scan. Values are compared as strings, which is lossless
    for integers and timestamps.
    """
    frequencies = (
        df.select(*(col(name).cast("string") for name in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    is_null = col("value").isNull()
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
            F.max(when(is_string, length("value"))).alias("max_length"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables."""
    catalog = DeskCatalog(spark, data_dir)
    profiles = [profile_columns(catalog.read(name), name) for name in CORE_TABLES]
    return reduce(DataFrame.unionByName, profiles)
