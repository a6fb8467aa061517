"""Helpers for reading corpus tables and passing input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows`, adding or overwriting ``new_columns``."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``excluded_ids`` on ``doc_id`` (null-safe)."""
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
