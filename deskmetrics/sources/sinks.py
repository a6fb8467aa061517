"""Helpers for writing output and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from deskmetrics.operators.joins import anti_join, prefilter_lookup_table
from deskmetrics.sources.folders import SharedPath, new_scratch_folder


def read_with_schema_of(rows: DataFrame, table_path: SharedPath) -> DataFrame:
    """Read the Parquet table at ``table_path`` using the schema of ``rows``."""
    return rows.sparkSession.read.schema(rows.schema).parquet(str(table_path))


def overwrite_table(rows: DataFrame, folder: SharedPath, name: str) -> DataFrame:
    """Overwrite Parquet table ``name`` in ``folder`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(str(folder / name))
    return read_with_schema_of(rows, folder / name)


def filter_new_rows(rows: DataFrame, key: str, *table_paths: SharedPath) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in none of the Parquet tables, which need not exist."""
    existing_paths = [str(path) for path in table_paths if path.exists()]
    if not existing_paths:
        return rows
    existing_keys = rows.sparkSession.read.schema(rows.select(key).schema).parquet(
        *existing_paths
    )
    return anti_join(rows, prefilter_lookup_table(existing_keys, rows, [key]), [key])


def append_new_rows(
    rows: DataFrame, folder: SharedPath, name: str, key: str
) -> DataFrame:
    """Append the rows whose unique ``key`` is not yet in the table, and return the full table.

    Keys are checked against the target table itself, so rerunning an interrupted load appends only
    the missing rows.
    """
    return append_rows(filter_new_rows(rows, key, folder / name), folder / name)


def append_rows(rows: DataFrame, table_path: SharedPath) -> DataFrame:
    """Append ``rows`` to a Parquet table, and return the full table."""
    rows.write.mode("append").parquet(str(table_path))
    return read_with_schema_of(rows, table_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    table's actual size instead of an estimate that grows with every join.
    """
    scratch_path = new_scratch_folder(rows.sparkSession, "scratch")
    rows.write.parquet(str(scratch_path))
    return read_with_schema_of(rows, scratch_path)


def make_loop_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loops where each state derives from the last.

    The returned function alternates between two dedicated scratch tables, so storage use does not
    grow with the iteration count. Only the two most recent states remain readable.
    """
    folder = new_scratch_folder(spark, "loop")
    table_names = cycle(["even", "odd"])
    return lambda state: overwrite_table(state, folder, next(table_names))


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over all rows and return them as Python values."""
    return dict(zip(aggregates, rows.agg(*aggregates.values()).first()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for multiple actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
