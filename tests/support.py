"""Test helpers for building small help desk datasets and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic import dataframe as classic
from pyspark.sql.pandas.types import to_arrow_schema

from deskmetrics.jobs import Job, get_equivalent_sql
from deskmetrics.operators import ordered
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.schemas import SCHEMAS


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or mappings.

    Omitted columns are null.
    """
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_desk(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(sql))


def expected_rows(job: Job, data_dir: str) -> pa.Table:
    return run_sql(get_equivalent_sql(job), data_dir)


@contextmanager
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans by disabling auto-broadcast and splitting even small groups."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with mock.patch.object(ordered, "CUT_SPACING", 4):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_before_commit(table_name: str, version: int):
    """Return a patch that crashes after a table version's data is written but before its commit."""
    create_text = SharedPath.create_text

    def create_or_crash(path: SharedPath, text: str) -> None:
        if path.uri.endswith(f"/{table_name}/versions/{version:010d}.json"):
            raise SimulatedCrash
        create_text(path, text)

    return mock.patch.object(SharedPath, "create_text", create_or_crash)


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under ``folder``, searching recursively."""
    return {
        file: pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    }


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plans of write, count and collect actions across all threads."""
    plans: list[str] = []

    def patch_action(target_cls: type, name: str, get_df):
        action = getattr(target_cls, name)

        def record_and_run(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return mock.patch.object(target_cls, name, record_and_run)

    with ExitStack() as patches:
        for name in ("parquet", "csv", "save"):
            patches.enter_context(
                patch_action(DataFrameWriter, name, lambda writer: writer._df)
            )
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(patch_action(classic.DataFrame, name, lambda df: df))
        yield plans


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a canonical order, using floats only as tie-breakers."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``.

    If both inputs are DataFrames or Arrow tables, column names and types must also match.
    """
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        schemas = [
            [(f.name, str(f.type)) for f in t.schema] for t in (actual, expected)
        ]
        assert schemas[0] == schemas[1], schemas

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
