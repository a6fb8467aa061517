"""Helpers for measuring shuffle and sort work from Spark's executed query plans."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the nodes of its final physical plan."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_exchanged_rows(
    dfs: Iterable[DataFrame], column: str, by: str = "Exchange"
) -> int:
    """Execute ``dfs`` and count the shuffled or broadcast rows that include ``column``.

    ``by`` is the name of the plan node to measure and defaults to shuffle exchanges.
    """
    metric = "shuffleRecordsWritten" if by == "Exchange" else "numOutputRows"
    return sum(
        node.metrics().apply(metric).value()
        for df in dfs
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == by and column in list(node.schema().fieldNames())
    )


@contextmanager
def written_tables() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written with ``DataFrameWriter.parquet`` inside the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield written_dfs
