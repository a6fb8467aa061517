"""Versioned Parquet tables with atomic partition-level commits.

Spark's built-in partition overwrite deletes the old files before the new ones are in place, so a
failure in between loses data. It also cannot drop a partition that has become empty. Here every
change is written to a new folder and committed by creating a manifest of the live folders::

    versions/0000000007.json    {"folders": {"12": ["5f0c"], "40": ["9ab1"]}, "notes": {}}
    data/9ab1/part=40/*.parquet

Concurrent writers are not supported. Files are never deleted; see :meth:`VersionedTable.retired`.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, unix_date
from pyspark.sql.types import StructType

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.operators.joins import anti_join
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.sources.folders import SharedPath

_PARTITION_COLUMN = "part"

# Compact a partition after this many appends, so streaming writes don't accumulate small files.
MAX_APPENDS = 50


def partition_by_period(timestamp: Column | str, days: int) -> Column:
    """Return a partition expression that numbers consecutive periods of ``days`` days."""
    return floor(unix_date(to_calendar_date(timestamp)) / days)


class VersionedTable:
    """A table at ``path``, partitioned by the integer expression ``partition_expr``.

    Each write takes an optional ``version`` and is skipped if the table has already reached it,
    which makes micro-batch replays idempotent. If ``gather`` is true, new rows are rebalanced by
    partition before they are written.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType | str,
        partition_expr: Column | None = None,
        gather: bool = True,
    ):
        self.path = path
        self._gather = gather
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = lit(0) if partition_expr is None else partition_expr
        manifest_names = [
            name for name in (path / "versions").names() if name.endswith(".json")
        ]
        self.version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else -1
        )
        manifest = (
            json.loads(self._listing(self.version).read_text())
            if manifest_names
            else {}
        )
        self._folders = {
            int(part): names for part, names in manifest.get("folders", {}).items()
        }
        self.notes: dict[str, str] = manifest.get("notes", {})

    @property
    def partitions(self) -> set[int]:
        """The non-empty partitions."""
        return set(self._folders)

    def partitions_of(self, *dfs: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``dfs``."""
        partition_values = reduce(
            DataFrame.union, (df.select(self._partition) for df in dfs)
        )
        return {part for (part,) in partition_values.distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of ``partitions`` (all by default), unaffected by later writes."""
        paths = self._live_paths(self.partitions if partitions is None else partitions)
        if not paths:
            return create_literal_df(self.path.spark, [], self.schema)
        return self.path.spark.read.schema(self.schema).parquet(*paths)

    def overwrite(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(self._gathered(rows), self.partitions, version)

    def append(self, rows: DataFrame, version: int | None = None, **notes: str) -> None:
        """Append ``rows`` and record ``notes`` as table metadata in the same commit."""
        to_compact = {
            part for part, names in self._folders.items() if len(names) >= MAX_APPENDS
        }
        rows = self.read(to_compact).unionByName(rows.select(*self.schema.names))
        self._commit(self._gathered(rows), to_compact, version, **notes)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete the stored rows that match ``replacing`` on ``keys``, and insert ``rows``.

        ``replacing`` defaults to ``rows``, which is an upsert; a key found only in ``replacing``
        is deleted. Only partitions present in either input are read and rewritten. Both are
        evaluated more than once, so cache expensive inputs. For changes spread across all
        partitions, use a :class:`~deskmetrics.sources.patched.PatchedTable`.
        """
        parts = self.partitions_of(rows, *([] if replacing is None else [replacing]))
        if parts:
            unchanged = anti_join(
                self.read(parts), rows if replacing is None else replacing, keys
            )
            self._commit(
                self._placed(unchanged).union(self._gathered(rows)), parts, version
            )

    def retired(self) -> list[str]:
        """List folders not referenced by the current version, for a retention job to delete."""
        data_dir = self.path / "data"
        all_paths = {
            str(data_dir / write_id / f"{_PARTITION_COLUMN}={part}")
            for write_id in data_dir.names()
            for part in self._parts_written(write_id)
        }
        return sorted(all_paths - set(self._live_paths(self.partitions)))

    def _listing(self, version: int) -> SharedPath:
        return self.path / "versions" / f"{version:010d}.json"

    def _live_paths(self, partitions: Collection[int]) -> list[str]:
        return [
            str(self.path / "data" / write_id / f"{_PARTITION_COLUMN}={part}")
            for part in partitions
            for write_id in self._folders.get(part, [])
        ]

    def _parts_written(self, write_id: str) -> list[int]:
        names = (self.path / "data" / write_id).names()
        return [
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._partition.alias(_PARTITION_COLUMN))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Without a shuffle, every task writes a small file to every partition. Unlike
        # repartitioning, rebalancing splits a skewed partition across tasks.
        return (
            self._placed(rows).hint("rebalance", _PARTITION_COLUMN)
            if self._gather
            else self._placed(rows)
        )

    def _commit(
        self, df: DataFrame, replaced_parts: set[int], version: int | None, **notes: str
    ) -> None:
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        write_id = uuid.uuid4().hex
        df.write.partitionBy(_PARTITION_COLUMN).parquet(
            str(self.path / "data" / write_id)
        )
        folders = {
            part: names
            for part, names in self._folders.items()
            if part not in replaced_parts
        }
        for part in self._parts_written(write_id):
            folders[part] = [*folders.get(part, []), write_id]
        notes = self.notes | notes
        self._listing(version).create_text(
            json.dumps({"folders": folders, "notes": notes})
        )
        self.version, self._folders, self.notes = version, folders, notes
