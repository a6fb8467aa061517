"""Merge-on-read tables whose write cost scales with change size, regardless of key distribution.

Data is stored as a base plus a sequence of patches. A patch contains the replacement rows for its
keys and a tombstone for each deleted key. Reads resolve each key from the latest patch that
contains it, falling back to the base.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from deskmetrics.operators.joins import semi_join, join_null_safe, anti_join
from deskmetrics.operators.sizing import estimate_size_bytes
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.versioned import VersionedTable

# Once the patches exceed this fraction of the base size, the next write compacts them into a new
# base. This bounds amortized write amplification at 6x.
MAX_PATCH_SHARE = 0.25

_BASE, _PATCHES = 0, 1


class PatchedTable:
    """A table at ``path`` with upserts and deletes by ``keys``; a key may have multiple rows.

    Writes are atomic, as in :class:`VersionedTable`.
    """

    def __init__(self, path: SharedPath, schema: StructType | str, keys: Sequence[str]):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._columns = schema.names
        storage_schema = (
            schema.toNullable().add("_patch", "long").add("_is_row", "boolean")
        )
        is_patch = col("_patch").isNotNull().cast("int")
        self._stored = VersionedTable(path, storage_schema, is_patch, gather=False)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has never been written."""
        return self._stored.version

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        if _PATCHES not in self._stored.partitions:
            return self.entries()
        return self._resolved(self._stored.read([_PATCHES]))

    def entries(self) -> DataFrame:
        """Return current rows plus superseded rows not yet compacted, which avoids a join."""
        return self._stored.read().filter("_is_row").select(*self._columns)

    def overwrite(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        metadata_columns = {"_patch": lit(None).cast("bigint"), "_is_row": lit(True)}
        self._stored.overwrite(rows.withColumns(metadata_columns), version)

    def patch(
        self,
        rows: DataFrame,
        deleting: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace all stored rows whose key is in ``rows`` or ``deleting`` with ``rows``.

        No-op if both are empty. Both are evaluated more than once, so materialize expensive inputs.
        """
        version = self.version + 1 if version is None else version
        if (
            version <= self.version
            or rows.isEmpty()
            and (deleting is None or deleting.isEmpty())
        ):
            return
        new_patch = rows.select(*self._columns, lit(True).alias("_is_row"))
        if deleting is not None:
            delete_keys, upsert_keys = (
                df.select(*self.keys).distinct() for df in (deleting, rows)
            )
            tombstones = join_null_safe(
                delete_keys, upsert_keys, self.keys, "left_anti"
            )
            new_patch = new_patch.unionByName(tombstones, allowMissingColumns=True)
        new_patch = new_patch.withColumn("_patch", lit(version).cast("bigint"))

        base = self._stored.read([_BASE])
        patches = self._stored.read([_PATCHES])
        if estimate_size_bytes(patches) > MAX_PATCH_SHARE * estimate_size_bytes(base):
            self.overwrite(self._resolved(patches.unionByName(new_patch)), version)
        else:
            self._stored.append(new_patch, version)

    def retired(self) -> list[str]:
        """List folders not referenced by the current version, for a retention job to delete."""
        return self._stored.retired()

    def _resolved(self, patches: DataFrame) -> DataFrame:
        latest_versions = patches.groupBy(*self.keys).agg(
            F.max("_patch").alias("_patch")
        )
        patched = semi_join(
            patches.filter("_is_row"), latest_versions, [*self.keys, "_patch"]
        )
        unchanged = anti_join(
            self._stored.read([_BASE]), patches, self.keys, sparse=True
        )
        return unchanged.unionByName(patched).select(*self._columns)
