"""Skew-aware equi-joins.

A side is broadcast only if it passes a size check. Otherwise, hot keys are detected by sampling and
salted: their rows are distributed across several tasks, and the matching rows on the other side
are replicated to each. All other keys are joined as usual.
"""

import math
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from deskmetrics.operators.bloom import split_by_bloom_filter
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.operators.sizing import (
    is_small,
    get_input_source_types,
    get_shuffle_partitions,
    repartition_by_size,
)

# Approximate sample size per shuffle partition. A key with more than half an average task's rows is
# hot. Each of its splits is a tenth of an average task, since several may hash to the same task.
_SAMPLE_ROWS_PER_TASK = 100
_HOT_KEY_MIN_SAMPLE_ROWS = 50
_SAMPLE_ROWS_PER_SPLIT = 10

_GRID_COLUMNS = ("_rows", "_cols")
_CELL_COLUMNS = ("_row", "_col")
_SALT_COLUMN = "_salt"

HotKeys = dict[tuple, int]


class SkewProfile:
    """A table's hot keys for several sets of key columns, computed lazily from a single sample.

    Hot keys only affect partitioning, so sampling never changes the result of a join.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self._rows = rows
        self._key_sets = [tuple(keys) for keys in key_sets]

    def hot(self, keys: Sequence[str]) -> HotKeys:
        """Return the hot values of ``keys``, including null, mapped to their split counts.

        At most a few per shuffle partition are returned, regardless of table size.
        """
        return self._found[self._key_sets.index(tuple(keys))]

    def salted(self, *tables: DataFrame) -> DataFrame:
        """Salt the table if needed, so duplicates stay distributed in all joins with ``tables``."""
        needs_salt = not all(map(is_small, tables)) and any(self._found)
        return _with_salt(self._rows) if needs_salt else self._rows

    @cached_property
    def _found(self) -> list[HotKeys]:
        hot_keys_by_set: list[HotKeys] = [{} for _ in self._key_sets]
        if is_small(self._rows):
            return hot_keys_by_set
        sample_size = _SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(
            self._rows.sparkSession
        )
        columns = dict.fromkeys(key for keys in self._key_sets for key in keys)
        key_structs = [
            when(col("_set") == set_index, struct(*keys)).alias(f"_key_{set_index}")
            for set_index, keys in enumerate(self._key_sets)
        ]
        frequent_keys = (
            self._rows.select(*columns)
            .sample(min(1.0, sample_size / max(self._rows.count(), 1)), seed=0)
            .withColumn("_set", explode(lit(list(range(len(hot_keys_by_set))))))
            .groupBy("_set", *key_structs)
            .agg(count("*").alias("_hits"))
            .filter(col("_hits") > _HOT_KEY_MIN_SAMPLE_ROWS)
            .orderBy(desc("_hits"))
            .take(2 * len(hot_keys_by_set) * sample_size // _HOT_KEY_MIN_SAMPLE_ROWS)
        )
        for set_index, *keys, sample_count in frequent_keys:
            hot_keys_by_set[set_index][tuple(keys[set_index])] = math.ceil(
                sample_count / _SAMPLE_ROWS_PER_SPLIT
            )
        return hot_keys_by_set


SkewSource = DataFrame | SkewProfile | None


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(rows: DataFrame | SkewProfile, keys: Sequence[str]) -> HotKeys:
    """Return the hot values of ``keys`` and their split counts. See :meth:`SkewProfile.hot`."""
    return (rows if isinstance(rows, SkewProfile) else SkewProfile(rows, keys)).hot(
        keys
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], skew_from: SkewSource = None
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` that has at most one row per key.

    ``skew_from`` is sampled for hot keys in place of ``rows``. Pass the stored table that ``rows``
    is derived from, so that sampling does not recompute upstream shuffles.
    """
    if is_small(table):
        return rows.join(broadcast(table), list(keys), "left")
    hot_keys = find_hot_keys(rows if skew_from is None else skew_from, keys)
    return salted_left_join(rows, table, keys, hot_keys, {})


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`lookup`, but with null-safe key equality."""
    return _salted_join_null_safe(rows, table, keys, "left")


def left_join_many(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], skew_from: SkewSource = None
) -> DataFrame:
    """Like :func:`lookup`, but the right side may have duplicate keys and may also be skewed."""
    if is_small(right):
        return rows.join(broadcast(right), list(keys), "left")
    hot_left = find_hot_keys(rows if skew_from is None else skew_from, keys)
    hot_right = {
        key: num_splits
        for key, num_splits in find_hot_keys(right, keys).items()
        if None not in key
    }
    return salted_left_join(rows, right, keys, hot_left, hot_right)


def lookup_and_join_many(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    right: DataFrame,
    keys: Sequence[str],
    skew: SkewProfile,
) -> DataFrame:
    """Run :func:`lookup` with ``table`` on ``key`` and :func:`left_join_many` on ``keys``.

    ``key`` must be one of ``keys``, so a single shuffle on it can serve both joins, with hot values
    of ``key`` split by the remaining keys. The joins are salted separately only if a full composite
    key is hot. ``skew`` is the profile of ``rows`` for both ``[key]`` and ``keys``.
    """
    if is_small(table):
        return lookup(left_join_many(rows, right, keys, skew), table, [key], skew)
    if is_small(right):
        return left_join_many(lookup(rows, table, [key], skew), right, keys, skew)
    right = right.dropna(subset=list(keys))
    right_skew = SkewProfile(right, [key], keys)
    if skew.hot(keys) or right_skew.hot(keys):
        rows = lookup(_with_salt(rows), table, [key], skew)
        return salted_left_join(
            rows, right, keys, skew.hot(keys), right_skew.hot(keys)
        ).drop(_SALT_COLUMN)
    hot_keys = Counter(skew.hot([key])) | Counter(right_skew.hot([key]))
    return _join_in_one_shuffle(
        rows.drop(_SALT_COLUMN), table, key, right, keys, hot_keys
    )


def semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``right``, using null-safe equality.

    Set ``sparse`` if most rows have no match. If the right keys are too large to broadcast, they
    are then loaded into a Bloom filter, and only rows that pass it are shuffled for the exact join.
    This reads both inputs more than once, so they must be deterministic.
    """
    return _filter_by_keys(rows, right.select(*keys), keys, "left_semi", sparse)


def anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``right``; the complement of :func:`semi_join`."""
    return _filter_by_keys(rows, right.select(*keys), keys, "left_anti", sparse)


def prefilter_lookup_table(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``rows`` if they can be broadcast, or return it unchanged.

    The left side of a left join can't be broadcast however small it is, but a broadcast semi-join
    on its keys still avoids shuffling the full right side.
    """
    return semi_join(table, rows, keys) if is_small(rows.select(*keys)) else table


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Left-join ``left`` to ``right`` on ``keys``, salting the given hot keys.

    Every key in ``hot_right`` must occur in ``right``.
    """
    if not hot_left and not hot_right:
        return left.join(right, list(keys), "left")
    flagged_right = right.dropna(subset=list(keys)).withColumn("_found", lit(True))
    salted_left, salted_right = _salt_join_inputs(
        left, flagged_right, keys, hot_left, hot_right
    )
    return (
        salted_left.join(salted_right, [*keys, *_CELL_COLUMNS], "left")
        # A key salted on the right matches in at least one cell, so drop its unmatched replicas.
        .filter(col("_found") | (col("_cols") == 1)).drop(
            *_CELL_COLUMNS, *_GRID_COLUMNS, "_found"
        )
    )


def _join_in_one_shuffle(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Co-partition all three inputs by ``key`` and split id, and join within those partitions.

    Joining on ``keys`` would add a shuffle, so each row instead collects its matches in ``right``
    using a window over the union of both sides. The keys of ``right`` must not be null.
    """
    other_keys = [name for name in keys if name != key]
    schema = rows.select(key).schema.toNullable().add("_splits", "integer")
    split_records = [(*value, num_splits) for value, num_splits in hot_keys.items()]
    split_counts = broadcast(
        create_literal_df(rows.sparkSession, split_records, schema)
    )

    def with_split_id(df: DataFrame, split_id: Column) -> DataFrame:
        with_counts = join_null_safe(df, split_counts, [key], "left").fillna(
            1, ["_splits"]
        )
        return with_counts.withColumn("_split", split_id).drop("_splits")

    packed_right = right.select(
        *keys, struct(*right.drop(*keys).columns).alias("_match")
    )
    unioned = rows.unionByName(packed_right, allowMissingColumns=True)
    unioned = with_split_id(unioned, pmod(xxhash64(*other_keys), "_splits").cast("int"))
    replicated_table = with_split_id(
        table, explode(sequence(lit(0), col("_splits") - 1))
    )
    is_left_row = col("_match").isNull()
    # A left row's frame holds all its matches. A right row's is empty, which keeps the cost linear.
    match_window = (
        Window.partitionBy(key, "_split", *other_keys)
        .orderBy(is_left_row.cast("int"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_size(unioned, [key, "_split"], rows, right, table)
        .withColumn("_matches", collect_list("_match").over(match_window))
        .filter(is_left_row)
        .join(replicated_table.hint("merge"), [key, "_split"], "left")
        .select("*", inline_outer("_matches"))
        .drop("_split", "_match", "_matches")
    )


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str, sparse: bool
) -> DataFrame:
    if is_small(keys_df):
        return _salted_join_null_safe(rows, keys_df, keys, how)
    if not sparse:
        return _salted_join_null_safe(rows, keys_df.distinct(), keys, how)
    candidates, unmatched = split_by_bloom_filter(rows, keys_df, keys)
    filtered = _salted_join_null_safe(
        candidates, keys_df.distinct(), keys, how, skew_from=rows
    )
    return filtered if how == "left_semi" else unmatched.unionByName(filtered)


def _salted_join_null_safe(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_from: SkewSource = None,
) -> DataFrame:
    if is_small(table):
        return join_null_safe(rows, broadcast(table), keys, how)
    hot_keys = find_hot_keys(rows if skew_from is None else skew_from, keys)
    if not hot_keys:
        return join_null_safe(rows, table, keys, how)
    salted_left, salted_right = _salt_join_inputs(rows, table, keys, hot_keys, {})
    return join_null_safe(salted_left, salted_right, [*keys, *_CELL_COLUMNS], how).drop(
        *_CELL_COLUMNS, *_GRID_COLUMNS
    )


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key over a two-dimensional grid; all other keys use a single cell.

    Each left record is replicated across one row of its key's grid and each right record across
    one column, so every matching pair is joined in exactly one cell.
    """
    grid_shapes = [
        (*key, hot_left.get(key, 1), hot_right.get(key, 1))
        for key in hot_left | hot_right
    ]
    schema = (
        left.select(*keys)
        .schema.toNullable()
        .add("_rows", "integer")
        .add("_cols", "integer")
    )
    grids = broadcast(create_literal_df(left.sparkSession, grid_shapes, schema))

    def assign_cells(df: DataFrame, hot_keys: HotKeys, axis: int) -> DataFrame:
        # A side without hot keys needs no salt; a stream-static join's static side can't have one.
        salted, salt = (_with_salt(df), col(_SALT_COLUMN)) if hot_keys else (df, lit(0))
        replica_index = explode(sequence(lit(0), col(_GRID_COLUMNS[1 - axis]) - 1))
        return (
            join_null_safe(salted, grids, keys, "left")
            .fillna(1, list(_GRID_COLUMNS))
            .withColumns(
                {
                    _CELL_COLUMNS[axis]: pmod(salt, _GRID_COLUMNS[axis]),
                    _CELL_COLUMNS[1 - axis]: replica_index,
                }
            )
        )

    salted_left = assign_cells(left, hot_left, 0)
    salted_right = assign_cells(right, hot_right, 1)
    if _SALT_COLUMN not in left.columns:
        salted_left = salted_left.drop(_SALT_COLUMN)
    return salted_left, salted_right.drop(*_GRID_COLUMNS, _SALT_COLUMN)


def _with_salt(rows: DataFrame) -> DataFrame:
    """Add the salt column used to distribute a hot key's rows, unless it already exists.

    The salt must be deterministic across task retries. Rows scanned from files have a stable order
    and are salted by row id, which spreads duplicates even if they are all in one file. After a
    shuffle only the partition id is stable, but no partition is oversized at that point. Rows from
    any other source, such as a union of the two, are first sorted within partitions.
    """
    if _SALT_COLUMN in rows.columns:
        return rows
    source_types = {"shuffle"} if rows.isStreaming else get_input_source_types(rows)
    if source_types == {"shuffle"}:
        return rows.withColumn(_SALT_COLUMN, spark_partition_id())
    if source_types != {"scan"}:
        rows = rows.sortWithinPartitions(xxhash64(*rows.columns))
    return rows.withColumn(_SALT_COLUMN, F.hash(monotonically_increasing_id()))
