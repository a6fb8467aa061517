"""Skew-aware running totals and lag/lead values within groups of any size.

A window processes each group in one task, and the shared guest account or the automated assistant
can own a third of all tickets. :func:`scan_in_order` range-partitions large groups into slices at
sampled split points, runs the window within each slice, and merges in the other slices' results
from a small table of per-slice aggregates. Split points follow the data distribution, so a
one-minute burst is split as evenly as years of history.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from deskmetrics.functions.clock import to_column
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.operators.sizing import (
    is_small,
    get_shuffle_partitions,
    repartition_by_size,
)

# One row in CUT_SPACING is a candidate split point. At most MAX_SPLIT_POINTS are used, which
# bounds both broadcasts: the split points themselves, and at most two slice aggregates for each.
CUT_SPACING = 1024
CUTS_PER_TASK = 16
MAX_SPLIT_POINTS = 65_536


@dataclass(frozen=True)
class Scan:
    """A window calculation over the preceding or following rows in a group."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression that applies this scan to ``value``."""
        direction = desc if self.looks_ahead else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.adds_up:
            return coalesce(F.sum(value).over(window), lit(0))
        return last(value, ignorenulls=True).over(window)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Build the partial aggregate for one slice."""
        if self.adds_up:
            return F.sum(self.value)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def combine(self, slice_result: Column, carry: Column) -> Column:
        """Merge the result within a slice with the value carried over from the other slices."""
        if self.adds_up:
            return slice_result + coalesce(carry, lit(0))
        return coalesce(slice_result, carry)


def total_before(value: Column | str) -> Scan:
    """Return a scan that sums the preceding rows, or gives 0 if there are none."""
    return Scan(to_column(value), adds_up=True, looks_ahead=False)


def total_after(value: Column | str) -> Scan:
    """Return a scan that sums the following rows, or gives 0 if there are none."""
    return Scan(to_column(value), adds_up=True, looks_ahead=True)


def previous(value: Column | str) -> Scan:
    """Return a scan for the previous non-null value. Wrap ``value`` in a struct to keep nulls."""
    return Scan(to_column(value), adds_up=False, looks_ahead=False)


def following(value: Column | str) -> Scan:
    """Return a scan for the next non-null value. Wrap ``value`` in a struct to keep nulls."""
    return Scan(to_column(value), adds_up=False, looks_ahead=True)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_tiebreakers: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order_by``.

    ``rows`` must be deterministic. As with any window, ties in ``order_by`` are ordered
    arbitrarily. The ``split_tiebreakers`` columns let a split point fall between tied rows, and are
    not shuffled unless they are used downstream.
    """
    if is_small(rows):
        return rows.withColumns(
            {
                name: scan.over(scan.value, keys, order_by)
                for name, scan in scans.items()
            }
        )

    sliced = _with_slice(rows, keys, [*order_by, *split_tiebreakers])
    slice_keys = [*keys, "_slice"]
    carry_values = (
        sliced.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(*(scan.summary(order_by).alias(name) for name, scan in scans.items()))
        .select(
            *slice_keys,
            *(
                scan.over(col(name), keys, ["_slice"]).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ),
        )
    )
    slice_results = repartition_by_size(sliced, slice_keys, rows).withColumns(
        {
            f"_own_{name}": scan.over(scan.value, slice_keys, order_by)
            for name, scan in scans.items()
        }
    )
    return join_null_safe(
        slice_results, broadcast(carry_values), slice_keys, "left"
    ).select(
        *rows.columns,
        *(
            scan.combine(col(f"_own_{name}"), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def _with_slice(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row to a slice of its group.

    Adds ``_slice``, the number of the group's split points at or before the row, and ``_is_cut``,
    whether the group has any split points.
    """
    max_split_points = min(
        CUTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SPLIT_POINTS
    )
    sort_key = struct(*order_by)
    row_hash = xxhash64(*keys, *order_by)
    split_points = (
        rows.filter(pmod(row_hash, lit(CUT_SPACING)) == 0)
        .groupBy(pmod(xxhash64(row_hash), lit(max_split_points)))
        .agg(
            F.min(
                struct(row_hash.alias("_draw"), *keys, sort_key.alias("_position"))
            ).alias("cut")
        )
        .select("cut.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    sliced = join_null_safe(rows, broadcast(split_points), keys, "left").withColumn(
        "_slice", lit(0)
    )
    # Binary search, unrolled into projections so that it stays in whole-stage codegen.
    for bit in reversed(range(max_split_points.bit_length())):
        probe_index = col("_slice") + 2**bit
        is_at_or_after = try_element_at("_cuts", probe_index) <= sort_key
        sliced = sliced.withColumn(
            "_slice", when(is_at_or_after, probe_index).otherwise(col("_slice"))
        )
    sliced = sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
    # Use a generator as an optimization barrier. Otherwise the optimizer traces the join key back
    # through the projections, tripling its work with every step of the search.
    return sliced.withColumn("_slice", explode(array("_slice")))
