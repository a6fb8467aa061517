"""Match 64-bit fingerprints within a Hamming distance using the pigeonring principle.

The bits are arranged as a ring of m segments. If two fingerprints differ in at most k bits, the ring
has a starting point from which every chain of l consecutive segments differs in at most l * k / m
bits (Qin and Xiao, 2018). With m = 2k + 1, a chain starts with two equal segments and allows one
more differing bit for every two additional segments.

The first segments of a chain serve as join keys, and the distance thresholds along the chain then
prune the candidates before their full distance is computed. Neither step causes false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from deskmetrics.operators.joins import lookup
from deskmetrics.sources.sinks import materialize

FINGERPRINT_BITS = 64
# Larger buckets are split into blocks of about this many fingerprints, which are compared pairwise.
BLOCK_SIZE = 1024


class Ring:
    """Segment masks and chain distance thresholds for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )
        self.max_distance = max_distance
        self.size = size = 2 * max_distance + 1
        masks = [
            2 ** (FINGERPRINT_BITS * (i + 1) // size)
            - 2 ** (FINGERPRINT_BITS * i // size)
            for i in range(size)
        ]
        self.segments_from = [masks[start:] + masks[:start] for start in range(size)]
        self.chains = np.array(
            [list(accumulate(segments)) for segments in self.segments_from], np.uint64
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def key_masks(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return (chain start, mask) pairs; matching fingerprints are equal under at least one mask.

        Each mask excludes one combination of segments in which a chain can differ within its
        thresholds. Longer chains produce more keys with more bits. This uses the shortest chain
        whose keys can distinguish ``num_fingerprints`` values, so that buckets stay small as the
        corpus grows.
        """
        length = min(2, self.size)
        while length + 2 < self.size and 2 ** self._key_bits(length) < num_fingerprints:
            length += 2
        exclusions = [
            excluded
            for excluded in combinations(range(length), self.budget(length))
            if all(
                num_diffs <= self.budget(pos + 1)
                for num_diffs, pos in enumerate(excluded, 1)
            )
        ]
        return [
            (start, sum(segments[pos] for pos in range(length) if pos not in excluded))
            for start, segments in enumerate(self.segments_from)
            for excluded in exclusions
        ]

    def _key_bits(self, length: int) -> float:
        return (length - self.budget(length)) * FINGERPRINT_BITS / self.size

    def linked(self, start: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs within ``max_distance`` and all thresholds from ``start``."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.size, 2):
            chain_diff = (
                diff_bits[candidates] & self.chains[start[candidates], length - 1]
            )
            candidates = candidates[np.bitwise_count(chain_diff) <= self.budget(length)]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all matching pairs.

    ``nodes`` is a materialized table of integer ``node`` ids with distinct ``fingerprint`` values.
    Instead of emitting every pair, each task runs union-find on its matches and returns one edge
    per non-root node.
    """
    ring = Ring(max_distance)
    keys = []
    for mask_index, (start, mask) in enumerate(ring.key_masks(nodes.count())):
        bucket = xxhash64(
            lit(mask_index), col("fingerprint").bitwiseAND(_to_signed_long(mask))
        )
        keys.append(struct(lit(start).alias("start"), bucket.alias("bucket")))
    bucketed = nodes.select("node", "fingerprint", inline(array(*keys)))
    num_blocks = ceil(F.count("*") / block_size).alias("blocks")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(num_blocks).filter("blocks > 1")
    )

    # Each pair of blocks in a bucket is compared in its own cell; most buckets have only one block.
    block_id = pmod(xxhash64("fingerprint"), "blocks")
    cell = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    cells = (
        lookup(bucketed, skewed_buckets, ["bucket"])
        .fillna(1, ["blocks"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(cell.alias("cell"), "start", "fingerprint", col("node").cast("bigint"))
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_build_spanning_forest(ring, *columns)), names=["a", "b"]
            )

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_edges, "a long, b long")
    )


def _to_signed_long(mask: int) -> int:
    return mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays split at cell boundaries. Input must be sorted by cell, the first column."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(columns[0], columns[0, -1])
        yield columns[:, :last_cell_start]
        buffered = columns[:, last_cell_start:]
    yield buffered


def _build_spanning_forest(
    ring: Ring,
    cell: np.ndarray,
    start: np.ndarray,
    fingerprint: np.ndarray,
    node: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Match nodes within each cell and return each non-root node with its component's minimum id."""
    ids, node_index = np.unique(node, return_inverse=True)
    root = np.arange(len(ids))
    cell_end = np.searchsorted(cell, cell, side="right")
    rows = np.arange(len(cell))
    for offset in count(1):
        rows = rows[rows + offset < cell_end[rows]]
        if not len(rows):
            break
        unmerged = rows[root[node_index[rows]] != root[node_index[rows + offset]]]
        diff_bits = (fingerprint[unmerged] ^ fingerprint[unmerged + offset]).view(
            np.uint64
        )
        matched = unmerged[ring.linked(start[unmerged], diff_bits)]
        root = _union_components(
            root, node_index[matched], node_index[matched + offset]
        )
    is_non_root = ids != ids[root]
    return ids[is_non_root], ids[root[is_non_root]]


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
