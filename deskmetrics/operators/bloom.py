"""A blocked Bloom filter, built and probed using only DataFrame functions.

The filter is a table of 512-bit blocks. A key sets one bit in each of the eight 64-bit lanes of one
block, so a probe is a single lookup (Putze, Sanders and Singler, 2007). The filter size is capped,
which makes it safe to broadcast. Beyond that capacity the false positive rate rises, but there are
never false negatives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

LANES = 8
# Gives a false positive rate of about 0.1% for up to 16 million keys (32 MiB).
BITS_PER_KEY = 16
MAX_BLOCKS = 2**19


def possible_hits(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``build_side``, plus any false positives.

    ``rows`` is not shuffled. ``build_side`` is read twice, to size the filter and to populate it.
    """
    return rows.join(
        *_build_filter_and_conditions(rows, build_side, keys, max_blocks), "left_semi"
    )


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into :func:`possible_hits` and rows definitely not in ``build_side``."""
    blocks, is_hit = _build_filter_and_conditions(rows, build_side, keys, MAX_BLOCKS)
    return rows.join(blocks, is_hit, "left_semi"), rows.join(
        blocks, is_hit, "left_anti"
    )


def _build_filter_and_conditions(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], max_blocks: int
) -> tuple[DataFrame, list[Column]]:
    """Return the broadcast filter blocks and the join conditions that probe them with ``rows``."""
    hashes = build_side.select(xxhash64(*keys).alias("hash"))
    (num_keys,) = hashes.agg(approx_count_distinct("hash")).first()
    num_blocks = min(
        max(math.ceil(num_keys * BITS_PER_KEY / (64 * LANES)), 1), max_blocks
    )
    blocks = hashes.groupBy(pmod("hash", lit(num_blocks)).alias("block")).agg(
        *(
            bit_or(_lane_bit_mask(col("hash"), lane)).alias(f"lane_{lane}")
            for lane in range(LANES)
        )
    )
    # Cast to the build side's key types, since equal numbers of different types hash differently.
    probe_hash = xxhash64(
        *(rows[key].try_cast(build_side.schema[key].dataType) for key in keys)
    )
    bit_checks = [
        blocks[f"lane_{lane}"].bitwiseAND(_lane_bit_mask(probe_hash, lane)) != 0
        for lane in range(LANES)
    ]
    same_block = pmod(probe_hash, lit(num_blocks)) == blocks["block"]
    return broadcast(blocks), [same_block, *bit_checks]


def _lane_bit_mask(key_hash: Column, lane: int) -> Column:
    # Rehash so that bit positions are independent of the block index.
    bit_index = shiftrightunsigned(xxhash64(key_hash), 6 * lane).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
