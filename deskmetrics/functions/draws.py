"""Deterministic pseudorandom values derived from a seed, a salt and a row key.

``rand`` depends on partitioning and row order, so a retried task can produce different values.
Hashing the key gives each row the same value in every run. Different salts give independent
values for the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def random_bits(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), key)


def random_fraction(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(random_bits(key, salt, seed), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_integer(
    key: Column | str, salt: str, seed: int, low: int, high: int
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return pmod(random_bits(key, salt, seed), lit(high - low + 1)) + low


def random_choice(
    key: Column | str, salt: str, seed: int, options: Sequence[str]
) -> Column:
    """Choose one of ``options`` with equal probability."""
    position = random_integer(key, salt, seed, 1, len(options))
    return element_at(lit(list(options)), position.cast("int"))
