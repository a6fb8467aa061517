"""Ratios of totals. Division by zero returns null, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, try_divide, when

from deskmetrics.functions.clock import to_column


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double."""
    return try_divide(to_column(numerator).cast("double"), denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, using a single division so equal ratios compare equal."""
    return ratio(to_column(numerator) * 100, denominator)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide an integer by a count, rounding exactly to two decimals with ties away from zero.

    Floating-point error can round a tie the wrong way (23 / 160 * 100 gives 14.37, not
    14.38), so the hundredths are computed with integer division.
    """
    numerator = to_column(numerator).cast("decimal(30,0)")
    denominator = nullif(to_column(denominator), lit(0))
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        call_function("div", numerator * 200 + rounding_offset, denominator * 2) / 100
    )


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(to_column(numerator) * 100, denominator)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
