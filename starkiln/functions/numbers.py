"""Decimal rounding of doubles.

Spark's ``round`` and decimal casts convert every double to a string and parse it back, which
dominates the cost of a scan. Most amounts already fit the target scale, so these functions use a
fast path that skips the conversion for them.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def round_half_up(value: ColumnOrName, places: int = 2) -> Column:
    """Round a double's decimal representation, with ties away from zero: 1.005 becomes 1.01."""
    value = as_column(value)
    is_rounded = F.rint(value * 10**places) / 10**places == value
    # Adding 0.0 normalizes negative zero, matching F.round.
    return F.when(is_rounded, value + 0.0).otherwise(F.round(value, places))


def to_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Cast a double to decimal, with ties away from zero. NaN, infinity and overflow yield null."""
    value = as_column(value)
    target_type = f"decimal({precision},{scale})"
    unscaled = F.rint(value * 10**scale)
    use_fast_path = (unscaled / 10**scale == value) & (F.abs(unscaled) < 2**31)
    scaled = unscaled.cast("int") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(use_fast_path, scaled.try_cast(target_type)).otherwise(
        value.try_cast(target_type)
    )


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a double with two decimal places to whole hundredths for exact sums and comparisons."""
    return F.rint(as_column(value) * 100)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round once, with ties away from zero.

    Decimal division already rounds to six places, so rounding its result would double-round.
    The divisor must be non-negative; division by zero returns null.
    """
    numerator = 2 * F.abs(dividend.cast("decimal(30,0)")) + divisor
    quotient = F.try_divide(
        numerator - F.try_mod(numerator, 2 * divisor), 2 * divisor
    ).cast("decimal(30,0)")
    return (F.signum(dividend).cast("byte") * quotient).cast("decimal(30,0)")
