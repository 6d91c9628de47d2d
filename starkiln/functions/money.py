"""Exact sums and means of monetary amounts stored as doubles.

Summing doubles depends on row order, and summing high-precision decimals is several times slower.
A *total* is therefore a struct of two primitives that both sum exactly: whole blocks of 8,192
dollars, and the remainder in cents. Totals can be stored, negated and re-aggregated. They are exact
up to 7e19 dollars over 2e13 rows, and no single amount, however large, causes an overflow.

Aggregate into a named total first, then convert that column::

    totals = trips.groupBy("vendor_id").agg(sum_money("fare_amount").alias("revenue"))
    totals.withColumn("revenue", total_as_decimal("revenue", 15))
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column
from starkiln.functions.numbers import divide_half_up, finite_or_null, to_hundredths

# A power of two, so dividing a double by it loses no precision.
_BLOCK_SIZE = 8192


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts already rounded to cents into a total, ignoring NaN and infinite values."""
    amount = finite_or_null(amount)
    blocks = F.rint(amount / _BLOCK_SIZE)
    return _build_total(
        F.sum(blocks), F.sum(to_hundredths(amount - blocks * _BLOCK_SIZE).cast("long"))
    )


def add_totals(total: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum totals per group or over a window."""
    sums = [F.sum(as_column(total)[field]) for field in ("blocks", "cents")]
    return _build_total(*(expr if over is None else expr.over(over) for expr in sums))


def total_as_decimal(total_col: str, precision: int) -> Column:
    """Convert a total to ``decimal(precision, 2)``, returning null on overflow."""
    return (_total_cents(total_col) / 100).try_cast(f"decimal({precision},2)")


def total_as_double(total_col: str) -> Column:
    """Convert a total to the nearest double."""
    return F.coalesce(
        (_total_cents(total_col) / 100).cast("double"),
        _total_blocks(total_col) * _BLOCK_SIZE,
    )


def mean_as_decimal(total_col: str, count_col: str, precision: int) -> Column:
    """Return total / count as a decimal rounded half up to cents, or null on overflow."""
    cents = divide_half_up(_total_cents(total_col), F.col(count_col))
    return (cents / 100).try_cast(f"decimal({precision},2)")


def mean_as_double(total_col: str, count_col: str) -> Column:
    """Return total / count, rounded half up to cents, as the nearest double."""
    exact_mean = mean_as_decimal(total_col, count_col, 32).cast("double")
    return F.coalesce(
        exact_mean, F.try_divide(_total_blocks(total_col), count_col) * _BLOCK_SIZE
    )


def sum_decimals(amount: ColumnOrName, precision: int = 20) -> Column:
    """Sum amounts that are already decimals. An empty sum is zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).try_cast(f"decimal({precision},2)")


def _build_total(blocks: Column, cents: Column) -> Column:
    """Build a total struct from summed blocks and cents, replacing nulls with zero."""
    zero = F.lit(0)
    return F.struct(
        F.ifnull(blocks, zero).alias("blocks"), F.ifnull(cents, zero).alias("cents")
    )


def _total_blocks(total_col: str) -> Column:
    return F.col(f"{total_col}.blocks")


def _total_cents(total_col: str) -> Column:
    return _total_blocks(total_col).try_cast("decimal(22,0)") * (
        _BLOCK_SIZE * 100
    ) + F.col(f"{total_col}.cents")
