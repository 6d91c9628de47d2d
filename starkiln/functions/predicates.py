"""Row-level predicates for data cleaning and change detection."""

import math
from collections.abc import Iterable
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Check whether a condition is false or null, i.e. a filter on it would drop the row."""
    return ~F.coalesce(condition, F.lit(False))


def rounded_between(
    value: ColumnOrName,
    above: float = -math.inf,
    below: float = math.inf,
    places: int = 2,
) -> Column:
    """Check whether a value, rounded half away from zero, is strictly between two bounds.

    Adjusts the bounds instead of rounding the value, which allows predicate pushdown to the
    Parquet reader. NaN and infinite values return false.
    """
    value = as_column(value)
    step = Decimal(1).scaleb(-places)
    lower_check = value > above
    upper_check = value < below
    if math.isfinite(above):
        bound = float(Decimal(str(above)).quantize(step, ROUND_FLOOR) + step / 2)
        lower_check = value >= bound if bound > 0 else value > bound
    if math.isfinite(below):
        bound = float(Decimal(str(below)).quantize(step, ROUND_CEILING) - step / 2)
        upper_check = value < bound if bound > 0 else value <= bound
    return lower_check & upper_check


def in_month(date_col: ColumnOrName, year: Column | int, month: Column | int) -> Column:
    """Check whether a date falls in the given year and month."""
    return (F.year(date_col) == year) & (F.month(date_col) == month)


def not_in(value: ColumnOrName, accepted_values: Iterable[object]) -> Column:
    """Check whether a value is non-null and not one of the accepted values."""
    value = as_column(value)
    return value.isNotNull() & ~value.isin(list(accepted_values))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check null-safe inequality, including for structs. Null equals only null, NaN only NaN."""
    return ~as_column(left).eqNullSafe(as_column(right))
