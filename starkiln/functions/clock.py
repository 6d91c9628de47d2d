"""Wall-clock arithmetic and calendar keys for timestamps without a time zone.

``timestampdiff`` and ``date_trunc`` convert these timestamps through the session time zone, so
their results shift at DST transitions. ``to_date`` and ``hour`` allocate calendar objects for every
row, which costs more than reading the row. These functions use arithmetic on seconds instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 1440
_SECONDS_PER_DAY = 60 * MINUTES_PER_DAY

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = (_EPOCH - datetime.min).days * _SECONDS_PER_DAY


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00, rounded down."""
    moment = as_column(moment).cast("timestamp_ntz")
    # unix_timestamp truncates fractional seconds, which would round pre-1970 timestamps up.
    pre_epoch_seconds = (
        elapsed_seconds(timestamp_ntz_literal(datetime.min), moment)
        - _SECONDS_BEFORE_EPOCH
    )
    return F.when(
        moment >= timestamp_ntz_literal(_EPOCH), F.unix_timestamp(moment)
    ).otherwise(pre_epoch_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two timestamps, after truncating each to the second."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``seconds_between`` in minutes, to two decimal places. Rounding ties cannot occur."""
    return F.rint(seconds_between(start, end) / 60 * 100) / 100


def day_of(moment: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def date_parts(moment: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Return ``<prefix>_date``, ``<prefix>_year`` and ``<prefix>_month`` columns, keyed by name."""
    date = day_of(moment)
    return {
        f"{prefix}_date": date,
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
    }


def minute_of_day(moment: ColumnOrName) -> Column:
    """Return whole minutes since midnight, from 0 to 1,439."""
    return (F.pmod(epoch_seconds(moment), F.lit(_SECONDS_PER_DAY)) / 60).cast("int")


def hour_of_day(moment: ColumnOrName) -> Column:
    """Return whole hours since midnight, from 0 to 23."""
    return (minute_of_day(moment) / 60).cast("int")


def next_whole_minute(moment: ColumnOrName) -> Column:
    """Return the timestamp as minutes since the epoch, rounded up."""
    shifted = as_column(moment) + F.lit(timedelta(minutes=1, microseconds=-1))
    return F.floor(epoch_seconds(shifted) / 60)


def at_hour(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``date``."""
    return as_column(date).cast("timestamp_ntz") + as_column(hour) * F.lit(
        timedelta(hours=1)
    )


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(timestamp_ntz_literal(_EPOCH), F.floor(epoch_seconds(moment) / 3600))


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return month_key(date).cast("long") * 100 + F.dayofmonth(date)


def time_key(minutes: ColumnOrName) -> Column:
    """Convert minutes since midnight to an HHMM integer key."""
    minutes = as_column(minutes)
    return (F.floor(minutes / 60) * 100 + minutes % 60).cast("int")


def month_key(date: ColumnOrName) -> Column:
    """Convert a date to a YYYYMM integer key."""
    return F.year(date) * 100 + F.month(date)


def month_number(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences between months."""
    return as_column(year).cast("long") * 12 + as_column(month) - 1


def month_number_of(date: ColumnOrName) -> Column:
    """Return the ``month_number`` of a date."""
    return month_number(F.year(date), F.month(date))
