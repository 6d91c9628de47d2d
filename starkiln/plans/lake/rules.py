"""Validation rules for raw trips.

The thresholds apply to values rounded to two decimal places, but the predicates are expressed on
the raw columns. They therefore run before any columns are rounded or derived, and most are pushed
down to the Parquet reader.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of, seconds_between
from starkiln.functions.predicates import in_month, rounded_between
from starkiln.operators.cleaning import Rules

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Upper bounds for a plausible trip.
MAX_MILES = 500
MAX_PASSENGERS = 6
MAX_MINUTES = 300


@cache
def validity_rules() -> Rules:
    """Return the validation rules that do not depend on a trip's delivery month."""
    duration_mins = seconds_between(PICKUP, DROPOFF) / 60
    return {
        "fare": rounded_between("fare_amount", above=0),
        "distance": rounded_between("trip_distance", above=0, below=MAX_MILES),
        "passengers": F.col("passenger_count").between(1, MAX_PASSENGERS),
        "total": rounded_between("total_amount", above=0),
        "time_order": F.col(PICKUP) < F.col(DROPOFF),
        "duration": rounded_between(duration_mins, above=0, below=MAX_MINUTES),
    }


@cache
def on_time() -> Column:
    """Return a predicate that checks whether a trip's pickup falls in its delivery month."""
    return in_month(day_of(PICKUP), F.col("file_year"), F.col("file_month"))


def cleaning_rules() -> Rules:
    """Return all rules that a trip must pass to be loaded into silver."""
    return {**validity_rules(), "period": on_time()}
