"""Silver layer: valid trips with a standardized schema, rounded amounts, dates and duration."""

import logging
from collections.abc import Iterable
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import date_parts, duration_minutes
from starkiln.functions.numbers import round_half_up
from starkiln.operators.cleaning import accepted_rows, cast_columns, rejected_rows
from starkiln.operators.keys import number_rows
from starkiln.operators.profile import match_counts, numeric_statistics
from starkiln.plans.lake.bronze import delivered_months, limit_deliveries_per_task
from starkiln.plans.lake.profiles import MEASURES, defect_counts
from starkiln.plans.lake.rules import DROPOFF, PICKUP, cleaning_rules
from starkiln.sources.inputs import DELIVERY, FEED_COLUMNS, TRIP_COLUMNS, read_input
from starkiln.sources.monthly import (
    Month,
    MonthlyTable,
    limit_months_per_task,
    distinct_months,
)
from starkiln.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Maps raw column names (case-insensitive) to silver column names.
RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
ROUNDED_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")

SILVER_COLUMNS = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "pickup_date": "date",
    "pickup_year": "int",
    "pickup_month": "int",
    "trip_duration_mins": "double",
}
PICKUP_MONTH = ("pickup_year", "pickup_month")
ROUTE = ("pickup_location_id", "dropoff_location_id")

TRIP_KEY_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE,
    "vendor_id",
    "total_amount",
)
KEYS_PER_MONTH = 10**10


class SilverLoadReport(NamedTuple):
    """Metrics for a silver load. ``profile`` and ``statistics`` describe the raw input."""

    rows_read: int
    rows_kept: int
    rows_removed: int
    profile: dict[str, int]
    statistics: list[dict[str, Any]]
    stored_rows: dict[Month, int]


def silver_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the silver table at ``path``, partitioned by pickup year and month."""
    return MonthlyTable(spark, path, PICKUP_MONTH, SILVER_COLUMNS)


def as_silver(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Transform raw trips to the silver schema without filtering, keeping ``passthrough_cols``."""
    return raw.select(*_silver_expressions().values(), *passthrough_cols)


def clean_trips(raw: DataFrame) -> DataFrame:
    """Filter and transform batch or streaming raw trips into silver rows. Does not deduplicate."""
    # A valid trip's pickup month equals its delivery month. Deriving it from the delivery columns
    # lets month filters prune raw files.
    month_exprs = {
        target: F.col(source).cast("int").alias(target)
        for target, source in zip(PICKUP_MONTH, DELIVERY)
    }
    return accepted_rows(raw, cleaning_rules()).select(
        *(_silver_expressions() | month_exprs).values()
    )


def load_silver(raw: DataFrame, silver: MonthlyTable) -> SilverLoadReport:
    """Overwrite silver partitions for the deliveries in ``raw``, profiling it in the same scan."""
    input_metrics = Observation()
    output_metrics = Observation()
    statistics = F.array(*map(numeric_statistics, MEASURES)).alias("statistics")
    trips = clean_trips(
        limit_deliveries_per_task(raw).observe(
            input_metrics, statistics, *defect_counts()
        )
    )
    silver.replace(
        trips.observe(output_metrics, F.count("*").alias("rows")),
        _months_to_overwrite(raw, silver),
    )

    profile = dict(input_metrics.get)
    rows_read = profile.pop("row_count")
    column_stats = profile.pop("statistics")
    report = SilverLoadReport(
        rows_read=rows_read,
        rows_kept=output_metrics.get["rows"],
        rows_removed=rows_read - output_metrics.get["rows"],
        profile=profile,
        statistics=[row.asDict() for row in column_stats],
        stored_rows={
            Month(y, m): row_count
            for y, m, row_count in silver.partition_counts().collect()
        },
    )
    log.info("Loaded %s: %s", silver.path, report)
    return report


def quarantine_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the table of rejected raw trips at ``path``, partitioned by delivery month."""
    columns = {
        **FEED_COLUMNS["taxi_trips"],
        "first_reason": "string",
        "reasons": "string",
    }
    return MonthlyTable(spark, path, DELIVERY, columns)


def load_quarantine(raw: DataFrame, quarantine: MonthlyTable) -> dict[str, int]:
    """Overwrite quarantine partitions for the deliveries in ``raw``.

    Returns the number of rows that violate each rule.
    """
    rules = cleaning_rules()
    violation_counts = Observation()
    violations = {name: F.find_in_set(F.lit(name), "reasons") > 0 for name in rules}
    rejected_trips = cast_columns(
        rejected_rows(limit_deliveries_per_task(raw), rules), quarantine.columns
    )
    quarantine.replace(
        rejected_trips.observe(violation_counts, *match_counts(violations)),
        _months_to_overwrite(raw, quarantine),
    )
    log.info("Quarantined in %s: %s", quarantine.path, violation_counts.get)
    return violation_counts.get


def with_trip_keys(trips: DataFrame, keys_per_month: int = KEYS_PER_MONTH) -> DataFrame:
    """Add the surrogate ``trip_key``: ``YYYYMM * keys_per_month`` plus the row number in the month.

    Keys depend only on trips in the same month, so reloading one month does not affect the others.
    """
    numbered = number_rows(trips, TRIP_KEY_ORDER, "trip_key", within=PICKUP_MONTH)
    return numbered.withColumn(
        "trip_key", _month_key_offset(keys_per_month) + F.col("trip_key")
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver rows for ``data_dir`` without writing them."""
    return clean_trips(read_input(spark, data_dir, "taxi_trips"))


def stored_silver(spark: SparkSession, data_dir: str) -> MonthlyTable:
    """Write the silver rows for ``data_dir`` to a scratch table and return the table."""
    silver = silver_table(spark, scratch_folder(spark, "silver"))
    months = delivered_months(read_input(spark, data_dir, "taxi_trips"))
    silver.replace(
        limit_months_per_task(silver_trips(spark, data_dir), PICKUP_MONTH, months)
    )
    return silver


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all deliveries into a silver table, then read it back."""
    silver = silver_table(spark, scratch_folder(spark, "silver"))
    load_silver(read_input(spark, data_dir, "taxi_trips"), silver)
    return silver.read()


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and return the row count of each monthly partition."""
    return stored_silver(spark, data_dir).partition_counts()


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected raw trip unchanged, along with all the rules it violates."""
    quarantine = quarantine_table(spark, scratch_folder(spark, "quarantine"))
    load_quarantine(read_input(spark, data_dir, "taxi_trips"), quarantine)
    return quarantine.read()


def assign_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver trip a deterministic surrogate key, sequential within its month."""
    trips = silver_trips(spark, data_dir).select(*PICKUP_MONTH, *TRIP_KEY_ORDER)
    return with_trip_keys(trips).select("trip_key", *TRIP_KEY_ORDER)


@cache
def _silver_expressions() -> dict[str, Column]:
    """Map each silver column name to its expression over the raw columns."""
    exprs = {
        **{RENAMES.get(name, name): F.col(name) for name in TRIP_COLUMNS},
        **{name: round_half_up(name) for name in ROUNDED_COLUMNS},
        **date_parts(PICKUP, "pickup"),
        "trip_duration_mins": duration_minutes(PICKUP, DROPOFF),
    }
    return {
        name: exprs[name].try_cast(dtype).alias(name)
        for name, dtype in SILVER_COLUMNS.items()
    }


def _month_key_offset(keys_per_month: int) -> Column:
    offset = (
        F.col("pickup_year").cast("long") * 100 + F.col("pickup_month")
    ) * keys_per_month
    overflow_error = F.raise_error(
        "a month has more trips than keys; raise keys_per_month"
    )
    return F.when(F.col("trip_key") <= keys_per_month, offset).otherwise(overflow_error)


def _months_to_overwrite(raw: DataFrame, table: MonthlyTable) -> Iterable[Month]:
    """Return the months to overwrite even if a delivery yields no rows (none on initial load)."""
    return distinct_months(raw, DELIVERY) if table.exists() else ()
