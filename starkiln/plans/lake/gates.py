"""Monthly data quality gates for the silver and gold layers.

Each gate returns a report DataFrame. Pass it to ``quality.enforce_quality_gate`` to stop at the
first failed check.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of
from starkiln.functions.predicates import not_in
from starkiln.operators.joins import union_by_name
from starkiln.operators.quality import (
    Check,
    check_accepted_values,
    check_counts_match,
    check_equals,
    check_min_rows,
    check_not_null,
    check_positive,
    check_time_order,
    run_quality_gate,
)
from starkiln.plans.lake.bronze import MIN_DELIVERY_BYTES
from starkiln.plans.lake.gold import VENDOR_NAMES, gold_trips, create_gold_tables
from starkiln.plans.lake.silver import PICKUP_MONTH, as_silver, stored_silver
from starkiln.session import run_concurrently
from starkiln.sources.inputs import DELIVERY, read_input
from starkiln.sources.literal import literal_table
from starkiln.sources.monthly import Month, distinct_months


@dataclass(frozen=True)
class GateThresholds:
    """Monthly thresholds: minimum bytes, exclusive lower bound on rows, and accepted vendors."""

    min_delivery_bytes: int = MIN_DELIVERY_BYTES
    row_floor: int = 2_000_000
    accepted_vendors: tuple[int, ...] = tuple(VENDOR_NAMES)


def silver_checks(limits: GateThresholds) -> list[Check]:
    """Return the silver gate's checks. Year and month are derived from the pickup timestamp."""
    pickup_date = day_of("pickup_datetime")
    return [
        check_min_rows("row_count", limits.row_floor),
        check_positive("fare", "fare_amount"),
        check_positive("distance", "trip_distance"),
        check_positive("passengers", "passenger_count"),
        check_not_null("null_passengers", "passenger_count"),
        check_equals("year", F.year(pickup_date), F.col("file_year")),
        check_equals("month", F.month(pickup_date), F.col("file_month")),
        check_time_order("time_order", "pickup_datetime", "dropoff_datetime"),
        check_positive("duration", "trip_duration_mins"),
    ]


def gold_checks(limits: GateThresholds) -> tuple[list[Check], list[Check]]:
    """Return the gold gate's checks for its source (silver) and its target (gold)."""
    source_checks = [
        check_min_rows("silver_rows", limits.row_floor),
        check_positive("silver_fare", "fare_amount"),
        check_positive("silver_distance", "trip_distance"),
    ]
    target_checks = [
        check_counts_match("gold_rows", "silver_rows"),
        check_not_null("null_vendor", "vendor_id"),
        check_not_null("null_fare", "fare_amount"),
        check_not_null("null_borough", "pickup_borough").report_only(),
        check_accepted_values("invalid_vendor", "vendor_id", limits.accepted_vendors),
    ]
    return source_checks, target_checks


def silver_gate(
    trips: DataFrame, months: Sequence[Month], limits: GateThresholds = GateThresholds()
) -> DataFrame:
    """Run the silver checks for each month, including any of ``months`` that have no trips.

    Trips are grouped by the delivery columns if present, otherwise by the partition columns.
    """
    return _run_monthly_gate(months, (trips, silver_checks(limits)))


def gold_gate(
    silver: DataFrame,
    gold: DataFrame,
    months: Sequence[Month],
    limits: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Validate each month of gold against silver for dropped, duplicated or mislabelled rows."""
    source_checks, target_checks = gold_checks(limits)
    return _run_monthly_gate(months, (silver, source_checks), (gold, target_checks))


def both_gates(
    silver: DataFrame,
    gold: DataFrame,
    months: Sequence[Month],
    limits: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Combine the silver and gold gates, in that order, into one report that scans silver once."""
    source_checks, target_checks = gold_checks(limits)
    return _run_monthly_gate(
        months, (silver, silver_checks(limits) + source_checks), (gold, target_checks)
    )


def find_unknown_vendor_trips(
    gold: DataFrame, limits: GateThresholds = GateThresholds()
) -> DataFrame:
    """Return the trips that fail the ``invalid_vendor`` check. Null vendors are excluded."""
    return gold.filter(not_in("vendor_id", limits.accepted_vendors)).select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "pickup_zone",
        "dropoff_location_id",
        "dropoff_zone",
        "fare_amount",
        "total_amount",
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver gate on stored silver and, for comparison, on the unfiltered deliveries."""
    raw = read_input(spark, data_dir, "taxi_trips")
    # The raw report covers every delivery, so it also provides the expected months.
    raw_report = silver_gate(_to_unfiltered_silver(raw), [])
    raw_results, silver = run_concurrently(
        spark, [raw_report.collect, partial(stored_silver, spark, data_dir)]
    )
    months = sorted({Month(row.file_year, row.file_month) for row in raw_results})
    reports = {
        "silver": silver_gate(silver.read(), months),
        "unfiltered": literal_table(spark, raw_results, raw_report.schema),
    }
    combined = union_by_name(
        df.withColumn("candidate", F.lit(name)) for name, df in reports.items()
    )
    return combined.select(
        *DELIVERY,
        "candidate",
        "check_no",
        "check_name",
        "observed",
        "passed",
        "first_failure",
    )


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold gate on the stored silver and gold tables for every delivery month."""
    silver = stored_silver(spark, data_dir).read()
    gold = create_gold_tables(spark, data_dir, silver).fact.read()
    return gold_gate(
        silver,
        gold,
        distinct_months(read_input(spark, data_dir, "taxi_trips"), DELIVERY),
    )


def unknown_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold trips whose vendor is not in the accepted list."""
    return find_unknown_vendor_trips(gold_trips(spark, data_dir))


def _to_unfiltered_silver(raw: DataFrame) -> DataFrame:
    """Convert to silver columns, keeping raw passenger counts so overflows do not become nulls."""
    trips = as_silver(
        raw.withColumn("counted", F.col("passenger_count")), "counted", *DELIVERY
    )
    return trips.withColumn("passenger_count", F.col("counted"))


def _rename_to_delivery_columns(trips: DataFrame) -> DataFrame:
    if set(DELIVERY) <= set(trips.columns):
        return trips
    return trips.withColumnsRenamed(dict(zip(PICKUP_MONTH, DELIVERY)))


def _run_monthly_gate(
    months: Sequence[Month], *suites: tuple[DataFrame, list[Check]]
) -> DataFrame:
    spark = suites[0][0].sparkSession
    expected = literal_table(spark, months, "file_year int, file_month int")
    return run_quality_gate(
        [(_rename_to_delivery_columns(df), checks) for df, checks in suites],
        DELIVERY,
        expected,
    )
