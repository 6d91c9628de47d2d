"""Backfill valid trips that cleaning dropped only because they arrived in a later month's file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of, month_key
from starkiln.functions.money import sum_money, total_as_double
from starkiln.operators.cleaning import accepted_rows
from starkiln.operators.dedupe import expand_copies, unseen_rows
from starkiln.plans.lake.rules import PICKUP, on_time, validity_rules
from starkiln.plans.lake.silver import (
    PICKUP_MONTH,
    SILVER_COLUMNS,
    as_silver,
    stored_silver,
)
from starkiln.sources.inputs import DELIVERY, TRIP_COLUMNS, read_input
from starkiln.sources.monthly import Month, MonthlyTable, distinct_months
from starkiln.sources.scratch import materialize

# Only backfilled files have this column. It is not part of the standard silver read schema.
_LATE = "arrived_late"


def find_late_trips(raw: DataFrame, loaded_months: Sequence[Month]) -> DataFrame:
    """Return valid late-arriving trips for the loaded months, with their count in ``copies``.

    Exact duplicates of trips that arrived on time are treated as resends and excluded.
    """
    pickup_date = day_of(PICKUP)
    pickup_month = F.struct(
        F.year(pickup_date).alias("file_year"), F.month(pickup_date).alias("file_month")
    )
    loaded_keys = [
        year * 100 + month for year, month in loaded_months if 1 <= month <= 12
    ]
    valid = accepted_rows(raw, validity_rules())
    candidates = valid.filter(
        (pickup_month < F.struct(*DELIVERY)) & month_key(pickup_date).isin(loaded_keys)
    )
    late_trips = unseen_rows(
        materialize(candidates.select(*TRIP_COLUMNS)), valid.filter(on_time())
    )
    return as_silver(late_trips, "copies")


def backfill_late_trips(
    raw: DataFrame, silver: MonthlyTable, loaded_months: Sequence[Month]
) -> None:
    """Append missing late trips to their silver partitions without modifying existing files.

    Previously backfilled rows are subtracted by count, so the backfill is idempotent. Rerunning
    after an interruption or a partition reload appends only the missing rows.
    """
    backfilled = (
        _read_with_late_flag(silver)
        .filter(_LATE)
        .select(*SILVER_COLUMNS, F.lit(-1).alias("copies"))
    )
    missing = (
        find_late_trips(raw, loaded_months)
        .unionByName(backfilled)
        .groupBy(*SILVER_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    new_rows = expand_copies(missing, "copies").select(
        *SILVER_COLUMNS, F.lit(True).alias(_LATE)
    )
    silver.append(new_rows)


def restated_daily_totals(silver: MonthlyTable) -> DataFrame:
    """Return daily on-time and late trip counts, with revenue before and after the backfill."""
    is_late = F.isnotnull(_LATE)
    return (
        _read_with_late_flag(silver)
        .groupBy("pickup_date")
        .agg(
            F.count_if(~is_late).alias("on_time_trips"),
            F.count_if(is_late).alias("late_trips"),
            sum_money(F.when(~is_late, F.col("fare_amount"))).alias("revenue_before"),
            sum_money("fare_amount").alias("revenue_after"),
        )
        .withColumns(
            {
                name: total_as_double(name)
                for name in ("revenue_before", "revenue_after")
            }
        )
    )


def late_trip_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, backfill late-arriving trips, and restate the daily totals."""
    raw = read_input(spark, data_dir, "taxi_trips")
    silver = stored_silver(spark, data_dir)
    backfill_late_trips(raw, silver, distinct_months(raw, DELIVERY))
    return restated_daily_totals(silver)


def _read_with_late_flag(silver: MonthlyTable) -> DataFrame:
    columns = {**SILVER_COLUMNS, _LATE: "boolean"}
    return MonthlyTable(silver.spark, silver.path, PICKUP_MONTH, columns).read()
