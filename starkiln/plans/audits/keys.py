"""Primary key validation and duplicate trip detection for the raw feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.columns import constant_array
from starkiln.operators.constraints import primary_key_report
from starkiln.operators.dedupe import group_duplicates
from starkiln.plans.lake.rules import DROPOFF, PICKUP
from starkiln.session import run_concurrently
from starkiln.sources.inputs import DELIVERY, TRIP_COLUMNS, read_input
from starkiln.sources.monthly import distinct_months

# Trips have no ID. These columns are the closest approximation of a unique key.
TRIP_NATURAL_KEY = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")

EXPECTED_PRIMARY_KEYS = {
    "taxi_trips": TRIP_NATURAL_KEY,
    "taxi_zones": ("location_id",),
    "trip_ledger": ("trip_id",),
    "trip_appends": ("trip_id",),
    "customer_history": ("surrogate_key",),
    "customer_staging": ("customer_id",),
    "food_orders": ("order_id",),
    "food_customers": ("customer_id",),
    "food_restaurants": ("restaurant_id",),
    "food_riders": ("rider_id",),
}


def find_duplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Return one row per group of raw trips that match on every trip column, across deliveries.

    Rows are shuffled once. Each group tracks its deliveries in a bitmask, so the aggregation
    buffer has a fixed width and Spark can use hash aggregation instead of sorting the trips.
    """
    delivery_months = [
        (year << 32) + month for year, month in distinct_months(raw_trips, DELIVERY)
    ]
    year, month = (F.col(name).cast("long") for name in DELIVERY)
    delivery_index = F.array_position(
        constant_array(delivery_months, "bigint"), F.shiftleft(year, 32) + month
    )
    delivery_bit = F.expr("shiftleft(1L, int(place % 64))")
    mask_words = (
        F.when(F.expr("place div 64") == n, delivery_bit)
        for n in range(len(delivery_months) // 64 + 1)
    )
    trip_groups = group_duplicates(
        raw_trips.withColumn("place", delivery_index),
        list(TRIP_COLUMNS),
        sum(F.zeroifnull(F.bit_count(F.bit_or(word))) for word in mask_words).alias(
            "deliveries"
        ),
        F.min(year * 100 + month).alias("first_delivery"),
    )
    return trip_groups.filter(F.col("copies") > 1).select(
        *TRIP_NATURAL_KEY,
        "total_amount",
        "copies",
        F.col("deliveries").cast("long"),
        "first_delivery"
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed's expected primary key is non-null and unique."""
    feeds = run_concurrently(
        spark, (partial(read_input, spark, data_dir, n) for n in EXPECTED_PRIMARY_KEYS)
    )
    return primary_key_report(
        {
            name: (df, keys)
            for (name, keys), df in zip(EXPECTED_PRIMARY_KEYS.items(), feeds)
        }
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw trips, which the cleaning step does not remove."""
    return find_duplicate_trips(read_input(spark, data_dir, "taxi_trips"))
