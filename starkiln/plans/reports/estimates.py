"""Approximate metrics for exploration and dashboards, trading a small known error for speed."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of, month_key
from starkiln.operators.joins import lookup_join
from starkiln.operators.sampling import file_row_hash, stratified_sample
from starkiln.plans.lake.gold import gold_trips, with_zone_labels
from starkiln.plans.lake.silver import ROUTE, silver_trips
from starkiln.plans.warehouse.delivery_star import latest_revision
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize

_MEASURES = ("fare_amount", "trip_distance", "trip_duration_mins")
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A sketch has 2**14 registers: at most 16 KiB, and a standard error of 0.8%.
_SKETCH_BITS = 14
ALL_MONTHS = 0

_SAMPLED_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE,
    "trip_distance",
    "fare_amount",
)


def estimate_quantiles(gold: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of fare, distance and duration per pickup borough.

    Each task shuffles one bounded-size summary per borough, so data skew adds no cost.
    """
    probabilities = list(_PERCENTILES.values())
    accuracy = round(1 / rank_error)
    summaries = gold.groupBy("pickup_borough").agg(
        F.count("*").alias("trips"),
        *(
            F.percentile_approx(name, probabilities, accuracy).alias(name)
            for name in _MEASURES
        ),
    )
    return summaries.unpivot(
        ["pickup_borough", "trips"], _MEASURES, "measure", "found"
    ).select(
        "pickup_borough",
        "measure",
        "trips",
        *(F.col("found")[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def sketch_customers(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of customers per restaurant city and month.

    Persist the result to merge any set of months later without rescanning the orders.
    """
    cities = latest_revision(restaurants, "restaurant_id", "res_city")
    with_month = orders.withColumn("month_key", month_key(day_of("ordered_at")))
    latest_orders = latest_revision(
        with_month, "order_id", "customer_id", "restaurant_id", "month_key"
    )
    return (
        lookup_join(
            latest_orders.dropna(subset=["customer_id", "month_key"]),
            cities,
            "restaurant_id",
        )
        .groupBy(F.col("res_city").alias("restaurant_city"), "month_key")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per city, by month and for ``ALL_MONTHS``."""
    periods = F.explode(F.array("month_key", F.lit(ALL_MONTHS)))
    return (
        sketches.withColumn("month_key", periods)
        .groupBy("restaurant_city", "month_key")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def find_frequent_routes(
    silver: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Zone pairs have low cardinality, so partial aggregation is as cheap as a heavy-hitter sketch,
    merges in parallel, and gives exact counts.
    """
    route_counts = materialize(
        silver.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        F.col("estimated_trips") * min_share.denominator
        >= F.col("total_trips") * min_share.numerator
    )


def sample_trips(trips: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Return a deterministic, weighted stratified sample that includes every pickup borough.

    Duplicate trips are distinguished by the ``place`` column or, if it is absent, by a hash of
    their position in the source gold files.
    """
    row_id = F.col("place") if "place" in trips.columns else file_row_hash()
    candidates = trips.select(
        "pickup_borough", *_SAMPLED_COLUMNS, row_id.alias("place")
    )
    sampled = stratified_sample(candidates, ["pickup_borough"], one_in_n, seed)
    return sampled.select("pickup_borough", "stratum_rows", "weight", *_SAMPLED_COLUMNS)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the trip measures per pickup borough."""
    return estimate_quantiles(gold_trips(spark, data_dir, roles=["pickup"]))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city, monthly and overall, from materialized sketches."""
    orders = read_input(spark, data_dir, "food_orders")
    sketches = sketch_customers(orders, read_input(spark, data_dir, "food_restaurants"))
    return estimate_customers(materialize(sketches))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routes that account for at least 0.2% of all silver trips."""
    return find_frequent_routes(silver_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the gold trips, stratified by pickup borough."""
    trips = silver_trips(spark, data_dir).withColumn("place", file_row_hash())
    zones = read_input(spark, data_dir, "taxi_zones")
    return sample_trips(with_zone_labels(trips, zones, roles=["pickup"]))
