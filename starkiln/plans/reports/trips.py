"""Summary reports on the silver trips table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import hour_of_day
from starkiln.functions.labels import bucketize
from starkiln.functions.money import mean_as_double, sum_money, total_as_double
from starkiln.plans.lake.silver import silver_trips

# Distance bucket labels and their inclusive upper bounds in miles.
TRIP_SIZES = {"Short (0-1 mile)": 1, "Medium (1-3 miles)": 3, "Long (3-10 miles)": 10}
LARGEST_TRIP_SIZE = "Very Long (10+ miles)"


def summarise_vendors(silver: DataFrame) -> DataFrame:
    """Aggregate trips, fares and distance by vendor ID, highest total fare first."""
    totals = silver.groupBy("vendor_id").agg(
        F.count("*").alias("trip_count"),
        sum_money("fare_amount").alias("fares"),
        sum_money("trip_distance").alias("miles"),
    )
    return totals.select(
        "vendor_id",
        "trip_count",
        total_as_double("fares").alias("total_fare"),
        mean_as_double("fares", "trip_count").alias("avg_fare"),
        mean_as_double("miles", "trip_count").alias("avg_distance"),
    ).orderBy(F.desc("total_fare"), "vendor_id")


def rank_hours(silver: DataFrame, top: int = 5) -> DataFrame:
    """Return the hours of the day with the most pickups, breaking ties by earliest hour."""
    hourly_stats = _mean_fares(
        silver, hour_of_day("pickup_datetime").alias("hour"), "trip_count"
    )
    return hourly_stats.orderBy(F.desc("trip_count"), "hour").limit(top)


def summarise_trip_sizes(silver: DataFrame) -> DataFrame:
    """Aggregate trips and mean fare by distance bucket, highest trip count first."""
    bucket = bucketize("trip_distance", TRIP_SIZES, LARGEST_TRIP_SIZE).alias(
        "trip_size"
    )
    return _mean_fares(silver, bucket, "trips").orderBy(F.desc("trips"), "trip_size")


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, total fare, mean fare and mean distance per vendor, over all silver trips."""
    return summarise_vendors(silver_trips(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five hours of the day with the most pickups, and their mean fare."""
    return rank_hours(silver_trips(spark, data_dir))


def trip_size_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count and mean fare per distance bucket, over all silver trips."""
    return summarise_trip_sizes(silver_trips(spark, data_dir))


def _mean_fares(silver: DataFrame, group_col: Column, count_col: str) -> DataFrame:
    return (
        silver.groupBy(group_col)
        .agg(F.count("*").alias(count_col), sum_money("fare_amount").alias("fares"))
        .withColumn("avg_fare", mean_as_double("fares", count_col))
        .drop("fares")
    )
