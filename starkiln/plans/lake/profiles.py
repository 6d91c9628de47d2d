"""Profile raw deliveries and measure how many rows cleaning removes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.cleaning import summarize_rule_counts
from starkiln.operators.profile import describe_numeric, match_counts, null_counts
from starkiln.plans.lake.rules import DROPOFF, MAX_PASSENGERS, PICKUP, cleaning_rules
from starkiln.sources.inputs import DELIVERY, read_input

KEY_COLUMNS = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "pulocationid",
    "dolocationid",
)
MEASURES = ("fare_amount", "trip_distance", "passenger_count", "total_amount")


def defect_counts() -> list[Column]:
    """Return aggregate expressions counting raw trips, nulls in key columns and invalid values."""
    defect_rules = {
        "negative_fare": F.col("fare_amount") <= 0,
        "zero_distance": F.col("trip_distance") <= 0,
        "zero_passengers": F.col("passenger_count") <= 0,
        "too_many_passengers": F.col("passenger_count") > MAX_PASSENGERS,
        "invalid_timestamps": F.col(PICKUP) > F.col(DROPOFF),
    }
    return [
        F.count("*").alias("row_count"),
        *null_counts(KEY_COLUMNS),
        *match_counts(defect_rules),
    ]


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and invalid raw values per delivery, evaluating each condition independently."""
    return (
        read_input(spark, data_dir, "taxi_trips")
        .groupBy(*DELIVERY)
        .agg(*defect_counts())
    )


def bronze_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the main raw measures per delivery."""
    return describe_numeric(
        read_input(spark, data_dir, "taxi_trips"), MEASURES, by=DELIVERY
    )


def cleaning_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning keeps and removes per delivery, by vendor and in total."""
    raw = read_input(spark, data_dir, "taxi_trips")
    return summarize_rule_counts(
        raw, cleaning_rules(), by=DELIVERY, detail="vendorid"
    ).select(
        *DELIVERY,
        F.col("is_total").alias("all_vendors"),
        F.col("vendorid").alias("vendor_id"),
        F.col("rows_in").alias("bronze_rows"),
        F.col("rows_kept").alias("silver_rows"),
        F.col("rows_removed").alias("removed_rows"),
        "removed_pct",
    )
