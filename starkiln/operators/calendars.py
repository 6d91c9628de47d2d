"""Generated dimension tables: date, time of day and small code lookups."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import MINUTES_PER_DAY, date_key, time_key
from starkiln.functions.labels import bucketize
from starkiln.sources.literal import literal_table

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Time-of-day buckets, each mapped to its last hour (inclusive).
DAY_PARTS = {
    "Late Night": 4,
    "Morning Rush": 8,
    "Late Morning": 11,
    "Afternoon": 15,
    "Evening Rush": 19,
}
LAST_DAY_PART = "Night"

_SATURDAY = 5


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per day in the inclusive date range.

    ``is_holiday`` is always false.
    """
    full_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        date_key(full_date).cast("int").alias("date_key"),
        full_date.alias("full_date"),
        F.dayofmonth(full_date).alias("day"),
        F.month(full_date).alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.format_string("Q%d", F.quarter(full_date)).alias("quarter"),
        F.year(full_date).alias("year"),
        F.date_format(full_date, "EEEE").alias("day_of_week"),
        (F.weekday(full_date) >= _SATURDAY).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute, keyed by HHMM, with its time-of-day bucket."""
    hour = F.floor(F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return spark.range(0, MINUTES_PER_DAY, numPartitions=1).select(
        time_key("id").alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.when(hour < 12, "AM").otherwise("PM").alias("period"),
        bucketize(hour, DAY_PARTS, LAST_DAY_PART).alias("time_of_day"),
    )


def code_table(
    spark: SparkSession, labels: Mapping[int, str], code_col: str, label_col: str
) -> DataFrame:
    """Build a two-column lookup dimension from a code-to-label mapping."""
    return literal_table(
        spark, labels.items(), f"{code_col} int, {label_col} string"
    ).coalesce(1)
