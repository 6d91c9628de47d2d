"""Revenue reports on the gold fact table. Revenue is metered fare, without tips, tolls or taxes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.functions.money import (
    add_totals,
    mean_as_decimal,
    sum_money,
    total_as_decimal,
    total_as_double,
)
from starkiln.operators.calendars import dim_date
from starkiln.operators.joins import lookup_join
from starkiln.plans.lake.gold import gold_trips
from starkiln.plans.lake.silver import silver_trips
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize

_CUBE_DIMENSIONS = ("month_key", "vendor_name", "payment_name", "pickup_borough")


def summarise_vendor_revenue(gold: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean fare by vendor name. Unknown vendors group under null."""
    return (
        _aggregate_trips_and_fares(gold, "vendor_name")
        .select(
            "vendor_name",
            F.col("trips").alias("total_trips"),
            total_as_decimal("fares", 15).alias("total_revenue"),
            mean_as_decimal("fares", "trips", 10).alias("avg_fare"),
        )
        .orderBy(F.desc("total_revenue"), "vendor_name")
    )


def rank_pickup_zones(gold: DataFrame, top: int = 10, skip: int = 0) -> DataFrame:
    """Return one page of pickup zones ranked by revenue, grouping by zone name and borough."""
    zone_cols = ("pickup_zone", "pickup_borough")
    by_revenue = (total_as_double("fares").desc(), total_as_decimal("fares", 32).desc())
    return (
        _aggregate_trips_and_fares(gold, *zone_cols)
        .orderBy(*by_revenue, *map(F.asc_nulls_last, zone_cols))
        .offset(skip)
        .limit(top)
        .select(*zone_cols, "trips", total_as_decimal("fares", 15).alias("revenue"))
    )


def summarise_weekdays(gold: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate trips and mean fare by day of week, excluding dates not in the date dimension."""
    dates = date_dim.select(F.col("full_date").alias("pickup_date"), "day_of_week")
    return (
        lookup_join(
            _aggregate_trips_and_fares(gold, "pickup_date"),
            dates,
            "pickup_date",
            "inner",
        )
        .groupBy("day_of_week")
        .agg(F.sum("trips").alias("trips"), add_totals("fares").alias("fares"))
        .select(
            "day_of_week",
            "trips",
            mean_as_decimal("fares", "trips", 10).alias("avg_fare"),
        )
        .orderBy(F.desc("trips"), "day_of_week")
    )


def build_revenue_cube(gold: DataFrame) -> DataFrame:
    """Build a cube of totals and subtotals over month, vendor, payment type and borough.

    ``rolled_up`` is the grouping ID, a bitmask of the dimensions a row aggregates over. The cube
    expands each input row sixteen times, so trips are pre-aggregated to zone level first.
    """
    zone_totals = (
        gold.withColumn("month_key", F.col("pickup_year") * 100 + F.col("pickup_month"))
        .groupBy(*_CUBE_DIMENSIONS, "pickup_location_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            sum_money("fare_amount").alias("fares"),
        )
    )
    cube = zone_totals.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        add_totals("fares").alias("fares"),
        F.count_distinct("pickup_location_id").alias("pickup_zones"),
    )
    return cube.withColumn("revenue", total_as_double("fares")).select(
        "rolled_up", *_CUBE_DIMENSIONS, "trips", "passengers", "revenue", "pickup_zones"
    )


def build_zone_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a daily series per zone, with running totals, for every month that has trips.

    Window partitions hold one row per calendar day, regardless of the zone's trip volume.
    """
    pickups = trips.withColumnRenamed("pickup_location_id", "location_id")
    daily_totals = materialize(
        _aggregate_trips_and_fares(pickups, "location_id", "pickup_date")
    )
    months = daily_totals.agg(F.collect_set(F.trunc("pickup_date", "month"))).scalar()
    month_days = F.sequence("month", F.last_day("month"))
    series = (
        zones.select("location_id", months.alias("months"))
        .select("location_id", F.explode("months").alias("month"))
        .select("location_id", "month", F.explode(month_days).alias("pickup_date"))
        .join(daily_totals, ["location_id", "pickup_date"], "left")
    )

    zone_window = Window.partitionBy("location_id").orderBy(F.unix_date("pickup_date"))
    mtd_window = Window.partitionBy("location_id", "month").orderBy("pickup_date")
    trips_week_before = F.sum("trips").over(zone_window.rangeBetween(-7, -7))
    windows = {
        "revenue": zone_window.rangeBetween(0, 0),
        "revenue_7d": zone_window.rangeBetween(-6, 0),
        "revenue_mtd": mtd_window,
    }
    return series.select(
        "location_id",
        "pickup_date",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        *(add_totals("fares", window).alias(name) for name, window in windows.items()),
        F.coalesce(trips_week_before, F.lit(0)).alias("trips_week_before"),
    ).withColumns({name: total_as_decimal(name, 20) for name in windows})


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, fare revenue and mean fare per vendor name, highest revenue first."""
    return summarise_vendor_revenue(gold_trips(spark, data_dir, roles=()))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten pickup zones by fare revenue."""
    return rank_pickup_zones(gold_trips(spark, data_dir, roles=["pickup"]))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and mean fare per day of week, using the date dimension."""
    return summarise_weekdays(gold_trips(spark, data_dir, roles=()), dim_date(spark))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute trip counts and revenue with all subtotals for dashboards."""
    return build_revenue_cube(gold_trips(spark, data_dir, roles=["pickup"]))


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily series per pickup zone, with 7-day and month-to-date revenue."""
    zones = read_input(spark, data_dir, "taxi_zones")
    return build_zone_trend(silver_trips(spark, data_dir), zones)


def _aggregate_trips_and_fares(trips: DataFrame, *group_cols: str) -> DataFrame:
    return trips.groupBy(*group_cols).agg(
        F.count("*").alias("trips"), sum_money("fare_amount").alias("fares")
    )
