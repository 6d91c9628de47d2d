"""Demand per pickup zone: clustering by hourly profile and week-ahead forecasting."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.functions.clock import at_hour, hour_of_day
from starkiln.operators.joins import lookup_join
from starkiln.operators.kmeans import kmeans
from starkiln.plans.lake.silver import silver_trips
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize

log = logging.getLogger(__name__)

_HOURS, _DAYS = 24, 7

# Half-life of the exponential decay that weights historical days in the forecast.
HALF_LIFE_DAYS = 21

# Prior strength: a zone's observed count and the broader pattern get equal weight when that
# pattern predicts this many trips.
PRIOR_TRIPS = 8.0


class ForecastErrors(NamedTuple):
    """Root mean squared errors in trips per zone and hour."""

    forecast: float | None
    last_week: float | None


def hourly_pickups(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` by zone, ``pickup_date`` and ``hour``, for zones in the lookup."""
    counts = silver.groupBy(
        F.col("pickup_location_id").alias("location_id"),
        "pickup_date",
        hour_of_day("pickup_datetime").alias("hour"),
    ).agg(F.count("*").alias("trips"))
    return lookup_join(counts, zones.select("location_id"), "location_id", "inner")


def cluster_zones(hourly: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones with k-means on their share of pickups in each hour of the day."""
    hour, trips = F.col("hour"), F.col("trips")
    hourly_sums = (F.sum(F.when(hour == h, trips).otherwise(0)) for h in range(_HOURS))
    profiles = (
        hourly.groupBy("location_id")
        .agg(F.sum("trips").alias("trips"), F.array(*hourly_sums).alias("counts"))
        .select(
            "location_id",
            "trips",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / trips).alias("profile"),
        )
    )
    return kmeans(
        materialize(profiles), "location_id", "profile", num_clusters, "trips"
    ).drop("profile")


def forecast_week(hourly: DataFrame, start_date: date) -> DataFrame:
    """Predict a week of hourly ``forecast_trips`` per zone, using only data before ``start_date``.

    The prior is the citywide weekly pattern, scaled by the zone's share of trips. It is adjusted
    with the zone's history by hour of day and then by hour of week. At each level, the history
    gets more weight as the number of trips grows.
    """
    history = hourly.filter(F.col("pickup_date") < start_date)
    age_days = F.datediff(history.agg(F.max("pickup_date")).scalar(), "pickup_date")
    weighted = history.withColumns(
        {
            "weekday": F.weekday("pickup_date"),
            "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS),
        }
    )
    day_weights = weighted.select("pickup_date", "weekday", "weight").distinct()
    exposure = day_weights.groupBy("weekday").agg(F.sum("weight").alias("weeks"))
    group_cols = ["location_id", "weekday", "hour"]
    weighted_counts = materialize(
        weighted.groupBy(*group_cols).agg(
            F.sum(F.col("trips") * F.col("weight")).alias("seen")
        )
    )
    city_totals = weighted_counts.groupBy("weekday", "hour").agg(
        F.sum("seen").alias("city")
    )
    zone_totals = weighted_counts.groupBy("location_id").agg(
        F.sum("seen").alias("size")
    )

    forecast_grid = (
        zone_totals.withColumn(
            "share", F.col("size") / weighted_counts.agg(F.sum("seen")).scalar()
        )
        .withColumn(
            "hours_in", F.explode(F.sequence(F.lit(0), F.lit(_DAYS * _HOURS - 1)))
        )
        .withColumn("hour_start", at_hour(F.lit(start_date), "hours_in"))
        .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    )
    # Safe to broadcast: city_totals has at most 168 rows and exposure at most 7.
    estimates = (
        forecast_grid.join(weighted_counts, group_cols, "left")
        .join(F.broadcast(city_totals), ["weekday", "hour"], "left")
        .join(F.broadcast(exposure), "weekday", "left")
        .fillna(0.0, ["seen", "city"])
    )
    estimates = estimates.withColumn("expected", F.col("share") * F.col("city"))
    for partition_cols in (["location_id", "hour"], group_cols):
        observed, expected = (
            F.sum(n).over(Window.partitionBy(*partition_cols))
            for n in ("seen", "expected")
        )
        correction = (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
        estimates = estimates.withColumn("expected", F.col("expected") * correction)
    forecast = F.coalesce(F.try_divide("expected", "weeks"), F.lit(0.0))
    return estimates.select(
        "location_id", "hour_start", forecast.alias("forecast_trips")
    )


def backtest_last_week(hourly: DataFrame) -> DataFrame:
    """Forecast the last seven days and join the actual and previous-week trip counts."""
    end_date = hourly.agg(F.max("pickup_date")).first()[0] or date.today()
    forecast = forecast_week(hourly, end_date - timedelta(days=_DAYS - 1))

    def get_lagged_counts(output_col: str, lag_days: int) -> DataFrame:
        hour_start = at_hour(F.date_add("pickup_date", lag_days), "hour").alias(
            "hour_start"
        )
        recent = hourly.filter(
            F.col("pickup_date") > end_date - timedelta(days=2 * _DAYS)
        )
        return recent.select(
            "location_id", hour_start, F.col("trips").alias(output_col)
        )

    join_keys = ["location_id", "hour_start"]
    return (
        forecast.join(get_lagged_counts("actual_trips", 0), join_keys, "left")
        .join(get_lagged_counts("last_week_trips", _DAYS), join_keys, "left")
        .fillna(0)
        .select(*join_keys, "actual_trips", "last_week_trips", "forecast_trips")
    )


def measure_errors(backtest: DataFrame) -> ForecastErrors:
    """Compute the RMSE of the forecast and of a naive baseline that repeats the previous week."""
    rmse_exprs = (
        F.sqrt(F.avg((F.col(name) - F.col("actual_trips")) ** 2))
        for name in ("forecast_trips", "last_week_trips")
    )
    return ForecastErrors(*backtest.agg(*rmse_exprs).first())


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly demand profile."""
    return cluster_zones(_load_hourly_pickups(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the final week from the preceding weeks."""
    backtest = materialize(
        backtest_last_week(materialize(_load_hourly_pickups(spark, data_dir)))
    )
    log.info("Forecast errors on the final week: %s", measure_errors(backtest))
    return backtest


def _load_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickups(
        silver_trips(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )
