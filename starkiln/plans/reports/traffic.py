"""Reports on taxi traffic by location and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.functions.clock import (
    MINUTES_PER_DAY,
    minute_of_day,
    next_whole_minute,
    time_key,
)
from starkiln.functions.money import sum_money, total_as_double
from starkiln.operators.calendars import dim_date, dim_time
from starkiln.operators.joins import lookup_join
from starkiln.operators.quantiles import MEDIAN, exact_quantiles
from starkiln.operators.ranking import top_per_group
from starkiln.plans.lake.gold import gold_trips, with_zone_labels
from starkiln.plans.lake.silver import ROUTE, silver_trips
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize


def summarise_borough_flows(
    gold: DataFrame, date_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Aggregate trips, revenue and speed by borough pair, time of day and weekend flag.

    ``share`` is the flow's fraction of all trips with the same pickup borough, time of day and
    weekend flag.
    """
    dates = date_dim.select(F.col("full_date").alias("pickup_date"), "is_weekend")
    with_time_key = gold.withColumn(
        "time_key", time_key(minute_of_day("pickup_datetime"))
    )
    with_weekend_flag = lookup_join(with_time_key, dates, "pickup_date", "inner")
    enriched = lookup_join(
        with_weekend_flag, time_dim.select("time_key", "time_of_day"), "time_key"
    )
    total_minutes = F.sum("trip_duration_mins")
    flows = enriched.groupBy(
        "pickup_borough", "dropoff_borough", "is_weekend", "time_of_day"
    ).agg(
        F.count("*").alias("trips"),
        sum_money("fare_amount").alias("revenue"),
        (total_minutes / F.count("*")).alias("avg_duration_mins"),
        (60 * F.sum("trip_distance") / total_minutes).alias("speed_mph"),
    )
    total_pickups = F.sum("trips").over(
        Window.partitionBy("pickup_borough", "is_weekend", "time_of_day")
    )
    share = F.col("trips") / total_pickups
    return flows.withColumns({"revenue": total_as_double("revenue"), "share": share})


def find_daily_peaks(gold: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trips, and its earliest time, per pickup borough and day.

    Uses a sweep line over whole minutes: trips are split at midnight and emit +1 at the start and
    -1 at the end. Deltas are pre-aggregated by minute, so each running total covers at most one
    day's minutes.
    """
    start_minute = F.col("first")
    end_minute = F.col("stop")
    epoch_day = F.col("day")
    days_spanned = F.sequence(
        F.floor(start_minute / MINUTES_PER_DAY),
        F.floor((end_minute - 1) / MINUTES_PER_DAY),
    )
    midnight = epoch_day * MINUTES_PER_DAY
    events = F.create_map(
        F.lit(1),
        F.greatest(start_minute - midnight, F.lit(0)),
        F.lit(-1),
        F.least(end_minute - midnight, F.lit(MINUTES_PER_DAY)),
    )
    deltas = (
        gold.select(
            "pickup_borough",
            next_whole_minute("pickup_datetime").alias("first"),
            next_whole_minute("dropoff_datetime").alias("stop"),
        )
        .withColumn("day", F.explode(F.when(start_minute < end_minute, days_spanned)))
        .select(
            "pickup_borough",
            F.date_from_unix_date(epoch_day.cast("int")).alias("full_date"),
            F.explode(events).alias("step", "minute"),
        )
        .groupBy("pickup_borough", "full_date", "minute")
        .agg(F.sum("step").alias("step"))
    )
    running_window = Window.partitionBy("pickup_borough", "full_date").orderBy("minute")
    earliest_peak = F.min_by("minute", F.struct(-F.col("under_way"), "minute"))
    return (
        deltas.withColumn("under_way", F.sum("step").over(running_window))
        .groupBy("pickup_borough", "full_date")
        .agg(
            F.max("under_way").alias("peak_trips"),
            time_key(earliest_peak).alias("peak_time_key"),
            F.sum(-F.col("step") * F.col("minute")).alias("trip_minutes"),
        )
    )


def rank_routes(silver: DataFrame, zones: DataFrame, top: int = 5) -> DataFrame:
    """Return each pickup borough's busiest routes, with revenue and exact median duration.

    Zone labels are joined after aggregation, and medians are computed for the top routes only.
    """
    trips = silver.dropna(subset=ROUTE)
    route_totals = trips.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"), sum_money("fare_amount").alias("fares")
    )
    labelled = with_zone_labels(route_totals, zones)
    top_routes = materialize(
        top_per_group(
            labelled, ["pickup_borough"], [F.desc("trips"), *ROUTE], top, "route_rank"
        )
    )
    top_route_trips = lookup_join(trips, top_routes.select(*ROUTE), ROUTE, "inner")
    medians = exact_quantiles(
        top_route_trips, ROUTE, "trip_duration_mins", {"median_mins": MEDIAN}
    )
    return top_routes.join(medians, list(ROUTE)).select(
        "pickup_borough",
        "route_rank",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        total_as_double("fares").alias("revenue"),
        "median_mins",
    )


def borough_flows_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic between boroughs by time of day and weekend flag, over all gold trips."""
    return summarise_borough_flows(
        gold_trips(spark, data_dir), dim_date(spark), dim_time(spark)
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips per pickup borough and day."""
    return find_daily_peaks(gold_trips(spark, data_dir, roles=["pickup"]))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pickup borough's top five routes by trip count."""
    return rank_routes(
        silver_trips(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )
