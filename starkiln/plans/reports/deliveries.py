"""Reports on delivered food orders. Only the latest revision of each order is counted."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of, elapsed_seconds, month_key, month_number_of
from starkiln.functions.labels import normalize_text
from starkiln.functions.money import sum_decimals
from starkiln.functions.numbers import divide_half_up
from starkiln.operators.calendars import CALENDAR_END, CALENDAR_START
from starkiln.operators.joins import lookup_join
from starkiln.operators.quantiles import MEDIAN, quantiles_of_counts, value_counts
from starkiln.operators.ranking import top_per_group
from starkiln.plans.warehouse.delivery_star import latest_revision
from starkiln.sources.inputs import read_input

PROMISED_SECONDS = 3600


def delivered_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the orders whose latest normalized status is 'delivered'."""
    flagged = orders.withColumn(
        "is_delivered", normalize_text("order_status") == "delivered"
    )
    latest_orders = latest_revision(flagged, "order_id", "is_delivered", *columns)
    return latest_orders.filter("is_delivered").select(*columns)


def summarise_cuisines(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate delivered orders, distinct customers, revenue and fees by cuisine and month."""
    cuisines = latest_revision(restaurants, "restaurant_id", "cuisine_type").select(
        "restaurant_id", normalize_text("cuisine_type").alias("cuisine")
    )
    enriched = orders.withColumns(
        {
            "month_key": month_key(day_of("ordered_at")),
            "later_day": day_of("delivered_at") > day_of("ordered_at"),
        }
    )
    columns = ("customer_id", "month_key", "later_day", "total_amount", "delivery_fee")
    mean_cents = divide_half_up(F.sum("total_amount") * 100, F.count("total_amount"))
    return (
        lookup_join(
            delivered_orders(enriched, "restaurant_id", *columns),
            cuisines,
            "restaurant_id",
        )
        .groupBy("cuisine", "month_key")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customers"),
            sum_decimals("total_amount").alias("revenue"),
            sum_decimals("delivery_fee").alias("fees"),
            (mean_cents / 100).cast("decimal(10,2)").alias("avg_order_value"),
            F.count_if("later_day").alias("later_day_deliveries"),
        )
    )


def rank_restaurants(
    orders: DataFrame, restaurants: DataFrame, top: int = 3
) -> DataFrame:
    """Return each city's top restaurants by delivered revenue, with their share of its total."""
    latest_restaurants = latest_revision(
        restaurants, "restaurant_id", "res_city", "res_name"
    )
    totals = (
        delivered_orders(orders, "restaurant_id", "total_amount")
        .groupBy("restaurant_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_decimals("total_amount").alias("revenue"),
        )
        .join(latest_restaurants, "restaurant_id")
    )
    city_totals = totals.groupBy(F.col("res_city").alias("city")).agg(
        F.sum("revenue").alias("all")
    )
    order_by = [F.desc("revenue"), "restaurant_id"]
    return (
        top_per_group(totals, ["res_city"], order_by, top, "city_rank")
        .join(city_totals, F.col("res_city").eqNullSafe(F.col("city")))
        .select(
            "restaurant_id",
            F.col("res_city").alias("restaurant_city"),
            "city_rank",
            F.col("res_name").alias("restaurant_name"),
            "order_count",
            "revenue",
            F.try_divide(F.col("revenue").cast("double"), "all").alias("city_share"),
        )
    )


def summarise_riders(
    orders: DataFrame, riders: DataFrame, promised_seconds: int = PROMISED_SECONDS
) -> DataFrame:
    """Return each rider's delivery count, median and p90 duration, and late delivery count.

    Riders with no deliveries are included. A delivery has a duration only if both timestamps are
    non-null and ``delivered_at`` is not before ``ordered_at``.
    """
    has_valid_timestamps = F.col("delivered_at") >= F.col("ordered_at")
    with_duration = orders.withColumn(
        "seconds",
        F.when(has_valid_timestamps, elapsed_seconds("ordered_at", "delivered_at")),
    )
    late_count = F.when(F.col("seconds") > promised_seconds, F.col("occurrences"))
    rider_stats = quantiles_of_counts(
        value_counts(
            delivered_orders(with_duration, "rider_id", "seconds"),
            ["rider_id"],
            "seconds",
        ),
        ["rider_id"],
        "seconds",
        {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)},
        F.sum("occurrences").alias("deliveries"),
        F.sum(late_count).alias("late_deliveries"),
    )
    return (
        latest_revision(riders, "rider_id", "rider_name")
        .join(rider_stats, "rider_id", "left")
        .fillna(0, ["deliveries", "value_count", "late_deliveries"])
        .select(
            "rider_id",
            "rider_name",
            "deliveries",
            F.col("value_count").alias("timed_deliveries"),
            "median_seconds",
            "p90_seconds",
            "late_deliveries",
        )
    )


def build_cohorts(
    orders: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Compute monthly retention for customer cohorts, keyed by month of first delivered order.

    Orders outside the date range have invalid timestamps and would create spurious cohorts, so
    they are dropped. The rest are aggregated by customer and month before any window function runs.
    """
    order_date = day_of("ordered_at")
    monthly_activity = (
        delivered_orders(orders, "customer_id", "ordered_at", "total_amount")
        .filter(F.isnotnull("customer_id") & order_date.between(start, end))
        .groupBy("customer_id", F.trunc(order_date, "month").alias("month"))
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_number_of("month") - month_number_of("first_month")
    cohorts = (
        monthly_activity.withColumn("first_month", first_month)
        .groupBy(
            month_key("first_month").alias("cohort_month"),
            months_since.cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("order_count").alias("order_count"),
            sum_decimals("revenue").alias("revenue"),
        )
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {"cohort_size": size, "retention": F.col("active_customers") / size}
    )


def cuisine_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered orders, customers, revenue and fees per cuisine and month."""
    orders = read_input(spark, data_dir, "food_orders")
    return summarise_cuisines(orders, read_input(spark, data_dir, "food_restaurants"))


def top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three restaurants by delivered revenue in each city."""
    orders = read_input(spark, data_dir, "food_orders")
    return rank_restaurants(orders, read_input(spark, data_dir, "food_restaurants"))


def rider_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's delivery count, median and p90 duration, and deliveries over an hour."""
    orders = read_input(spark, data_dir, "food_orders")
    return summarise_riders(orders, read_input(spark, data_dir, "food_riders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-by-month retention for each monthly cohort of new customers."""
    return build_cohorts(read_input(spark, data_dir, "food_orders"))
