"""Run reports on the data lake and the order feeds."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.calendars import dim_date, dim_time
from starkiln.operators.profile import describe_numeric
from starkiln.plans.audits import keys, money
from starkiln.plans.lake.bronze import read_deliveries
from starkiln.plans.lake.profiles import MEASURES, defect_counts
from starkiln.plans.lake.run import Lake
from starkiln.plans.reports import deliveries, revenue, traffic, trips
from starkiln.sources.inputs import DELIVERY, read_input


def sql(spark: SparkSession, lake: str, query: str) -> DataFrame:
    """Any SQL over 'bronze', 'silver' and the gold views, such as 'vw_fact_taxi_trips'."""
    for name, df in Lake(spark, lake).tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def vendors(spark: SparkSession, lake: str) -> DataFrame:
    """Summarise trips, fares and distance per vendor in silver."""
    return trips.summarise_vendors(_read_silver(spark, lake))


def busiest_hours(spark: SparkSession, lake: str, top: int = 5) -> DataFrame:
    """List the hours of the day with the most pickups."""
    return trips.rank_hours(_read_silver(spark, lake), top)


def trip_sizes(spark: SparkSession, lake: str) -> DataFrame:
    """Summarise trips and mean fare per distance bucket."""
    return trips.summarise_trip_sizes(_read_silver(spark, lake))


def vendor_revenue(spark: SparkSession, lake: str) -> DataFrame:
    """Summarise trips, revenue and mean fare per vendor name in gold."""
    return revenue.summarise_vendor_revenue(_read_gold(spark, lake))


def pickup_zones(
    spark: SparkSession, lake: str, top: int = 10, skip: int = 0
) -> DataFrame:
    """List the top pickup zones by revenue."""
    return revenue.rank_pickup_zones(_read_gold(spark, lake), top, skip)


def weekdays(spark: SparkSession, lake: str) -> DataFrame:
    """Summarise trips and mean fare per day of the week."""
    return revenue.summarise_weekdays(_read_gold(spark, lake), dim_date(spark))


def cube(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate trips and revenue by month, vendor, payment and borough, with all subtotals."""
    return revenue.build_revenue_cube(_read_gold(spark, lake))


def flows(spark: SparkSession, lake: str) -> DataFrame:
    """Summarise traffic between boroughs by time of day and weekend flag."""
    return traffic.summarise_borough_flows(
        _read_gold(spark, lake), dim_date(spark), dim_time(spark)
    )


def defects(spark: SparkSession, lake: str) -> DataFrame:
    """Count nulls and invalid values in each bronze delivery."""
    return _read_bronze(spark, lake).groupBy(*DELIVERY).agg(*defect_counts())


def statistics(spark: SparkSession, lake: str) -> DataFrame:
    """Compute summary statistics for the main measures in each bronze delivery."""
    return describe_numeric(_read_bronze(spark, lake), MEASURES, by=DELIVERY)


def duplicates(spark: SparkSession, lake: str) -> DataFrame:
    """Find duplicate trips in bronze."""
    return keys.find_duplicate_trips(_read_bronze(spark, lake))


def refunds(spark: SparkSession, lake: str) -> DataFrame:
    """Match refunds in bronze to the charges they reverse."""
    return money.match_refunds(_read_bronze(spark, lake))


def reconciliation(spark: SparkSession, lake: str) -> DataFrame:
    """Reconcile fare totals across bronze, silver and gold."""
    return money.reconcile_fares(
        _read_bronze(spark, lake), _read_silver(spark, lake), _read_gold(spark, lake)
    )


def cuisines(spark: SparkSession, feeds: str) -> DataFrame:
    """Summarise delivered orders, customers, revenue and fees per cuisine and month."""
    return deliveries.cuisine_revenue_by_month(spark, feeds)


def restaurants(spark: SparkSession, feeds: str, top: int = 3) -> DataFrame:
    """List each city's top restaurants by revenue from delivered orders."""
    orders_df = read_input(spark, feeds, "food_orders")
    return deliveries.rank_restaurants(
        orders_df, read_input(spark, feeds, "food_restaurants"), top
    )


def riders(spark: SparkSession, feeds: str) -> DataFrame:
    """Summarise deliveries and delivery times per rider."""
    return deliveries.rider_delivery_times(spark, feeds)


def _read_bronze(spark: SparkSession, lake: str) -> DataFrame:
    return read_deliveries(Lake(spark, lake).bronze)


def _read_silver(spark: SparkSession, lake: str) -> DataFrame:
    return Lake(spark, lake).silver.read()


def _read_gold(spark: SparkSession, lake: str) -> DataFrame:
    return Lake(spark, lake).gold.fact.read()
