"""Stream files from a directory. Each job stores its tables and checkpoint under the target."""

from datetime import timedelta

from pyspark.sql import SparkSession

from starkiln.plans.lake.zones import read_zones
from starkiln.sources.versioned import VersionedTable
from starkiln.streaming import customers, orders, trips
from starkiln.streaming.final_hours import (
    ALLOWED_LATENESS,
    MAX_MONTHS_BEHIND,
    start_final_hours,
)
from starkiln.streaming.runtime import StreamRun, read_feed_stream, await_queries


def lake(
    spark: SparkSession,
    source: str,
    target: str,
    zones: str,
    interval: str | None = None,
) -> None:
    """Clean and enrich trips, writing to 'streamed-silver' and 'streamed-gold'."""
    raw_df = read_feed_stream(spark, source, "taxi_trips")
    zones_df = read_zones(spark, zones)
    silver_path = f"{target}/streamed-silver"
    gold_path = f"{target}/streamed-gold"
    await_queries(
        *trips.start_lake_stream(
            raw_df,
            zones_df,
            silver_path,
            gold_path,
            _build_stream_run(target, "lake", interval),
        )
    )


def dedupe(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> None:
    """Deduplicate raw trips into 'trips'."""
    raw_df = read_feed_stream(spark, source, "taxi_trips")
    table = VersionedTable(spark, f"{target}/trips")
    await_queries(
        trips.start_dedupe(raw_df, table, _build_stream_run(target, "dedupe", interval))
    )


def hourly_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    zones: str,
    interval: str | None = None,
) -> None:
    """Maintain trip counts and revenue per pickup zone and hour in 'totals'."""
    raw_df = read_feed_stream(spark, source, "taxi_trips")
    zones_df = read_zones(spark, zones)
    table = VersionedTable(spark, f"{target}/totals")
    await_queries(
        trips.start_hourly_revenue(
            raw_df, zones_df, table, _build_stream_run(target, "revenue", interval)
        )
    )


def final_hours(
    spark: SparkSession,
    source: str,
    target: str,
    interval: str | None = None,
    lateness_hours: int = ALLOWED_LATENESS // timedelta(hours=1),
    months_behind: int = MAX_MONTHS_BEHIND,
) -> None:
    """Emit each hour's final totals once to 'hours' and route excluded rows to 'diverted'."""
    raw_df = read_feed_stream(spark, source, "taxi_trips")
    hours_table, diverted_table = (
        VersionedTable(spark, f"{target}/{name}") for name in ("hours", "diverted")
    )
    run = _build_stream_run(target, "final-hours", interval)
    lateness = timedelta(hours=lateness_hours)
    await_queries(
        start_final_hours(
            raw_df, hours_table, diverted_table, run, lateness, months_behind
        )
    )


def quality(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> None:
    """Maintain reject rates and alerts per delivery and vendor in 'alerts'."""
    raw_df = read_feed_stream(spark, source, "taxi_trips")
    table = VersionedTable(spark, f"{target}/alerts")
    await_queries(
        trips.start_quality_monitor(
            raw_df, table, _build_stream_run(target, "quality", interval)
        )
    )


def customer_history(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> None:
    """Build SCD type 2 customer history in 'dimension' from change records."""
    staging_df = read_feed_stream(spark, source, "customer_staging")
    records_table, dimension = (
        VersionedTable(spark, f"{target}/{name}") for name in ("records", "dimension")
    )
    run = _build_stream_run(target, "customer-history", interval)
    await_queries(
        customers.start_customer_history(staging_df, records_table, dimension, run)
    )


def latest_orders(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> None:
    """Upsert the highest revision of each order into 'orders'."""
    orders_df = read_feed_stream(spark, source, "food_orders")
    table = VersionedTable(spark, f"{target}/orders")
    await_queries(
        orders.start_order_upsert(
            orders_df, table, _build_stream_run(target, "latest-orders", interval)
        )
    )


def overdue_orders(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> None:
    """Track late or still-open orders in 'overdue'."""
    orders_df = read_feed_stream(spark, source, "food_orders")
    milestones_table, overdue_table = (
        VersionedTable(spark, f"{target}/{name}") for name in ("milestones", "overdue")
    )
    await_queries(
        orders.start_overdue_watch(
            orders_df,
            milestones_table,
            overdue_table,
            _build_stream_run(target, "overdue", interval),
        )
    )


def _build_stream_run(target: str, job_name: str, interval: str | None) -> StreamRun:
    return StreamRun(f"{target}/checkpoints/{job_name}", interval)
