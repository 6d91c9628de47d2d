"""Cluster tables on their common filter columns to enable data skipping."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.maintenance import file_number, file_ranges
from starkiln.operators.zorder import cluster_zorder
from starkiln.plans.customers.changes import cluster_for_lookups
from starkiln.plans.lake.silver import silver_trips
from starkiln.sources.inputs import read_input
from starkiln.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

TRIP_FILTER_COLUMNS = ("pickup_location_id", "pickup_datetime")


def write_clustered_trips(
    silver: DataFrame, table: VersionedTable, num_files: int = 64
) -> DataFrame:
    """Write trips in Z-order so that filters on pickup zone or pickup time skip most files.

    Returns each file's row count and its min/max range for both columns.
    """
    table.create(cluster_zorder(silver, TRIP_FILTER_COLUMNS, num_files))
    return file_ranges(table.read(), TRIP_FILTER_COLUMNS)


def zorder_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the silver trips into 64 files and return each trip with its file number."""
    table = VersionedTable.scratch(spark, "clustered-trips")
    for file_stats in write_clustered_trips(
        silver_trips(spark, data_dir), table
    ).collect():
        log.info("Wrote %s", file_stats.asDict())
    return table.read().select(
        "vendor_id",
        *TRIP_FILTER_COLUMNS,
        "dropoff_location_id",
        "dropoff_datetime",
        "fare_amount",
        file_number().alias("file_no"),
    )


def zorder_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer dimension into 16 files and return each row with its file number."""
    dimension = VersionedTable.scratch(spark, "customers")
    dimension.create(read_input(spark, data_dir, "customer_history"))
    cluster_for_lookups(dimension, files=16)
    return dimension.read().withColumn("file_no", file_number())
