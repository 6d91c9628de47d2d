"""SCD Type 2 customer history from a change stream with out-of-order or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkiln.operators.scd import build_versions
from starkiln.plans.customers.changes import CUSTOMER, daily_records
from starkiln.sources.versioned import VersionedTable
from starkiln.streaming.runtime import StreamRun, await_queries, stream_input


def start_customer_history(
    staging: DataFrame,
    records: VersionedTable,
    dimension: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain an SCD Type 2 dimension, committing a customer's expired and new rows atomically.

    A record that is a no-op now can start a new version if an earlier, different record arrives
    late. ``records`` therefore stores the latest record per customer and day.
    """
    return run.keep_derived(
        staging, CUSTOMER.key, records, daily_records, dimension, _versions
    )


def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged records into an empty dimension and return the customer history."""
    records, dimension = (
        VersionedTable.scratch(spark, name) for name in ("records", "customers")
    )
    staging_df = stream_input(spark, data_dir, "customer_staging")
    await_queries(
        start_customer_history(staging_df, records, dimension, StreamRun.scratch(spark))
    )
    return dimension.read()


def _versions(daily: DataFrame) -> DataFrame:
    return build_versions(daily, CUSTOMER, "batch_date").select(
        CUSTOMER.key,
        "start_date",
        "end_date",
        "is_current",
        "change_id",
        *CUSTOMER.attributes
    )
