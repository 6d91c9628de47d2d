"""Audit, repair, query and export the stored SCD2 customer dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.functions.clock import day_of
from starkiln.operators.calendars import CALENDAR_END, CALENDAR_START
from starkiln.operators.keys import number_rows
from starkiln.operators.scd_history import (
    audit_history,
    month_end_counts,
    point_in_time_join,
    repair_history,
)
from starkiln.plans.customers.changes import CUSTOMER, create_dimension_table
from starkiln.plans.warehouse.delivery_star import latest_revision
from starkiln.sources.csv_files import export_csv, read_export
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize, scratch_folder
from starkiln.sources.versioned import CHANGE, Version, VersionedTable


def repair_dimension(dimension: VersionedTable) -> Version:
    """Repair validity periods in a new table version, flagging changed rows as ``repaired``."""
    table_slice = dimension.slice()
    repaired = repair_history(table_slice.rows, CUSTOMER.key).withColumn(
        "repaired", F.isnotnull(CHANGE)
    )
    return dimension.rewrite(table_slice, repaired, "repair")


def attach_customer_versions(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order's latest revision to the customer version valid on the order date."""
    dated_orders = orders.withColumn("order_date", day_of("ordered_at"))
    latest = latest_revision(
        dated_orders, "order_id", CUSTOMER.key, "order_date", "total_amount"
    )
    columns = ["surrogate_key", *CUSTOMER.tracked]
    return point_in_time_join(
        materialize(latest), history, CUSTOMER.key, "order_date", columns
    )


def export_history(history: DataFrame, output_dir: str) -> StructType:
    """Export the history as CSV files, globally sorted by customer name and start date.

    File name order preserves the sort, and ``position`` holds each row's number in it.
    Returns the schema needed to read the files back.
    """
    numbered = number_rows(
        history, ["customer_name", "start_date", "surrogate_key"], "position"
    )
    ordered = numbered.select("position", *history.columns).orderBy("position")
    export_csv(ordered, output_dir)
    return ordered.schema


def scd2_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, overlaps and incorrect current flags in the customer dimension."""
    return audit_history(read_input(spark, data_dir, "customer_history"), CUSTOMER.key)


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with validity periods repaired and surrogate keys preserved."""
    dimension = create_dimension_table(spark, data_dir)
    repair_dimension(dimension)
    return dimension.read()


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's city and department as of the order date."""
    orders = read_input(spark, data_dir, "food_orders")
    return attach_customer_versions(
        orders, read_input(spark, data_dir, "customer_history")
    )


def month_end_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and new arrivals per city and department at each calendar month end."""
    history = read_input(spark, data_dir, "customer_history")
    counts = month_end_counts(history, CUSTOMER, CALENDAR_START, CALENDAR_END)
    return counts.withColumnRenamed("members", "customers")


def sorted_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full customer dimension as sorted CSV files and read them back."""
    output_dir = f"{scratch_folder(spark, 'export')}/customers"
    schema = export_history(read_input(spark, data_dir, "customer_history"), output_dir)
    return read_export(spark, output_dir, schema)
