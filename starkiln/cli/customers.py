"""Maintain the slowly changing customer dimension."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.scd import classify_changes
from starkiln.operators.scd_history import audit_history
from starkiln.plans.customers import changes, history
from starkiln.sources.versioned import Version, VersionedTable


def create(spark: SparkSession, table: str, source: str, scd_type: int = 2) -> Version:
    """Create a dimension of any SCD type from a type 2 history."""
    initial_df = changes.build_initial_dimension(spark.read.parquet(source), scd_type)
    return VersionedTable(spark, table).create(initial_df, key=changes.CUSTOMER.key)


def preview(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Dry-run a merge and report the action for each staged customer."""
    staged_df = changes.get_latest_records(spark.read.parquet(source))
    return classify_changes(
        VersionedTable(spark, table).read(), staged_df, changes.CUSTOMER
    )


def merge(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Merge staged records into a type 2 dimension as one batch, then cluster it for lookups."""
    dimension = VersionedTable(spark, table)
    changes.merge_staging(dimension, spark.read.parquet(source))
    changes.cluster_for_lookups(dimension)
    return dimension.history()


def catch_up(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Apply pending daily batches to a dimension of any SCD type."""
    dimension = VersionedTable(spark, table)
    changes.apply_pending_batches(dimension, spark.read.parquet(source))
    return dimension.history()


def audit(spark: SparkSession, table: str) -> DataFrame:
    """List gaps, overlaps and incorrect current flags in a type 2 dimension."""
    return audit_history(VersionedTable(spark, table).read(), changes.CUSTOMER.key)


def repair(spark: SparkSession, table: str) -> DataFrame:
    """Repair the validity periods of a type 2 dimension and commit a new version."""
    dimension = VersionedTable(spark, table)
    history.repair_dimension(dimension)
    return dimension.history()


def export(spark: SparkSession, table: str, target: str) -> None:
    """Export a type 2 dimension to CSV, sorted by name and start date."""
    history.export_history(VersionedTable(spark, table).read(), target)
