"""Apply numbered batches of new and corrected trips."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans.ledger import batches, lifecycle
from starkiln.sources.versioned import VersionedTable


def upsert(spark: SparkSession, table: str, first_load: str, source: str) -> DataFrame:
    """Upsert trips, committing one version per pending batch."""
    ledger = VersionedTable(spark, table)
    batches.apply_batches(
        ledger, spark.read.parquet(first_load), spark.read.parquet(source)
    )
    return ledger.history()


def correct(spark: SparkSession, table: str, source: str) -> None:
    """Update the amounts of existing trips from their latest corrections. No rows are inserted."""
    batches.merge_corrections(VersionedTable(spark, table), spark.read.parquet(source))


def daily_totals(
    spark: SparkSession, table: str, first_load: str, source: str
) -> DataFrame:
    """Apply the batches to a summary table of totals per day and vendor."""
    summary = VersionedTable(spark, table)
    batches.update_daily_totals(
        summary, spark.read.parquet(first_load), spark.read.parquet(source)
    )
    return batches.totals_after_each_batch(summary)


def fare_changes(
    spark: SparkSession, table: str, since: int, version: int | None = None
) -> DataFrame:
    """Compare each trip's fare with an earlier version."""
    return lifecycle.compare_fares(VersionedTable(spark, table), since, version)
