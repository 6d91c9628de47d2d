"""Apply incremental batches of new and corrected trips to the ledger, and roll back a bad batch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.money import add_totals, sum_money, total_as_double
from starkiln.operators.changes import (
    LAST_BATCH,
    TIMES_REPLACED,
    change_feed,
    prepare_for_upserts,
)
from starkiln.operators.cleaning import round_measures
from starkiln.operators.dedupe import latest_per_key
from starkiln.operators.joins import union_by_name
from starkiln.operators.table_writes import (
    MergeReport,
    applied_batches,
    merge_update,
    upsert_batches,
)
from starkiln.sources.inputs import read_input
from starkiln.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

AMOUNTS = ("fare_amount", "tip_amount", "total_amount")

_SUMMARY_KEY = ("pickup_date", "vendor_id")

# Summing a fare this large with the others would lose their precision. It is stored in a separate
# row instead, so a correction can remove it without leaving a rounding error.
_LARGE_FARE_THRESHOLD = 1e13


def merge_corrections(ledger: VersionedTable, appends: DataFrame) -> MergeReport:
    """Update each existing trip's amounts from its latest batch, recorded in ``corrected_in``."""
    latest = latest_per_key(appends, ["trip_id"], ["batch_no"])
    source = latest.select("trip_id", *AMOUNTS, F.col("batch_no").alias("corrected_in"))
    report = merge_update(ledger, source, "trip_id", AMOUNTS, stamps=["corrected_in"])
    log.info("Merged corrections into %s: %s", ledger.root, report)
    return report


def apply_batches(
    ledger: VersionedTable, initial_load: DataFrame, appends: DataFrame
) -> None:
    """Upsert unapplied batches, first creating the ledger from ``initial_load`` if needed."""
    if not ledger.version_count():
        ledger.create(
            prepare_for_upserts(initial_load, appends.drop("batch_no")), key="trip_id"
        )
    upsert_batches(ledger, appends, "trip_id", "batch_no")


def update_daily_totals(
    summary: VersionedTable, initial_load: DataFrame, appends: DataFrame
) -> None:
    """Incrementally update the summary by day and vendor, writing one version per new batch.

    A correction must retract a trip from its previous group, so each trip's latest state is kept
    in a ledger under the summary's directory. Batches can therefore arrive across separate calls,
    and replaying a batch is idempotent.
    """
    ledger = VersionedTable(summary.spark, f"{summary.root}/trips")
    state_cols = ("trip_id", *_SUMMARY_KEY, "fare_amount")
    apply_batches(
        ledger,
        initial_load.select(*state_cols),
        appends.select(*state_cols, "batch_no"),
    )
    follow_ledger(summary, ledger)


def follow_ledger(summary: VersionedTable, ledger: VersionedTable) -> None:
    """Write one summary version for each unprocessed ledger version.

    The initial load is aggregated only once. For each later version, replaced rows are subtracted
    and written rows are added, so a batch only reads the key ranges that it changed.
    """
    for version_number in range(summary.version_count(), ledger.version_count()):
        replaced, written = ledger.read_rewritten(version_number)
        deltas = [_signed_totals(replaced, -1), _signed_totals(written, 1)]
        combined = union_by_name(
            [summary.read(), *deltas] if version_number else deltas
        )
        totals = _sum_totals(combined, *_SUMMARY_KEY, "outsized_fare").filter(
            F.col("trips") > 0
        )
        summary.overwrite(totals, ledger.version(version_number).progress)


def totals_after_each_batch(summary: VersionedTable) -> DataFrame:
    """Return a snapshot of the summary totals after each batch."""
    snapshots = union_by_name(
        summary.read(version.number).withColumn(
            "batch_no", F.lit(max(applied_batches(version), default=None)).cast("int")
        )
        for version in map(summary.version, range(summary.version_count()))
    )
    totals = _sum_totals(
        snapshots.filter(F.isnotnull("batch_no")), "batch_no", *_SUMMARY_KEY
    )
    return totals.withColumn("fare_total", total_as_double("fares")).drop("fares")


def merge_fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected amounts into the ledger without inserting new trips."""
    ledger = VersionedTable.scratch(spark, "ledger")
    ledger.create(read_input(spark, data_dir, "trip_ledger"), key="trip_id")
    merge_corrections(ledger, read_input(spark, data_dir, "trip_appends"))
    return ledger.read()


def upsert_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the ledger with each trip's last batch and update count."""
    return _build_upserted_ledger(spark, data_dir).read()


def restore_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches, then roll back the last one by restoring the previous version."""
    ledger = _build_upserted_ledger(spark, data_dir)
    if latest_version := ledger.version().number:
        ledger.restore(latest_version - 1)
    return ledger.read().drop(LAST_BATCH, TIMES_REPLACED)


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each batch inserts or updates, with their before and after values."""
    initial_load = read_input(spark, data_dir, "trip_ledger")
    appends = read_input(spark, data_dir, "trip_appends")
    return change_feed(initial_load, appends, "trip_id", "batch_no")


def incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally total trips and fares by day and vendor, returning totals after each batch."""
    summary = VersionedTable.scratch(spark, "daily-totals")
    initial_load = read_input(spark, data_dir, "trip_ledger")
    update_daily_totals(
        summary, initial_load, read_input(spark, data_dir, "trip_appends")
    )
    return totals_after_each_batch(summary)


def _build_upserted_ledger(spark: SparkSession, data_dir: str) -> VersionedTable:
    ledger = VersionedTable.scratch(spark, "ledger")
    initial_load = read_input(spark, data_dir, "trip_ledger")
    apply_batches(ledger, initial_load, read_input(spark, data_dir, "trip_appends"))
    return ledger


def _signed_totals(trips: DataFrame, sign: int) -> DataFrame:
    fare = F.col("fare_amount")
    large_fare = F.when(F.abs(fare) >= _LARGE_FARE_THRESHOLD, fare).alias(
        "outsized_fare"
    )
    return (
        round_measures(trips, ["fare_amount"])
        .groupBy(*_SUMMARY_KEY, large_fare)
        .agg(
            (sign * F.count("*")).alias("trips"), sum_money(sign * fare).alias("fares")
        )
    )


def _sum_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    sums = F.sum("trips").alias("trips"), add_totals("fares").alias("fares")
    return totals.groupBy(*group_cols).agg(*sums)
