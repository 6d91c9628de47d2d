"""Ledger lifecycle from creation to compaction, and time travel queries over its versions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.numbers import finite_or_null
from starkiln.operators.changes import pair_versions
from starkiln.operators.cleaning import round_measures
from starkiln.operators.joins import union_by_name
from starkiln.operators.maintenance import compact
from starkiln.operators.table_writes import batch_ids, deduplicate_table, update_table
from starkiln.plans.upkeep.storage import record_stale_files
from starkiln.sources.catalog import Database
from starkiln.sources.inputs import read_input
from starkiln.sources.versioned import Version, VersionedTable


def raise_fares(
    ledger: VersionedTable, vendor_id: int = 1, factor: float = 1.10
) -> Version:
    """Multiply one vendor's fare and total amounts by ``factor``, without rounding."""
    assignments = {
        name: F.col(name) * factor for name in ("fare_amount", "total_amount")
    }
    return update_table(ledger, F.col("vendor_id") == vendor_id, assignments)


def run_lifecycle(
    ledger: VersionedTable, initial_load: DataFrame, appends: DataFrame
) -> None:
    """Write five versions: create, raise fares, append with new columns, deduplicate, compact."""
    ledger.create(initial_load)
    raise_fares(ledger)
    ledger.append(appends, widen=True)
    deduplicate_table(ledger, ["trip_id"], order_by=["batch_no"])
    compact(ledger)


def compare_fares(
    ledger: VersionedTable, old: int, new: int | None = None
) -> DataFrame:
    """Return the trips in both versions, with both fares and their difference rounded to cents."""
    pairs = pair_versions(ledger.read(old), ledger.read(new), "trip_id")
    old_fare = F.col("before.fare_amount")
    new_fare = F.col("after.fare_amount")
    fare_diffs = pairs.select(
        "trip_id",
        "after.vendor_id",
        old_fare.alias("original_fare"),
        new_fare.alias("current_fare"),
        (finite_or_null(new_fare) - finite_or_null(old_fare)).alias("difference"),
    )
    # Floating-point subtraction can put a half cent just below the rounding boundary. Rounding to
    # six decimal places first removes that error.
    return round_measures(
        round_measures(fare_diffs, ["difference"], 6), ["difference"], 2
    )


def totals_by_version(ledger: VersionedTable) -> DataFrame:
    """Return per-vendor totals for each ledger version."""
    return union_by_name(
        _version_totals(ledger.read(n), n) for n in range(ledger.version_count())
    )


def versioned_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifecycle on a named ledger table and return its latest version, one row per trip."""
    ledger = Database.scratch(spark, "ledger").versioned_table("trips")
    _run_lifecycle_from_inputs(ledger, data_dir)
    record_stale_files(ledger, datetime.now(UTC))
    return ledger.read()


def time_travel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger lifecycle and return per-vendor totals for each version."""
    return totals_by_version(
        _run_lifecycle_from_inputs(VersionedTable.scratch(spark, "ledger"), data_dir)
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger lifecycle and return each version's timestamp, operation and metrics."""
    return _run_lifecycle_from_inputs(
        VersionedTable.scratch(spark, "ledger"), data_dir
    ).history()


def version_fare_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise vendor 1's fares by 10% and compare each trip's fare with the previous version."""
    ledger = VersionedTable.scratch(spark, "ledger")
    initial_version = ledger.create(read_input(spark, data_dir, "trip_ledger"))
    raise_fares(ledger)
    return compare_fares(ledger, initial_version.number)


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the ledger with schema evolution; the first adds ``payment_method``."""
    ledger = VersionedTable.scratch(spark, "ledger")
    ledger.create(read_input(spark, data_dir, "trip_ledger"))
    appends = read_input(spark, data_dir, "trip_appends")
    for batch_no in batch_ids(appends, "batch_no"):
        ledger.append(
            appends.filter(F.col("batch_no") == batch_no).drop("batch_no"), widen=True
        )
    return union_by_name([ledger.read(), appends.drop("batch_no").filter(F.lit(False))])


def _run_lifecycle_from_inputs(ledger: VersionedTable, data_dir: str) -> VersionedTable:
    inputs = (
        read_input(ledger.spark, data_dir, name)
        for name in ("trip_ledger", "trip_appends")
    )
    run_lifecycle(ledger, *inputs)
    return ledger


def _version_totals(snapshot: DataFrame, version_number: int) -> DataFrame:
    has_payment_method = "payment_method" in snapshot.columns
    payment_method_count = (
        F.count("payment_method") if has_payment_method else F.lit(None).cast("long")
    )
    totals = snapshot.groupBy("vendor_id").agg(
        F.lit(len(snapshot.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        F.count_distinct("trip_id").alias("trips"),
        F.coalesce(F.sum(finite_or_null("fare_amount")), F.lit(0.0)).alias(
            "fare_total"
        ),
        F.coalesce(F.sum(finite_or_null("total_amount")), F.lit(0.0)).alias(
            "amount_total"
        ),
        payment_method_count.alias("with_payment_method"),
    )
    return totals.select(F.lit(version_number).alias("version"), "*")
