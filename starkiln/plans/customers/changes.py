"""Apply staged customer records to slowly changing dimensions (SCD types 1, 2 and 3)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators.dedupe import latest_per_key
from starkiln.operators.joins import union_by_name
from starkiln.operators.keys import max_key
from starkiln.operators.maintenance import zorder
from starkiln.operators.scd import (
    Dimension,
    build_versions,
    classify_changes,
    scd1_apply,
    scd2_apply,
    scd3_apply,
    scd3_initialize,
)
from starkiln.operators.scd_history import current_members
from starkiln.operators.table_writes import (
    batch_ids,
    pending_batches,
    build_batch_progress,
    slice_for_keys,
)
from starkiln.session import run_concurrently
from starkiln.sources.catalog import Database
from starkiln.sources.inputs import read_input
from starkiln.sources.versioned import CHANGE, TableSlice, Version, VersionedTable

CUSTOMER = Dimension(
    key="customer_id",
    attributes=("customer_name", "city", "department"),
    tracked=("city", "department"),
)

# Most lookups fetch a customer's current row by name.
LOOKUP_COLUMNS = ("is_current", "customer_name")

# Maximum fraction of files for a single name (or null). Even if one name has a third of the rows,
# its files stay under twice the average size, and a lookup still skips most of the table.
_FILE_SHARE_PER_NAME = 3 / 16

_ARRIVAL_ORDER = ("batch_date", "change_id")
_UNCHANGED = "unchanged"


def get_latest_records(staging: DataFrame) -> DataFrame:
    """Return the latest staged record per customer, by batch date and then change ID."""
    return _latest_staged_per_key(staging, [CUSTOMER.key])


def daily_records(staging: DataFrame) -> DataFrame:
    """Return the latest staged record per customer and batch date."""
    return _latest_staged_per_key(staging, [CUSTOMER.key, "batch_date"])


def merge_staging(dimension: VersionedTable, staging: DataFrame) -> Version:
    """Merge pending records into an SCD2 dimension as one batch, using the latest batch date.

    Expired and new rows are committed in one table version. Batches that were already applied
    are skipped, so replays are idempotent even after later batches have been merged.
    """
    pending = pending_batches(dimension, batch_ids(staging, _batch_day()))
    if not pending:
        return replace(
            dimension.version(), rows_added=0, rows_updated=0, rows_removed=0
        )
    latest = get_latest_records(staging.filter(_batch_day().isin(pending)))
    batch = latest.withColumn("batch_date", F.lit(pending[-1]).cast("date"))
    table_slice, merged = _merge_type2(dimension, batch)
    return dimension.rewrite(
        table_slice, merged, "merge", build_batch_progress(dimension, pending)
    )


def build_initial_dimension(history: DataFrame, scd_type: int) -> DataFrame:
    """Build the initial rows of an SCD type 1, 2 or 3 dimension from an SCD2 history."""
    if scd_type == 1:
        return current_members(history, CUSTOMER).withColumn(
            "action", F.lit(_UNCHANGED)
        )
    if scd_type == 3:
        return scd3_initialize(current_members(history, CUSTOMER), CUSTOMER)
    return history


def apply_pending_batches(dimension: VersionedTable, staging: DataFrame) -> None:
    """Apply pending daily batches to a dimension, inferring its SCD type from the schema.

    All pending batches are committed in one table version to avoid rewriting rows for each batch.
    """
    pending = pending_batches(dimension, batch_ids(staging, _batch_day()))
    if not pending:
        return
    records = staging.filter(_batch_day().isin(pending))
    columns = dimension.version().schema.names
    if "surrogate_key" in columns:
        table_slice, merged = _merge_type2(dimension, daily_records(records))
    elif "previous_city" in columns:
        table_slice, merged = _merge_type3(dimension, daily_records(records))
    else:
        table_slice, merged = _merge_type1(dimension, get_latest_records(records))
    dimension.rewrite(
        table_slice, merged, "merge", build_batch_progress(dimension, pending)
    )


def cluster_for_lookups(dimension: VersionedTable, files: int | None = None) -> Version:
    """Z-order an SCD2 dimension so that lookups by current flag and name skip most files."""
    return zorder(dimension, LOOKUP_COLUMNS, files, _FILE_SHARE_PER_NAME)


def rebuild_history_by_effective_date(
    history: DataFrame, staging: DataFrame
) -> DataFrame:
    """Rebuild each customer's history by effective date rather than arrival date.

    For the same date, staged records take precedence over stored ones. Remaining ties go to the
    latest arrival or the highest surrogate key.
    """
    effective_date = F.coalesce("changed_on", "batch_date").alias("start_date")
    records = union_by_name(
        [
            history.select(
                CUSTOMER.key, "start_date", *CUSTOMER.attributes, "surrogate_key"
            ),
            staging.select(
                CUSTOMER.key, effective_date, *CUSTOMER.attributes, *_ARRIVAL_ORDER
            ),
        ]
    )
    daily = latest_per_key(
        records, [CUSTOMER.key, "start_date"], [*_ARRIVAL_ORDER, "surrogate_key"]
    )
    return build_versions(daily, CUSTOMER, "start_date").select(
        CUSTOMER.key, "start_date", "end_date", "is_current", *CUSTOMER.attributes
    )


def scd2_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save dimension and staging as named tables, merge them, and cluster the result."""
    database = Database.scratch(spark, "customers")
    dimension = database.versioned_table("dim_customer")
    write_tasks = [
        # Skip key-range partitioning so that each name clusters into a few files, not a few per range.
        lambda: dimension.create(read_input(spark, data_dir, "customer_history")),
        lambda: database.save(
            "customer_staging", read_input(spark, data_dir, "customer_staging")
        ),
    ]
    run_concurrently(spark, write_tasks)
    merge_staging(dimension, database.table("customer_staging"))
    cluster_for_lookups(dimension)
    return dimension.read()


def scd2_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 dimension after all daily batches, with one row version per change."""
    return _build_updated_dimension(spark, data_dir, scd_type=2)


def scd1_customer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD1 dimension, overwritten with each customer's latest staged values."""
    return _build_updated_dimension(spark, data_dir, scd_type=1)


def scd3_customer_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD3 dimension after all daily batches, with previous city and department."""
    return _build_updated_dimension(spark, data_dir, scd_type=3)


def scd2_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history with late-arriving changes applied at their effective dates."""
    history = read_input(spark, data_dir, "customer_history")
    return rebuild_history_by_effective_date(
        history, read_input(spark, data_dir, "customer_staging")
    )


def staging_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying staged customers as new, returning, changed or unchanged."""
    staging = read_input(spark, data_dir, "customer_staging")
    history = read_input(spark, data_dir, "customer_history")
    record_count = F.count_distinct("change_id").alias("staged_records")
    return (
        classify_changes(history, get_latest_records(staging), CUSTOMER)
        .join(staging.groupBy(CUSTOMER.key).agg(record_count), CUSTOMER.key)
        .select(
            CUSTOMER.key, "change_id", "change_class", "rows_to_close", "staged_records"
        )
    )


def create_dimension_table(
    spark: SparkSession, data_dir: str, scd_type: int = 2
) -> VersionedTable:
    """Create a versioned customer dimension in scratch storage from ``data_dir``."""
    dimension = VersionedTable.scratch(spark, "customers")
    history = read_input(spark, data_dir, "customer_history")
    dimension.create(build_initial_dimension(history, scd_type), key=CUSTOMER.key)
    return dimension


def _build_updated_dimension(
    spark: SparkSession, data_dir: str, scd_type: int
) -> DataFrame:
    dimension = create_dimension_table(spark, data_dir, scd_type)
    apply_pending_batches(dimension, read_input(spark, data_dir, "customer_staging"))
    return dimension.read()


def _batch_day() -> Column:
    return F.col("batch_date").cast("string")


def _latest_staged_per_key(staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    records = staging.select(CUSTOMER.key, *CUSTOMER.attributes, *_ARRIVAL_ORDER)
    return latest_per_key(records, keys, _ARRIVAL_ORDER)


def _merge_type1(
    dimension: VersionedTable, updates: DataFrame
) -> tuple[TableSlice, DataFrame]:
    """Merge over the full table, since ``action`` records the last load's effect on every row."""
    table_slice = dimension.slice()
    merged = scd1_apply(table_slice.rows, updates, CUSTOMER)
    return table_slice, merged.withColumn(
        "action", F.coalesce(CHANGE, F.lit(_UNCHANGED))
    )


def _merge_type2(
    dimension: VersionedTable, updates: DataFrame
) -> tuple[TableSlice, DataFrame]:
    table_slice = slice_for_keys(dimension, updates.select(CUSTOMER.key).distinct())
    max_surrogate_key = max_key(dimension.read(), "surrogate_key")
    return table_slice, scd2_apply(
        table_slice.rows, updates, CUSTOMER, "batch_date", max_surrogate_key
    )


def _merge_type3(
    dimension: VersionedTable, updates: DataFrame
) -> tuple[TableSlice, DataFrame]:
    table_slice = slice_for_keys(dimension, updates.select(CUSTOMER.key).distinct())
    return table_slice, scd3_apply(table_slice.rows, updates, CUSTOMER, "batch_date")
