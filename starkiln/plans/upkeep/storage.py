"""Table storage statistics, compaction and retention reports."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime, time, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.clock import day_of
from starkiln.operators.joins import union_by_name
from starkiln.operators.maintenance import (
    RETENTION,
    TARGET_FILE_BYTES,
    compact,
    describe_table,
    first_retained_version,
    stale_files,
    table_files,
)
from starkiln.operators.table_writes import batch_ids
from starkiln.plans.lake.rules import PICKUP
from starkiln.session import run_concurrently
from starkiln.sources.files import partition_value, write_parquet
from starkiln.sources.inputs import DELIVERY, read_input
from starkiln.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# The input feeds that ``table_detail`` writes as tables, and their partition columns.
_STORED_FEEDS = {"taxi_trips": DELIVERY, "trip_ledger": (), "customer_history": ()}

_REPORT_DELAY = timedelta(days=4)


def describe_tables(tables: Mapping[str, VersionedTable]) -> DataFrame:
    """Return the format, rows, partitions, files, bytes and location of each table."""
    return union_by_name(
        describe_table(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def compact_trips(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact raw trips and return file statistics per delivery partition, before and after.

    ``row_count`` and ``pickup_days`` are computed from the compacted files.
    """
    before = _delivery_file_stats(table, "before")
    compact(table, target_bytes, small_share=1)
    row_stats = (
        table.read()
        .groupBy(*DELIVERY, day_of(PICKUP))
        .count()
        .groupBy(*DELIVERY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("pickup_days"))
    )
    after = _delivery_file_stats(table, "after")
    return row_stats.join(before, list(DELIVERY)).join(after, list(DELIVERY))


def write_staging_versions(table: VersionedTable, staging: DataFrame) -> None:
    """Overwrite a staging table once per daily batch, using the batch date as the commit time."""
    for batch_date in batch_ids(staging, "batch_date"):
        midnight = datetime.combine(batch_date, time(), UTC)
        batch = staging.filter(F.col("batch_date") == batch_date.isoformat())
        table.overwrite(batch, committed_at=midnight)


def record_stale_files(
    table: VersionedTable, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Write a manifest of a table's stale files under its ``stale-files`` folder, and return it.

    The manifest is the input to a separate cleanup step. No files are deleted here.
    """
    manifest = stale_files(table, as_of, retention)
    folder = f"stale-files/{uuid4().hex}"
    write_parquet(manifest, f"{table.root}/{folder}")
    log.info(
        "Files of %s that are stale at %s are listed in %s", table.root, as_of, folder
    )
    return table.spark.read.schema(manifest.schema).parquet(f"{table.root}/{folder}")


def retention_report(
    table: VersionedTable, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Report whether each version is past retention, and its reclaimable files and bytes.

    The individual file paths are written to a manifest by ``record_stale_files``.
    """
    version = F.col("number")
    commit_date = F.substring_index("committed_at", "T", 1).cast("date")
    commits = table.notes()
    next_commits = commits.select(
        (version - 1).alias("number"), commit_date.alias("superseded_on")
    )
    version_history = commits.join(next_commits, "number", "left").select(
        version.alias("version"),
        commit_date.alias("committed_on"),
        "superseded_on",
        "row_count",
        (version < first_retained_version(table, as_of, retention)).alias("stale"),
    )
    reclaimable = (
        record_stale_files(table, as_of, retention)
        .groupBy("version")
        .agg(F.count("*").alias("stale_files"), F.sum("bytes").alias("stale_bytes"))
    )
    return version_history.join(reclaimable, "version", "left").fillna(0)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip, ledger and customer history tables, and report their storage details."""
    tables = {name: VersionedTable.scratch(spark, name) for name in _STORED_FEEDS}

    def create_table(name: str) -> None:
        tables[name].create(read_input(spark, data_dir, name), _STORED_FEEDS[name])

    run_concurrently(spark, (partial(create_table, name) for name in tables))
    return describe_tables(tables)


def stale_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a vacuum of the daily staging table, as of four days after its last batch."""
    table = VersionedTable.scratch(spark, "staging")
    write_staging_versions(table, read_input(spark, data_dir, "customer_staging"))
    last_commit_at = (
        table.version().committed_at if table.version_count() else datetime.now(UTC)
    )
    # Shortening the retention is equivalent to advancing the report date, which would overflow for
    # a batch on the maximum supported date.
    return retention_report(table, last_commit_at, RETENTION - _REPORT_DELAY)


def _delivery_file_stats(table: VersionedTable, suffix: str) -> DataFrame:
    partition_cols = [
        partition_value(name).cast("int").alias(name) for name in DELIVERY
    ]
    aggregates = [
        F.count("*").alias(f"files_{suffix}"),
        F.sum("bytes").alias(f"bytes_{suffix}"),
    ]
    return table_files(table).groupBy(*partition_cols).agg(*aggregates)
