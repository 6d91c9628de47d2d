"""Modify, inspect and maintain versioned tables."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.operators import maintenance
from starkiln.operators.changes import changes_between
from starkiln.operators.table_writes import deduplicate_table, update_table
from starkiln.sources.csv_files import read_csv
from starkiln.sources.files import MIB
from starkiln.sources.versioned import Version, VersionedTable


def create(
    spark: SparkSession,
    table: str,
    source: str,
    partition_by: Sequence[str] = (),
    key: str | None = None,
) -> Version:
    """Create or replace a table from Parquet files, range-partitioned by key if one is given."""
    return VersionedTable(spark, table).create(
        spark.read.parquet(source), partition_by, key
    )


def append(
    spark: SparkSession, table: str, source: str, widen: bool = False
) -> Version:
    """Append rows from Parquet (matched by column name) or a .csv file with the table's schema."""
    versioned_table = VersionedTable(spark, table)
    if source.endswith(".csv"):
        return versioned_table.append(
            read_csv(spark, source, versioned_table.version().schema)
        )
    return versioned_table.append(spark.read.parquet(source), widen)


def update(
    spark: SparkSession, table: str, where: str, assign: Sequence[str]
) -> Version:
    """Update columns in the rows that match a condition."""
    assignments = (assignment.partition("=") for assignment in assign)
    updates = {column.strip(): F.expr(value) for column, _, value in assignments}
    return update_table(VersionedTable(spark, table), F.expr(where), updates)


def deduplicate(
    spark: SparkSession, table: str, key: str, order_by: Sequence[str]
) -> Version:
    """Keep one row per key."""
    return deduplicate_table(VersionedTable(spark, table), [key], order_by)


def restore(spark: SparkSession, table: str, version: int) -> Version:
    """Restore the table to an earlier version."""
    return VersionedTable(spark, table).restore(version)


def show(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """Read a table version (default: latest)."""
    return VersionedTable(spark, table).read(version)


def sql(spark: SparkSession, table: str, query: str) -> DataFrame:
    """Run SQL against the views 'latest', 'history', 'version_0', 'version_1' and so on."""
    versioned_table = VersionedTable(spark, table)
    for version in set(re.findall(r"\bversion_(\d+)\b", query)):
        versioned_table.read(int(version)).createOrReplaceTempView(f"version_{version}")
    versioned_table.read().createOrReplaceTempView("latest")
    versioned_table.history().createOrReplaceTempView("history")
    return spark.sql(query)


def changes(
    spark: SparkSession, table: str, key: str, since: int, version: int | None = None
) -> DataFrame:
    """List the rows that were inserted, updated or deleted between two versions."""
    versioned_table = VersionedTable(spark, table)
    return changes_between(
        versioned_table.read(since), versioned_table.read(version), key
    )


def history(spark: SparkSession, table: str) -> DataFrame:
    """List each version with its timestamp, operation and row metrics."""
    return VersionedTable(spark, table).history()


def detail(spark: SparkSession, table: str) -> DataFrame:
    """Report the table's format, rows, partitions, files and size in bytes."""
    return maintenance.describe_table(VersionedTable(spark, table))


def compact(
    spark: SparkSession,
    table: str,
    file_mib: int = maintenance.TARGET_FILE_BYTES // MIB,
) -> Version:
    """Compact small files into fewer, larger files."""
    return maintenance.compact(VersionedTable(spark, table), file_mib * MIB)


def cluster(
    spark: SparkSession, table: str, columns: Sequence[str], files: int | None = None
) -> Version:
    """Z-order the table so that filters on any of the given columns skip most files."""
    return maintenance.zorder(VersionedTable(spark, table), columns, files)


def stale_files(
    spark: SparkSession, table: str, retain_days: int = maintenance.RETENTION.days
) -> DataFrame:
    """List files past the retention period. Nothing is deleted."""
    versioned_table = VersionedTable(spark, table)
    return maintenance.stale_files(
        versioned_table, datetime.now(UTC), timedelta(days=retain_days)
    )
