"""Maintenance of versioned tables: file statistics, compaction, clustering and retention."""

import logging
import math
from bisect import bisect_left
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.operators.zorder import cluster_zorder
from starkiln.session import run_concurrently
from starkiln.sources.files import MIB, list_data_files, exists
from starkiln.sources.sizes import estimated_bytes
from starkiln.sources.versioned import (
    TableContents,
    Version,
    VersionedTable,
    data_file_folder,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * MIB
RETENTION = timedelta(days=7)

# Data skipping needs multiple files, even for a small table.
MIN_CLUSTERED_FILES = 16


class RewriteMismatchError(JobError):
    """Rewritten files do not contain the same rows as the original files."""


def table_files(
    table: VersionedTable, folders: Sequence[str] | None = None
) -> DataFrame:
    """List the data files in the given table folders, by default those of the latest version.

    In addition to ``path`` and ``bytes``, each file has its ``folder`` and ``partition``. The
    partition is an empty string for unpartitioned tables.
    """
    folders = table.version().folders if folders is None else folders
    files = list_data_files(table.spark, *table.locations(folders))
    folder = data_file_folder("path")
    return files.withColumns(
        {"folder": folder, "partition": F.regexp_extract(folder, "/(.*)", 1)}
    )


def describe_table(table: VersionedTable) -> DataFrame:
    """Return one row with a table's format, size, location, and row, partition and file counts."""
    partition = F.nullif(F.col("partition"), F.lit(""))
    return table_files(table).agg(
        F.lit("parquet").alias("format"),
        F.lit(table.version().row_count).cast("long").alias("row_count"),
        F.count_distinct(partition).alias("partition_count"),
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("size_in_bytes"),
        F.lit(table.root).alias("location"),
    )


def compact(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    small_share: float = 0.5,
) -> Version:
    """Compact each partition's folders whose files average below ``small_share * target_bytes``.

    Each task reads several files and writes one, so there is no shuffle. Other folders are left
    untouched. The new version is committed only after its files are verified to hold the same rows.
    """
    current = table.version()
    target_files = F.ceil(F.sum("bytes") / target_bytes)
    to_compact = (
        table_files(table)
        .groupBy("partition", "folder")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") / F.col("files") < small_share * target_bytes)
        .groupBy("partition")
        .agg(
            F.collect_list("folder"),
            target_files,
            (F.sum("files") > target_files).alias("crowded"),
        )
        .filter("crowded")
        .drop("partition", "crowded")
        .collect()
    )

    def rewrite(folders: list[str], num_files: int) -> Sequence[str]:
        df = table.scan(current, folders)
        return table.stage(df, current.layout, num_files).folders

    compacted = run_concurrently(
        table.spark, (partial(rewrite, *partition) for partition in to_compact)
    )
    old_folders = sorted(folder for folders, _ in to_compact for folder in folders)
    new_folders = [folder for folders in compacted for folder in folders]
    if old_folders:
        require_same_rows(
            table.scan(current, old_folders), table.scan(current, new_folders)
        )
    folders = sorted(set(current.folders).difference(old_folders).union(new_folders))
    contents = TableContents(current.schema, current.layout, folders, current.row_count)
    return _commit_layout(table, "compact", contents)


def zorder(
    table: VersionedTable,
    columns: Sequence[str],
    files: int | None = None,
    max_file_fraction: float | None = None,
) -> Version:
    """Rewrite a table, Z-ordered by ``columns`` within each partition.

    By default the number of files is derived from the table size. Rows with equal values in all
    the columns are spread over at most ``max_file_fraction`` of the files.
    """
    current, df = table.version(), table.read()
    layout = current.layout
    files = files or max(
        math.ceil(estimated_bytes(df) / TARGET_FILE_BYTES), MIN_CLUSTERED_FILES
    )
    if current.row_count:
        files_per_value = max_file_fraction and math.ceil(max_file_fraction * files)
        clustered = cluster_zorder(
            layout.placed(df), columns, files, files_per_value, layout.folder_columns
        )
        df = clustered.select(*df.columns)
    return _commit_layout(table, "zorder", table.stage(df, layout, files))


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise ``RewriteMismatchError`` unless the row counts and checksums of two tables match."""
    actions = (df.agg(*_fingerprint(old)).first for df in (old, new))
    expected, actual = run_concurrently(old.sparkSession, actions)
    if actual != expected:
        raise RewriteMismatchError(
            f"read {expected.asDict()}, but wrote {actual.asDict()}"
        )


def file_number() -> Column:
    """Extract the writer task's number from each row's file name. Assumes a single write."""
    return F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and the min/max of ``columns``, as used for data skipping."""
    bounds = [
        agg_fn(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    with_path = df.withColumn("path", F.col("_metadata.file_path"))
    return with_path.groupBy("path").agg(F.count("*").alias("row_count"), *bounds)


def first_retained_version(
    table: VersionedTable, as_of: datetime, retention: timedelta = RETENTION
) -> int:
    """Return the oldest version that is current or was superseded within ``retention``."""

    def is_recent(version_no: int) -> bool:
        return as_of - table.version(version_no).committed_at <= retention

    return bisect_left(range(1, table.version_count()), True, key=is_recent)


def stale_files(
    table: VersionedTable, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List the files eligible for vacuuming, with the last ``version`` that referenced each.

    Old orphan files from aborted writes have a null version. This is a dry run: nothing is deleted.
    """
    folder_refs = table.notes().select("number", F.explode("folders").alias("folder"))
    last_refs = folder_refs.groupBy("folder").agg(F.max("number").alias("version"))
    root_folders = [""] if exists(table.spark, table.data_folder) else []
    files = table_files(table, root_folders).join(last_refs, "folder", "left")
    version_expired = F.col("version") < first_retained_version(table, as_of, retention)
    file_expired = (
        as_of.timestamp() - F.unix_seconds("modified_at") > retention.total_seconds()
    )
    return files.filter(F.coalesce(version_expired, file_expired)).select(
        "version", "path", "bytes"
    )


def _commit_layout(
    table: VersionedTable, operation: str, contents: TableContents
) -> Version:
    listings = table_files(table), table_files(table, contents.folders)
    before, after = run_concurrently(
        table.spark, (partial(_format_file_stats, files) for files in listings)
    )
    version = table.commit(operation, contents)
    log.info("%s of %s: %s before, %s after", operation, table.root, before, after)
    return version


def _format_file_stats(files: DataFrame) -> str:
    num_files, total_bytes = files.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    return f"{num_files} files of {total_bytes} bytes"


def _fingerprint(df: DataFrame) -> list[Column]:
    """Build aggregates for the row count and an order-independent checksum."""
    digest = F.hash(*df.columns, *map(F.isnull, df.columns))
    # Sum the high and low 16 bits separately to avoid overflow, even with trillions of equal rows.
    partial_sums = F.sum(F.shiftright(digest, 16)), F.sum(digest.bitwiseAND(0xFFFF))
    return [
        F.count("*").alias("rows"),
        F.concat_ws("/", *partial_sums).alias("checksum"),
    ]
