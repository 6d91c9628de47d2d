"""Describe, compact and cluster the lake's month-partitioned tables, such as silver and gold."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.maintenance import TARGET_FILE_BYTES, require_same_rows
from starkiln.operators.zorder import write_zordered
from starkiln.plans.upkeep.clustering import TRIP_FILTER_COLUMNS
from starkiln.session import run_concurrently
from starkiln.sources.files import list_data_files, partition_value
from starkiln.sources.literal import literal_table
from starkiln.sources.monthly import Month, MonthlyTable
from starkiln.sources.swaps import staging_folder


def describe_months(table: MonthlyTable, months: Sequence[Month]) -> DataFrame:
    """Return each month's ``format``, ``location``, ``files`` and ``bytes``. No file is opened."""
    files = list_data_files(table.spark, *map(table.require(months).folder, months))
    partition_cols = (
        partition_value(name).cast("int").alias(name) for name in table.partition_by
    )
    return files.groupBy(*partition_cols).agg(
        F.lit("parquet").alias("format"),
        F.min(F.regexp_replace("path", "/[^/]*$", "")).alias("location"),
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
    )


def optimize_months(
    table: MonthlyTable,
    months: Sequence[Month],
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: Sequence[str] = TRIP_FILTER_COLUMNS,
) -> DataFrame:
    """Compact and Z-order monthly partitions, and return their file statistics before and after.

    All rows and keys are preserved. Each partition is staged as files of the target size, validated
    against the existing files, and only then swapped in. Other partitions are not modified.
    """
    spark = table.spark
    stats = describe_months(table, months)
    before = stats.collect()
    staging_dir = staging_folder(spark, table.path)

    def rewrite_month(month: Month, num_files: int, total_bytes: int) -> None:
        # Merging schemas keeps columns that only some files have, such as the backfill marker.
        existing = spark.read.parquet(table.folder(month), mergeSchema=True)
        target_files = min(math.ceil(total_bytes / target_bytes), num_files)
        staged_path = f"{staging_dir}/{month}"
        write_zordered(existing, cluster_by, target_files, staged_path)
        require_same_rows(existing, spark.read.parquet(staged_path))
        table.adopt(month, staged_path)

    run_concurrently(
        spark, (partial(rewrite_month, Month(*row[:2]), *row[-2:]) for row in before)
    )

    def build_stats_df(rows: list, suffix: str) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in ("files", "bytes")}
        return literal_table(spark, rows, stats.schema).withColumnsRenamed(renames)

    after = build_stats_df(describe_months(table, months).collect(), "after")
    return build_stats_df(before, "before").join(
        after, [*table.partition_by, "format", "location"]
    )
