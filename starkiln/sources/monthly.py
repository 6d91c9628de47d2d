"""Parquet tables that are partitioned, loaded and reloaded by month."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.errors import JobError
from starkiln.session import OPEN_FILES_PER_TASK, open_files_per_task, run_concurrently
from starkiln.sources.files import (
    find_any_entry,
    list_entry_names,
    exists,
    write_parquet,
)
from starkiln.sources.literal import literal_table
from starkiln.sources.schema import column_list
from starkiln.sources.swaps import complete_pending_swaps, swap_in


class MissingDataError(JobError):
    """A table or month that a job needs has not been loaded."""


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a month in YYYY-MM format."""
        if not (match := re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])", text)):
            raise ValueError(f"{text} is not a month of the form YYYY-MM")
        return cls(int(match[1]), int(match[2]))

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"


# An empty table stores one empty file in this sentinel partition so readers can infer its schema.
_NO_MONTH = Month(0, 0)


def distinct_months(df: DataFrame, columns: Sequence[str]) -> list[Month]:
    """Return the sorted, distinct months in the given year and month columns."""
    return sorted(Month(*row) for row in df.select(*columns).distinct().collect())


def limit_months_per_task(
    df: DataFrame, columns: Sequence[str], months: Iterable[Month]
) -> DataFrame:
    """Split the scan so that each task can keep a file open for every month it writes.

    Months are grouped into ranges, each scanned by separate tasks, to avoid a shuffle. A file is
    read once per range it overlaps. The expected ``months`` only determine the boundaries: rows
    with any other month, or a null month, are also kept. A lower open file limit gives shorter
    ranges. With a limit of one, Spark always sorts each task's rows, so the scan is not split.
    """
    year, month = map(F.col, columns)

    def is_on_or_after(start: Month) -> Column:
        condition = (year > start.year) | (
            (year == start.year) & (month >= start.month)
        )
        return year.isNotNull() & month.isNotNull() & condition

    # A task that reaches the open file limit buffers and sorts all its remaining rows.
    max_months = min(open_files_per_task(df.sparkSession), OPEN_FILES_PER_TASK) - 1
    if max_months < 1 or not (
        boundaries := sorted(set(months))[max_months::max_months]
    ):
        return df
    ranges = pairwise([F.lit(True), *map(is_on_or_after, boundaries), F.lit(False)])
    scans = (
        df.filter(reached_start & ~reached_end) for reached_start, reached_end in ranges
    )
    return reduce(lambda left, right: left.union(right), scans)


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by the year and month columns named in ``partition_by``.

    Reads use the schema declared in ``columns``. If ``keeps_file_schema`` is set, each month is
    read with the schema of its own files instead, and types that differ between months are
    widened. ``month_format`` formats the month value in partition directory names.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, str]
    columns: Mapping[str, str]
    keeps_file_schema: bool = False
    month_format: str = "%d"

    def months(self) -> list[Month]:
        """Return the sorted months that have a partition directory."""
        complete_pending_swaps(self.spark, self.path)
        year_col, month_col = self.partition_by
        return sorted(
            Month(year, month)
            for year in self._numbered_folders(self.path, year_col)
            for month in self._numbered_folders(
                f"{self.path}/{year_col}={year}", month_col
            )
        )

    def exists(self) -> bool:
        """Return whether at least one load into this table has completed."""
        return bool(self._numbered_folders(self.path, self.partition_by[0]))

    def require(self, months: Iterable[Month]) -> Self:
        """Return this table, or raise ``MissingDataError`` if any of ``months`` is missing."""
        if missing := sorted(set(months).difference(self.months())):
            raise MissingDataError(f"{self.path} lacks {', '.join(map(str, missing))}")
        return self

    def folder(self, month: Month) -> str:
        """Return the partition path for a month."""
        year_col, month_col = self.partition_by
        month_value = self.month_format % month.month
        return f"{self.path}/{year_col}={month.year}/{month_col}={month_value}"

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read the given months, skipping missing ones, or the whole table, which must exist."""
        complete_pending_swaps(self.spark, self.path)
        if months is None and not self.exists():
            raise MissingDataError(f"nothing has been loaded into {self.path}")
        requested_paths = map(self.folder, self.months() if months is None else months)
        paths = [path for path in requested_paths if exists(self.spark, path)]
        if not paths:
            return literal_table(self.spark, [], column_list(self.columns))
        if not self.keeps_file_schema:
            return self._scan(paths, column_list(self.columns)).select(*self.columns)

        paths_by_schema = defaultdict(list)
        month_dfs = run_concurrently(
            self.spark, (partial(self._scan, [path]) for path in paths)
        )
        for path, df in zip(paths, month_dfs, strict=True):
            paths_by_schema[df.schema].append(path)
        scans = (self._scan(group, schema) for schema, group in paths_by_schema.items())
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )

    def replace(self, df: DataFrame, months: Iterable[Month] = ()) -> None:
        """Overwrite the month partitions present in ``df``, leaving the others unchanged.

        Any of ``months`` that receives no rows is emptied. Spark swaps the directories only after
        every task has succeeded, so an interrupted load is safe to rerun.
        """
        complete_pending_swaps(self.spark, self.path)
        old_files = {
            month: find_any_entry(self.spark, self.folder(month)) for month in months
        }
        self._write(df, "overwrite")
        for month, old_file in old_files.items():
            if old_file and exists(self.spark, old_file):
                self._write_empty(df, month)
        if not self.exists():
            self._write_empty(df, _NO_MONTH)

    def append(self, df: DataFrame) -> None:
        """Append rows to their month partitions."""
        complete_pending_swaps(self.spark, self.path)
        self._write(df, "append")

    def adopt(self, month: Month, staging_dir: str) -> None:
        """Replace a month partition with a fully written staging directory, without copying data.

        Both must be on the same file system. An interrupted swap is completed the next time the
        table is used.
        """
        swap_in(
            self.spark,
            staging_dir,
            self.path,
            self.folder(month).removeprefix(f"{self.path}/"),
        )

    def partition_counts(self) -> DataFrame:
        """Return the ``row_count`` of each month partition without reading any data columns."""
        return (
            self.read().groupBy(*self.partition_by).agg(F.count("*").alias("row_count"))
        )

    def _scan(
        self, paths: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)

    def _numbered_folders(self, path: str, column: str) -> list[int]:
        matches = (
            re.fullmatch(rf"{column}=(-?\d+)", n)
            for n in list_entry_names(self.spark, path)
        )
        return [int(match[1]) for match in matches if match]

    def _write(self, df: DataFrame, mode: str) -> None:
        # Input is already clustered by month. Repartitioning on it would leave one task per month.
        month_col = self.partition_by[1]
        if self.month_format != "%d":
            df = df.withColumn(month_col, F.format_string(self.month_format, month_col))
        write_parquet(df, self.path, mode, self.partition_by)

    def _write_empty(self, template_df: DataFrame, month: Month) -> None:
        empty_df = literal_table(
            self.spark, [], template_df.drop(*self.partition_by).schema
        )
        write_parquet(empty_df, self.folder(month), "overwrite")
