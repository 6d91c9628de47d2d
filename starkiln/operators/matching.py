"""Row-level reconciliation of two stored copies of a table."""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import union_by_name
from starkiln.session import run_concurrently

ROWS_PER_COMPARISON = 500_000

# When a day is split across tasks, each scans the whole day. Above this limit a shuffle is cheaper.
MAX_READS_PER_DAY = 8


def count_matching_rows(old: DataFrame, new: DataFrame, date_col: str) -> int:
    """Count new rows that match an old row one-to-one on every column, including nulls and NaNs.

    Matching rows have the same ``date_col``, so each task reads a date range from both sides and
    compares it locally, without a shuffle. This works best when a date filter can prune most
    files, such as daily files or files clustered by time.
    """
    combined = union_by_name([old, new.withColumn("_new", F.lit(True))])
    digest = F.hash(*old.columns)
    match_count = F.least(F.count("_new"), F.count("*") - F.count("_new")).alias(
        "_pairs"
    )

    def iter_chunks() -> Iterator[DataFrame]:
        for date_filter, row_count in _chunk_date_ranges(new, date_col):
            chunk = combined.filter(date_filter).withColumn("_digest", digest)
            num_tasks = math.ceil(row_count / ROWS_PER_COMPARISON)
            if num_tasks > MAX_READS_PER_DAY:
                yield chunk.repartition(num_tasks, "_digest")
                continue
            for i in range(num_tasks):
                bucket = (
                    chunk.filter(F.pmod("_digest", num_tasks) == i)
                    if num_tasks > 1
                    else chunk
                )
                yield bucket.coalesce(1)

    def count_matches(df: DataFrame) -> int:
        return (
            df.groupBy("_digest", *old.columns)
            .agg(match_count)
            .agg(F.sum("_pairs"))
            .first()[0]
            or 0
        )

    return sum(
        run_concurrently(
            old.sparkSession, (partial(count_matches, df) for df in iter_chunks())
        )
    )


def _chunk_date_ranges(df: DataFrame, date_col: str) -> Iterator[tuple[Column, int]]:
    """Yield a filter and row count per date range. Each range fits one task or is a single day."""
    daily_counts = dict(df.groupBy(F.unix_date(date_col)).count().collect())
    ranges = []
    if None in daily_counts:
        yield F.isnull(date_col), daily_counts.pop(None)
    for epoch_day, row_count in sorted(daily_counts.items()):
        if ranges and ranges[-1][2] + row_count <= ROWS_PER_COMPARISON:
            start_day, _, running_count = ranges.pop()
            ranges.append((start_day, epoch_day, running_count + row_count))
        else:
            ranges.append((epoch_day, epoch_day, row_count))
    for *bounds, row_count in ranges:
        yield F.col(date_col).between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        ), row_count
