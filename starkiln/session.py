"""Helpers for creating and configuring Spark sessions and running jobs."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Enough for a month of daily partitions. Beyond this limit, a task sorts its remaining rows.
OPEN_FILES_PER_TASK = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_UNBOUNDED_PARTITION_COUNT = 2**30


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session for tests and development. On a cluster, use ``spark-submit``."""
    defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("starkiln")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def job_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return local_session(os.cpu_count() or 1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fewer_shuffle_partitions(spark: SparkSession, limit: int | None) -> Iterator[None]:
    """Cap shuffle partitions within a block. Streams started in it keep that count permanently."""
    original = shuffle_partitions(spark)
    if limit is None or original <= limit:
        yield
        return
    spark.conf.set("spark.sql.shuffle.partitions", limit)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)


def open_files_per_task(spark: SparkSession) -> int:
    """Return how many files a task in a partitioned write may open before it has to sort.

    Spark's default of 0 is treated as unset even when set explicitly, as happens after a caller
    saves and restores the configuration. To force sorted writes, set the limit to 1.
    """
    configured_limit = int(spark.conf.get(OPEN_FILES_SETTING))
    return configured_limit if configured_limit > 0 else OPEN_FILES_PER_TASK


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks keep one file writer open per partition, up to ``open_files_per_task``.

    Otherwise each task in a partitioned write first buffers and sorts all its rows. Spark reads the
    setting at both planning and execution time, so it stays set for the rest of the session:
    reverting it could break a write that another thread has just planned.
    """
    spark.conf.set(OPEN_FILES_SETTING, open_files_per_task(spark))


def split_codegen(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, keeping the same rows in the same tasks.

    Spark fuses consecutive operators into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run at a fifth of the speed. A no-op coalesce ends the codegen stage.
    """
    return df.coalesce(_UNBOUNDED_PARTITION_COUNT)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    A small write occupies one core, so running several sequentially would leave the cluster idle.
    All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
