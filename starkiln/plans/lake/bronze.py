"""Bronze layer: store monthly deliveries unmodified so that downstream layers can be rebuilt."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.operators.joins import union_by_name
from starkiln.session import run_concurrently
from starkiln.sources.files import MIB, list_data_files, exists
from starkiln.sources.inputs import DELIVERY, TRIP_COLUMNS, read_input
from starkiln.sources.literal import literal_table
from starkiln.sources.monthly import (
    Month,
    MonthlyTable,
    limit_months_per_task,
    distinct_months,
)
from starkiln.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# A full month of trips always exceeds this size; a smaller delivery was truncated in transit.
MIN_DELIVERY_BYTES = 10 * MIB

_SIZE_SCHEMA = (
    "file_year int, file_month int, files bigint, bytes bigint, passed boolean"
)


class UndersizedDeliveryError(JobError):
    """Raised when a delivery is missing or too small to be complete."""


def bronze_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the bronze table at ``path``, partitioned as ``year=YYYY/month=MM``."""
    columns = {**TRIP_COLUMNS, "year": "int", "month": "int"}
    return MonthlyTable(
        spark,
        path,
        ("year", "month"),
        columns,
        keeps_file_schema=True,
        month_format="%02d",
    )


def check_sizes(
    spark: SparkSession,
    deliveries: Mapping[Month, str],
    min_bytes: int = MIN_DELIVERY_BYTES,
) -> DataFrame:
    """Report each delivery's file count and total size, and whether it meets ``min_bytes``.

    Files are listed but not opened. A missing delivery reports zero files and fails the check.
    """

    def check_delivery_size(month: Month, source: str) -> DataFrame:
        source_exists = exists(spark, source)
        total_bytes = F.coalesce(F.sum("bytes"), F.lit(0))
        return list_data_files(spark, *[source] * source_exists).agg(
            *(F.lit(value).alias(name) for name, value in zip(DELIVERY, month)),
            F.count("*").alias("files"),
            total_bytes.alias("bytes"),
            ((total_bytes >= min_bytes) & F.lit(source_exists)).alias("passed"),
        )

    size_reports = (check_delivery_size(*delivery) for delivery in deliveries.items())
    return union_by_name([literal_table(spark, [], _SIZE_SCHEMA), *size_reports])


def land_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    year: int,
    month: int,
    min_bytes: int = MIN_DELIVERY_BYTES,
) -> None:
    """Load the Parquet file or directory ``source`` into bronze, overwriting only that month.

    Rows are partitioned by delivery month, regardless of their trip timestamps. An undersized
    delivery is rejected before any data is overwritten.
    """
    if not exists(spark, source):
        raise UndersizedDeliveryError(f"{source} has not arrived")
    *_, size, passed = check_sizes(
        spark, {Month(year, month): source}, min_bytes
    ).first()
    if not passed:
        raise UndersizedDeliveryError(
            f"{source} has {size} bytes, below the minimum {min_bytes}"
        )
    trips = spark.read.parquet(source).withColumns(
        {"year": F.lit(year), "month": F.lit(month)}
    )
    bronze_table(spark, target).replace(trips, [Month(year, month)])
    log.info("Landed %s: %d bytes", Month(year, month), size)


def read_deliveries(
    bronze: MonthlyTable, months: Iterable[Month] | None = None
) -> DataFrame:
    """Read bronze trips with the partition columns renamed to ``file_year`` and ``file_month``."""
    return bronze.read(months).withColumnsRenamed(
        dict(zip(bronze.partition_by, DELIVERY))
    )


def delivered_months(raw: DataFrame) -> list[Month]:
    """Return the sorted, distinct delivery months, reading only the delivery columns."""
    return distinct_months(raw.dropna(subset=DELIVERY), DELIVERY)


def limit_deliveries_per_task(raw: DataFrame) -> DataFrame:
    """Limit the deliveries per task so that a write partitioned by delivery needs no sort."""
    return limit_months_per_task(raw, DELIVERY, delivered_months(raw))


def split_deliveries(raw: DataFrame, landing_dir: str) -> dict[Month, str]:
    """Split a raw extract into one Parquet directory per delivery and return the paths by month."""
    table = MonthlyTable(raw.sparkSession, landing_dir, DELIVERY, dict(raw.dtypes))
    table.append(limit_deliveries_per_task(raw))
    return {month: table.folder(month) for month in table.months()}


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries, replay the latest one, and read the bronze table back."""
    lake_dir = scratch_folder(spark, "lake")
    deliveries = split_deliveries(
        read_input(spark, data_dir, "taxi_trips"), f"{lake_dir}/inbox"
    )
    bronze = bronze_table(spark, f"{lake_dir}/bronze")
    ingest_tasks = [
        partial(land_delivery, spark, source, bronze.path, *month, min_bytes=0)
        for month, source in deliveries.items()
    ]
    run_concurrently(spark, ingest_tasks)
    run_concurrently(spark, ingest_tasks[-1:])
    ingested = bronze.read(deliveries)
    return ingested.withColumn("month", F.format_string(bronze.month_format, "month"))
