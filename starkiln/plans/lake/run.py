"""Monthly pipeline that processes delivered files into published gold tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.money import sum_money, total_as_double
from starkiln.operators.constraints import primary_key_report
from starkiln.plans.lake.bronze import (
    MIN_DELIVERY_BYTES,
    UndersizedDeliveryError,
    bronze_table,
    land_delivery,
    read_deliveries,
    split_deliveries,
)
from starkiln.plans.lake.gates import GateThresholds, both_gates
from starkiln.plans.lake.gold import DIMENSION_VIEWS, FACT_VIEW, GoldStarSchema
from starkiln.plans.lake.silver import (
    PICKUP_MONTH,
    clean_trips,
    quarantine_table,
    silver_table,
)
from starkiln.session import run_concurrently
from starkiln.sources.catalog import Database
from starkiln.sources.inputs import DELIVERY, read_input
from starkiln.sources.literal import literal_table
from starkiln.sources.monthly import Month, MonthlyTable, limit_months_per_task
from starkiln.sources.scratch import scratch_folder
from starkiln.sources.swaps import replaced_files, staging_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers and the quarantine table under one storage root."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> MonthlyTable:
        return bronze_table(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> MonthlyTable:
        return silver_table(self.spark, f"{self.root}/silver")

    @property
    def quarantine(self) -> MonthlyTable:
        return quarantine_table(self.spark, f"{self.root}/quarantine")

    @property
    def gold(self) -> GoldStarSchema:
        return GoldStarSchema.current(self.spark, f"{self.root}/gold")

    def tables(self) -> dict[str, DataFrame]:
        """Return the existing tables, keyed by 'bronze', 'silver' or their gold view name."""
        layers = {
            "bronze": self.bronze,
            "silver": self.silver,
            FACT_VIEW: self.gold.fact,
        }
        tables = {
            name: table.read() for name, table in layers.items() if table.exists()
        }
        if FACT_VIEW in tables:
            tables |= {
                view: self.gold.dimension(name)
                for view, name in DIMENSION_VIEWS.items()
            }
        return tables

    def land(
        self, month: Month, source: str, min_bytes: int = MIN_DELIVERY_BYTES
    ) -> None:
        """Validate a delivery's size and ingest it into bronze."""
        land_delivery(self.spark, source, self.bronze.path, *month, min_bytes)

    def rebuild(
        self,
        months: Sequence[Month],
        zones: DataFrame,
        bronze: MonthlyTable | None = None,
    ) -> None:
        """Rebuild the given months of silver and gold without running the quality gates.

        Reads from ``bronze`` if given, otherwise from this lake's bronze table. The files and keys
        of all other months are unchanged.
        """
        raw = limit_months_per_task(
            read_deliveries(bronze or self.bronze, months), DELIVERY, months
        )
        self.silver.replace(clean_trips(raw), months)
        self.gold.load(self.silver.read(months), zones, months)

    def replaced_files(self) -> DataFrame:
        """List the unreferenced silver and gold files replaced by pipeline runs or maintenance."""
        gold = self.gold
        return replaced_files(self.spark, self.silver.path, gold.fact.path, gold.folder)


class _GateResult(NamedTuple):
    silver_rows: int
    failed_check: str | None


def run_months(
    lake: Lake,
    deliveries: Mapping[Month, str],
    zones: DataFrame,
    database: Database,
    limits: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Ingest, clean, validate and publish the given deliveries. Returns one report row per month.

    Silver and gold are built once in a staging lake, and both quality gates check the staged files.
    Months that pass are then promoted, together with the dimensions. A month that fails is held
    with its ``failed_check`` and does not block the others; a null or duplicate ID in the zone
    lookup blocks all months. If no month passes, no published file changes. Every stage overwrites
    whole monthly partitions, so an interrupted run can safely be rerun.
    """
    spark = lake.spark
    ingest_tasks = (
        partial(_try_ingest_delivery, lake, *delivery, limits)
        for delivery in deliveries.items()
    )
    ingested = [
        month
        for month, ok in zip(deliveries, run_concurrently(spark, ingest_tasks))
        if ok
    ]
    gate_results = dict.fromkeys(deliveries, _GateResult(0, "delivery_size"))
    if not primary_key_report({"zones": (zones, ["location_id"])}).first()["passed"]:
        gate_results |= dict.fromkeys(ingested, _GateResult(0, "zone_key"))
        return _build_run_report(lake, gate_results, ingested, published=[])

    staging_lake = Lake(spark, staging_folder(spark, lake.root))
    staging_lake.rebuild(ingested, zones, lake.bronze)
    gate_results |= _run_quality_gates(staging_lake, ingested, limits)
    passed = [
        month for month, result in gate_results.items() if result.failed_check is None
    ]
    log.info(
        "Gates: %s", {str(month): result for month, result in gate_results.items()}
    )

    for month in passed:
        lake.silver.adopt(month, staging_lake.silver.folder(month))
    if passed:
        lake.gold.promote(staging_lake.gold, passed)
    elif not lake.gold.fact.exists():
        lake.rebuild([], zones)
    lake.gold.publish_views(database)
    return _build_run_report(lake, gate_results, ingested, passed)


def month_totals(trips: DataFrame) -> DataFrame:
    """Aggregate silver or gold trips into ``rows`` and fare ``revenue`` per pickup month."""
    return (
        trips.groupBy(*PICKUP_MONTH)
        .agg(F.count("*").alias("rows"), sum_money("fare_amount").alias("revenue"))
        .withColumn("revenue", total_as_double("revenue"))
    )


def monthly_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on all deliveries in a new lake, with no minimum file size or row count."""
    lake_root = scratch_folder(spark, "lake")
    return run_months(
        Lake(spark, lake_root),
        split_deliveries(
            read_input(spark, data_dir, "taxi_trips"), f"{lake_root}/inbox"
        ),
        read_input(spark, data_dir, "taxi_zones"),
        Database.scratch(spark, "gold"),
        GateThresholds(min_delivery_bytes=0, row_floor=0),
    )


def _try_ingest_delivery(
    lake: Lake, month: Month, source: str, limits: GateThresholds
) -> bool:
    try:
        lake.land(month, source, limits.min_delivery_bytes)
    except UndersizedDeliveryError as exc:
        log.warning("Refused %s: %s", month, exc)
        return False
    return True


def _run_quality_gates(
    lake: Lake, months: Sequence[Month], limits: GateThresholds
) -> dict[Month, _GateResult]:
    report = both_gates(
        lake.silver.read(months), lake.gold.fact.read(months), months, limits
    )
    row_counts, failures = {}, {}
    for check in report.collect():
        month = Month(check.file_year, check.file_month)
        if check.check_name == "row_count":
            row_counts[month] = check.observed
        if check.first_failure:
            failures[month] = check.check_name
    return {
        month: _GateResult(row_counts[month], failures.get(month)) for month in months
    }


def _build_run_report(
    lake: Lake,
    gate_results: Mapping[Month, _GateResult],
    ingested: list[Month],
    published: list[Month],
) -> DataFrame:
    results_df = literal_table(
        lake.spark,
        [(*month, *result) for month, result in gate_results.items()],
        "file_year int, file_month int, silver_rows bigint, failed_check string",
    )
    bronze_counts = read_deliveries(lake.bronze, ingested).groupBy(*DELIVERY).count()
    gold_totals = month_totals(lake.gold.fact.read(published))
    return (
        results_df.join(
            bronze_counts.toDF(*DELIVERY, "bronze_rows"), list(DELIVERY), "left"
        )
        .join(
            gold_totals.toDF(*DELIVERY, "gold_rows", "gold_revenue"),
            list(DELIVERY),
            "left",
        )
        .fillna(0)
        .select(
            *DELIVERY,
            "bronze_rows",
            "silver_rows",
            "failed_check",
            F.when(F.isnull("failed_check"), "published")
            .otherwise("held")
            .alias("status"),
            "gold_rows",
            "gold_revenue",
        )
    )
