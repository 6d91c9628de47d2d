"""Process monthly trip deliveries through the bronze, silver and gold layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starkiln.errors import JobError
from starkiln.operators.maintenance import TARGET_FILE_BYTES
from starkiln.operators.quality import enforce_quality_gate
from starkiln.plans.lake.backfill import backfill_late_trips, restated_daily_totals
from starkiln.plans.lake.bronze import check_sizes, read_deliveries
from starkiln.plans.lake.gates import GateThresholds, gold_gate, silver_gate
from starkiln.plans.lake.reload import reload_month
from starkiln.plans.lake.run import Lake, run_months
from starkiln.plans.lake.silver import load_quarantine, load_silver
from starkiln.plans.lake.zones import read_zones, relabel_zones
from starkiln.plans.upkeep.clustering import TRIP_FILTER_COLUMNS
from starkiln.plans.upkeep.months import describe_months, optimize_months
from starkiln.sources.catalog import Database
from starkiln.sources.conform import conform_deliveries
from starkiln.sources.files import MIB
from starkiln.sources.inputs import TRIP_COLUMNS
from starkiln.sources.monthly import Month, MonthlyTable

_DEFAULT_VIEW_DATABASE = "gold"


def run(
    spark: SparkSession,
    lake: str,
    deliveries: Sequence[tuple[Month, str]],
    zones: str,
    database: str = _DEFAULT_VIEW_DATABASE,
    min_bytes: int = GateThresholds.min_delivery_bytes,
    row_floor: int = GateThresholds.row_floor,
    vendors: Sequence[int] = GateThresholds.accepted_vendors,
    enforcing: bool = False,
) -> DataFrame:
    """Ingest, clean, validate and publish deliveries. Only months that fail are held back."""
    report_df = run_months(
        Lake(spark, lake),
        dict(deliveries),
        read_zones(spark, zones),
        _open_view_database(spark, lake, database),
        GateThresholds(min_bytes, row_floor, tuple(vendors)),
    )
    if enforcing and (held_rows := report_df.filter("status = 'held'").collect()):
        failures = (
            f"{Month(row.file_year, row.file_month)} ({row.failed_check})"
            for row in held_rows
        )
        raise JobError(f"held back: {', '.join(sorted(failures))}")
    return report_df


def check_size(
    spark: SparkSession,
    deliveries: Sequence[tuple[Month, str]],
    min_bytes: int = GateThresholds.min_delivery_bytes,
) -> DataFrame:
    """Report which deliveries meet the minimum size for ingestion, without opening any files."""
    return check_sizes(spark, dict(deliveries), min_bytes)


def check_columns(
    spark: SparkSession, deliveries: Sequence[tuple[Month, str]]
) -> DataFrame:
    """Report schema drift in deliveries: missing or extra columns, and name or type mismatches."""
    return conform_deliveries(spark, dict(deliveries), TRIP_COLUMNS).deviations


def conform(spark: SparkSession, deliveries: Sequence[tuple[Month, str]]) -> DataFrame:
    """Read deliveries with differing schemas into one table with the standard trip schema."""
    return conform_deliveries(spark, dict(deliveries), TRIP_COLUMNS).rows


def land(
    spark: SparkSession,
    lake: str,
    source: str,
    month: Month,
    min_bytes: int = GateThresholds.min_delivery_bytes,
) -> None:
    """Ingest one delivery into bronze, replacing any earlier delivery for that month."""
    Lake(spark, lake).land(month, source, min_bytes)


def clean(spark: SparkSession, lake: str, months: Sequence[Month]) -> None:
    """Profile ingested months, then write valid trips to silver and quarantine the rest."""
    layers = Lake(spark, lake)
    raw_df = read_deliveries(layers.bronze.require(months), months)
    load_silver(raw_df, layers.silver)
    load_quarantine(raw_df, layers.quarantine)


def check_silver(
    spark: SparkSession,
    lake: str,
    months: Sequence[Month],
    row_floor: int = GateThresholds.row_floor,
    enforcing: bool = False,
) -> DataFrame:
    """Run the silver quality checks on the given months."""
    silver_df = Lake(spark, lake).silver.read(months)
    report_df = silver_gate(silver_df, months, GateThresholds(row_floor=row_floor))
    return enforce_quality_gate(report_df) if enforcing else report_df


def enrich(
    spark: SparkSession, lake: str, months: Sequence[Month], zones: str
) -> DataFrame:
    """Load the given months from silver into the gold fact table and write all six dimensions."""
    layers = Lake(spark, lake)
    silver_df = layers.silver.require(months).read(months)
    layers.gold.load(silver_df, read_zones(spark, zones), months)
    return layers.gold.inventory()


def check_gold(
    spark: SparkSession,
    lake: str,
    months: Sequence[Month],
    row_floor: int = GateThresholds.row_floor,
    vendors: Sequence[int] = GateThresholds.accepted_vendors,
    enforcing: bool = False,
) -> DataFrame:
    """Validate gold against silver for the given months."""
    layers = Lake(spark, lake)
    thresholds = GateThresholds(row_floor=row_floor, accepted_vendors=tuple(vendors))
    report_df = gold_gate(
        layers.silver.read(months), layers.gold.fact.read(months), months, thresholds
    )
    return enforce_quality_gate(report_df) if enforcing else report_df


def publish(
    spark: SparkSession, lake: str, database: str = _DEFAULT_VIEW_DATABASE
) -> DataFrame:
    """Create or replace the seven gold views and preview a few fact rows."""
    gold = Lake(spark, lake).gold
    gold.publish_views(_open_view_database(spark, lake, database))
    return gold.preview()


def reload(
    spark: SparkSession,
    lake: str,
    source: str,
    month: Month,
    zones: str,
    min_bytes: int = GateThresholds.min_delivery_bytes,
) -> DataFrame:
    """Replace one month in all three layers with a corrected delivery."""
    return reload_month(
        Lake(spark, lake), month, source, read_zones(spark, zones), min_bytes
    )


def backfill(spark: SparkSession, lake: str) -> DataFrame:
    """Backfill late-arriving trips into silver. Run 'enrich' on the affected months afterwards."""
    layers = Lake(spark, lake)
    backfill_late_trips(
        read_deliveries(layers.bronze), layers.silver, layers.silver.months()
    )
    return restated_daily_totals(layers.silver).orderBy("pickup_date")


def relabel(
    spark: SparkSession, lake: str, zones: str, database: str = _DEFAULT_VIEW_DATABASE
) -> DataFrame:
    """Rebuild gold with a new zone lookup and repoint the views to it."""
    new_gold = relabel_zones(Lake(spark, lake).gold, read_zones(spark, zones))
    new_gold.publish_views(_open_view_database(spark, lake, database))
    return new_gold.inventory()


def detail(
    spark: SparkSession, lake: str, layer: str, months: Sequence[Month] = ()
) -> DataFrame:
    """Report the location, files and size of monthly silver or gold partitions (default: all)."""
    table = _get_layer_table(spark, lake, layer)
    return describe_months(table, months or table.months())


def maintain(
    spark: SparkSession,
    lake: str,
    layer: str,
    months: Sequence[Month],
    file_mib: int = TARGET_FILE_BYTES // MIB,
    columns: Sequence[str] = TRIP_FILTER_COLUMNS,
) -> DataFrame:
    """Compact and cluster monthly silver or gold partitions, preserving all rows and keys."""
    return optimize_months(
        _get_layer_table(spark, lake, layer), months, file_mib * MIB, columns
    )


def replaced_files(spark: SparkSession, lake: str) -> DataFrame:
    """List files superseded by pipeline runs and maintenance. Nothing is deleted."""
    return Lake(spark, lake).replaced_files()


def _get_layer_table(spark: SparkSession, lake: str, layer: str) -> MonthlyTable:
    layers = Lake(spark, lake)
    return layers.silver if layer == "silver" else layers.gold.fact


def _open_view_database(spark: SparkSession, lake: str, database: str) -> Database:
    return Database.open(spark, database, f"{lake}/views")
