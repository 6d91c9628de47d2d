"""Parse new versions of the zone lookup CSV and propagate their labels to gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.labels import first_matching_label
from starkiln.functions.predicates import any_of
from starkiln.operators.changes import changes_between
from starkiln.operators.joins import lookup_join, role_playing_join
from starkiln.operators.keys import number_rows
from starkiln.plans.lake.gold import (
    ROLES,
    ZONE_LABELS,
    GoldStarSchema,
    create_gold_tables,
    with_zone_labels,
)
from starkiln.plans.lake.silver import ROUTE, silver_trips
from starkiln.sources.csv_files import parse_line, read_lines
from starkiln.sources.inputs import read_input
from starkiln.sources.monthly import limit_months_per_task
from starkiln.sources.scratch import materialize

ZONE_COLUMNS = ("location_id", "borough", "zone_name", "service_zone")

_FILE_SCHEMA = "id_text string, borough string, zone_name string, service_zone string"
_VALID_ID = r"\A[0-9]{1,9}\z"


def read_zone_file(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a zone file into one row per line, with ``line_no`` and ``line_text``."""
    return number_rows(read_lines(spark, path, line_sep), ["place"], "line_no").drop(
        "place"
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line after the header into a row with a ``status``.

    A line is either 'loaded' or rejected as 'malformed', 'bad_id' or 'repeated_id'. Rejected lines
    have null zone columns and never fail the load.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    id_text = F.col("fields.id_text")
    records = (
        lines.filter((F.col("line_no") > header_line_no) & (F.trim("line_text") != ""))
        .select("line_no", parse_line("line_text", _FILE_SCHEMA).alias("fields"))
        .withColumn(
            "location_id", F.when(id_text.rlike(_VALID_ID), id_text.try_cast("long"))
        )
    )
    first_occurrences = records.groupBy("location_id").agg(
        F.min("line_no").alias("first_use")
    )
    rejection_rules = {
        "malformed": F.isnull("fields"),
        "bad_id": F.isnull("location_id"),
        "repeated_id": F.col("first_use") < F.col("line_no"),
    }
    validated = lookup_join(records, first_occurrences, "location_id").select(
        "line_no",
        first_matching_label(rejection_rules, "loaded").alias("status"),
        "location_id",
        "fields.*",
    )
    is_loaded = F.col("status") == "loaded"
    return validated.select(
        "line_no",
        "status",
        *(F.when(is_loaded, F.col(name)).alias(name) for name in ZONE_COLUMNS),
    )


def loaded_zones(parsed: DataFrame) -> DataFrame:
    """Build the zone lookup from the parsed lines with status 'loaded'."""
    return parsed.filter(F.col("status") == "loaded").select(*ZONE_COLUMNS)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup from CSV if the path ends in ``.csv``, otherwise from Parquet."""
    if path.endswith(".csv"):
        return materialize(loaded_zones(parse_zone_lines(read_zone_file(spark, path))))
    return spark.read.parquet(path).select(*ZONE_COLUMNS)


def compare_zone_lookups(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the zones that a new lookup inserts, deletes or updates, with affected trip counts."""
    endpoints = F.explode(F.create_map(F.lit(True), ROUTE[0], F.lit(False), ROUTE[1]))
    trip_counts = (
        trips.select(endpoints.alias("starts", "location_id"))
        .groupBy("location_id")
        .agg(
            F.count_if("starts").alias("pickups"),
            F.count_if(~F.col("starts")).alias("dropoffs"),
        )
    )
    changes = changes_between(old_zones, new_zones, "location_id")
    return changes.join(trip_counts, "location_id", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def relabel_zones(gold: GoldStarSchema, zones: DataFrame) -> GoldStarSchema:
    """Write the next gold version with a new zone lookup, preserving keys and all other columns.

    The old version is never modified and stays current until the new one is complete. Publish the
    returned version's views to switch SQL users over to it.
    """
    next_version = gold.successor()
    current_facts = limit_months_per_task(
        gold.fact.read(), gold.fact.partition_by, gold.fact.months()
    )
    relabeled_facts = with_zone_labels(current_facts, zones).select(*gold.fact.columns)
    next_version.store(relabeled_facts, zones, months=next_version.fact.months())
    next_version.mark_complete()
    return next_version


def flag_removed_zones(
    trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Add ``lost_zone``, true if the new lookup removes the trip's pickup or dropoff zone."""
    removed_zones = old_zones.join(new_zones, "location_id", "left_anti").select(
        "location_id", F.lit(True).alias("lost")
    )
    joined = role_playing_join(
        trips, removed_zones, "location_id", {r: f"{r}_location_id" for r in ROLES}
    )
    has_removed_zone = any_of(F.isnotnull(f"{role}_lost") for role in ROLES)
    return joined.select(*trips.columns, has_removed_zone.alias("lost_zone"))


def zone_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone file into typed rows, with a rejection reason for each invalid line."""
    return parse_zone_lines(read_input(spark, data_dir, "zone_file_lines"))


def zone_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the new zone file, for review before relabeling gold."""
    return compare_zone_lookups(
        read_input(spark, data_dir, "taxi_zones"),
        loaded_zones(zone_csv_load(spark, data_dir)),
        silver_trips(spark, data_dir),
    )


def gold_zone_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, relabel it with the new zone file, and return each trip's new labels."""
    old_gold = create_gold_tables(spark, data_dir)
    new_gold = relabel_zones(
        old_gold, materialize(loaded_zones(zone_csv_load(spark, data_dir)))
    )
    trips = flag_removed_zones(
        new_gold.fact.read(),
        old_gold.dimension("dim_location"),
        new_gold.dimension("dim_location"),
    )
    location_cols = (
        f"{role}_{suffix}" for role in ROLES for suffix in ("location_id", *ZONE_LABELS)
    )
    return trips.select("pickup_datetime", *location_cols, "fare_amount", "lost_zone")
