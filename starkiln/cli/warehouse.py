"""Load the star schemas and export them to an SQL database."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.errors import JobError
from starkiln.plans.lake.run import Lake
from starkiln.plans.lake.zones import read_zone_file, read_zones
from starkiln.plans.warehouse.delivery_star import (
    read_member_feeds,
    refresh_delivery_star,
)
from starkiln.plans.warehouse.dimensions import refresh_dimensions
from starkiln.plans.warehouse.export import confirm_keys, export_stars
from starkiln.plans.warehouse.schemas import STARS
from starkiln.plans.warehouse.taxi_star import refresh_taxi_star
from starkiln.sources.catalog import Database
from starkiln.sources.files import exists
from starkiln.sources.inputs import read_input
from starkiln.sources.jdbc import SETTINGS_PREFIX, SqlDatabase


def dimensions(
    spark: SparkSession, database: str, location: str, zone_file: str
) -> None:
    """Refresh the location, date and time dimensions."""
    refresh_dimensions(
        Database.open(spark, database, location), read_zone_file(spark, zone_file)
    )


def taxi_star(
    spark: SparkSession, database: str, location: str, lake: str, zones: str
) -> None:
    """Reload the taxi star schema from the lake's silver table."""
    silver_df = Lake(spark, lake).silver.read()
    refresh_taxi_star(
        Database.open(spark, database, location), silver_df, read_zones(spark, zones)
    )


def delivery_star(
    spark: SparkSession, database: str, location: str, feeds: str
) -> None:
    """Reload the food-delivery star schema from its four feeds."""
    orders_df = read_input(spark, feeds, "food_orders")
    dimension_feeds = read_member_feeds(spark, feeds)
    refresh_delivery_star(
        Database.open(spark, database, location), orders_df, dimension_feeds
    )


def export(
    spark: SparkSession, database: str, location: str, star: str = "taxi"
) -> DataFrame:
    """Export a star schema and its keys to the SQL database configured by spark.starkiln.jdbc.*."""
    if (target_db := SqlDatabase.configured(spark)) is None:
        raise JobError(f"set {SETTINGS_PREFIX}url to the database to export to")
    if not exists(spark, f"{location}/{STARS[star].fact.name}"):
        raise JobError(f"{location} holds no {star} star")
    source_db = Database.open(spark, database, location)
    for spec in STARS[star].tables:
        source_db.ensure_table(spec)
    export_stars({star: source_db}, target_db)
    return confirm_keys(target_db, star)


def replaced_files(spark: SparkSession, database: str, location: str) -> DataFrame:
    """List files superseded by reloads. Nothing is deleted."""
    return Database.open(spark, database, location).replaced_files()
