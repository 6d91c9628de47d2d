"""Gold layer: a denormalized trip fact table, six dimensions and SQL views."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.labels import decode
from starkiln.operators.calendars import code_table, dim_date, dim_time
from starkiln.operators.joins import role_playing_join
from starkiln.operators.keys import monthly_surrogate_key
from starkiln.operators.profile import table_inventory
from starkiln.plans.lake.bronze import delivered_months
from starkiln.plans.lake.silver import (
    PICKUP_MONTH,
    SILVER_COLUMNS,
    silver_trips,
    stored_silver,
)
from starkiln.session import run_concurrently, split_codegen
from starkiln.sources.catalog import Database
from starkiln.sources.files import exists, write_text_atomically, write_parquet
from starkiln.sources.inputs import read_input
from starkiln.sources.monthly import Month, MonthlyTable, limit_months_per_task
from starkiln.sources.scratch import scratch_folder
from starkiln.sources.swaps import complete_pending_swaps, staging_folder, swap_in

log = logging.getLogger(__name__)

# Gold-layer labels for the vendor, payment and rate codes.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
RATE_NAMES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}

# Each code dimension's labels, code column and label column.
CODE_LOOKUPS = {
    "dim_vendor": (VENDOR_NAMES, "vendor_id", "vendor_name"),
    "dim_payment": (PAYMENT_NAMES, "payment_type", "payment_name"),
    "dim_rate": (RATE_NAMES, "rate_code_id", "rate_name"),
}
DIMENSIONS = (*CODE_LOOKUPS, "dim_location", "dim_date", "dim_time")
FACT = "fact_taxi_trips_enriched"
FACT_VIEW = "vw_fact_taxi_trips"
DIMENSION_VIEWS = {f"vw_{name}": name for name in DIMENSIONS}

ROLES = ("pickup", "dropoff")
ZONE_LABELS = ("borough", "zone", "service_zone")

FACT_KEY = "trip_surrogate_key"
LABELLED_COLUMNS = (
    "vendor_id",
    "vendor_name",
    *(f"{role}_{suffix}" for role in ROLES for suffix in ("location_id", *ZONE_LABELS)),
    "rate_code_id",
    "rate_name",
    "payment_type",
    "payment_name",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    *PICKUP_MONTH,
    "trip_duration_mins",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
LABELLED_TYPES = {name: SILVER_COLUMNS.get(name, "string") for name in LABELLED_COLUMNS}

_PUBLISHED = "_PUBLISHED"


def with_zone_labels(
    trips: DataFrame, zones: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add or replace each role's borough, zone and service zone. Unknown zones get null labels."""
    labels = zones.withColumnRenamed("zone_name", "zone").select(
        "location_id", *ZONE_LABELS
    )
    unlabelled = trips.drop(
        *(f"{role}_{label}" for role in roles for label in ZONE_LABELS)
    )
    foreign_keys = {role: f"{role}_location_id" for role in roles}
    return role_playing_join(unlabelled, labels, "location_id", foreign_keys)


def with_code_labels(trips: DataFrame) -> DataFrame:
    """Add the vendor, payment and rate names. Unknown codes map to null."""
    return trips.withColumns(
        {
            label_col: decode(code_col, names)
            for names, code_col, label_col in CODE_LOOKUPS.values()
        }
    )


def label_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich batch or streaming silver trips with labels, without assigning surrogate keys."""
    return with_code_labels(with_zone_labels(silver, zones)).select(*LABELLED_COLUMNS)


def build_dimensions(zones: DataFrame) -> dict[str, DataFrame]:
    """Build the six gold dimensions, keyed by table name."""
    spark = zones.sparkSession
    return {
        **{name: code_table(spark, *lookup) for name, lookup in CODE_LOOKUPS.items()},
        "dim_location": zones.select(
            "location_id", "borough", "zone_name", "service_zone"
        ),
        "dim_date": dim_date(spark),
        "dim_time": dim_time(spark),
    }


@dataclass(frozen=True)
class GoldStarSchema:
    """The gold fact table and its six dimensions, stored under ``root``.

    Monthly partitions are loaded in place. A full rebuild is written as a new version (*edition*)
    in its own directory, and becomes current only once it is marked complete.
    """

    spark: SparkSession
    root: str
    edition: int = 0

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Self:
        """Return the latest complete edition, finishing any pending directory swaps."""
        star = cls(spark, root)
        while exists(spark, star.successor().path(_PUBLISHED)):
            star = star.successor()
        complete_pending_swaps(spark, star.folder)
        return star

    def successor(self) -> Self:
        """Return a handle to the next edition."""
        return type(self)(self.spark, self.root, self.edition + 1)

    def mark_complete(self) -> None:
        """Write the marker file that makes this edition current."""
        write_text_atomically(self.spark, self.path(_PUBLISHED), "")

    @property
    def folder(self) -> str:
        """The directory of this edition."""
        return f"{self.root}/edition-{self.edition}"

    def path(self, name: str) -> str:
        """Return the path of a table or marker file in this edition."""
        return f"{self.folder}/{name}"

    @property
    def fact(self) -> MonthlyTable:
        """The trip fact table, partitioned by pickup year and month."""
        columns = {FACT_KEY: "bigint", **LABELLED_TYPES}
        return MonthlyTable(self.spark, self.path(FACT), PICKUP_MONTH, columns)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table by name."""
        return self.spark.read.parquet(self.path(name))

    def load(
        self, silver: DataFrame, zones: DataFrame, months: Iterable[Month] = ()
    ) -> None:
        """Add labels and surrogate keys to silver trips, and write them with ``store``.

        The trips are not shuffled. Passing their ``months`` also avoids a sort, regardless of how
        many years they span.
        """
        surrogate_key = monthly_surrogate_key(*PICKUP_MONTH).alias(FACT_KEY)
        months = list(months)
        trips = split_codegen(limit_months_per_task(silver, PICKUP_MONTH, months))
        self.store(label_trips(trips, zones).select(surrogate_key, "*"), zones, months)

    def store(
        self, facts: DataFrame, zones: DataFrame, months: Iterable[Month] = ()
    ) -> None:
        """Overwrite the affected fact partitions. Replace dimensions once all writes succeed."""
        staging_dir = staging_folder(self.spark, self.folder)
        write_tasks = [partial(self.fact.replace, facts, months)] + [
            partial(write_parquet, df, f"{staging_dir}/{name}")
            for name, df in build_dimensions(zones).items()
        ]
        run_concurrently(self.spark, write_tasks)
        self._adopt_dimensions(staging_dir)

    def promote(self, staged: Self, months: Iterable[Month]) -> None:
        """Swap in the dimensions and the given fact partitions from a staged star schema."""
        self._adopt_dimensions(staged.folder)
        for month in months:
            self.fact.adopt(month, staged.fact.folder(month))

    def inventory(self) -> DataFrame:
        """Return row and column counts for the seven stored tables, plus a total."""
        dimensions = run_concurrently(
            self.spark, (partial(self.dimension, n) for n in DIMENSIONS)
        )
        return table_inventory(
            {FACT: self.fact.read(), **dict(zip(DIMENSIONS, dimensions))}
        )

    def preview(self, num_rows: int = 10) -> DataFrame:
        """Return up to ``num_rows`` arbitrary fact rows, read directly from the table path."""
        return self.fact.read().limit(num_rows)

    def publish_views(self, database: Database) -> list[str]:
        """Create or replace a view for each table in this edition, and return the view names."""
        views = {
            FACT_VIEW: (self.fact.path, list(self.fact.columns)),
            **{view: (self.path(name), []) for view, name in DIMENSION_VIEWS.items()},
        }
        view_tasks = (
            partial(database.replace_view, view, *spec) for view, spec in views.items()
        )
        run_concurrently(self.spark, view_tasks)
        return list(views)

    def _adopt_dimensions(self, staging_dir: str) -> None:
        for name in DIMENSIONS:
            swap_in(self.spark, f"{staging_dir}/{name}", self.folder, name)


def gold_trips(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Compute labelled trips from ``data_dir`` without persisting them.

    Spark cannot prune an unused join, so pass only the zone ``roles`` that are needed.
    """
    trips = silver_trips(spark, data_dir)
    if roles:
        trips = with_zone_labels(
            trips, read_input(spark, data_dir, "taxi_zones"), roles
        )
    return with_code_labels(trips)


def create_gold_tables(
    spark: SparkSession, data_dir: str, silver: DataFrame | None = None
) -> GoldStarSchema:
    """Create the gold tables in scratch storage from ``data_dir``, using ``silver`` if provided."""
    star = GoldStarSchema(spark, scratch_folder(spark, "gold"))
    trips = silver_trips(spark, data_dir) if silver is None else silver
    months = delivered_months(read_input(spark, data_dir, "taxi_trips"))
    star.load(trips, read_input(spark, data_dir, "taxi_zones"), months)
    return star


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold star schema from stored silver and read the fact table back."""
    star = create_gold_tables(spark, data_dir, stored_silver(spark, data_dir).read())
    log.info("Built %s: %s", star.root, star.inventory().collect())
    return star.fact.read()


def gold_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold star schema and return row and column counts for its stored tables."""
    return create_gold_tables(spark, data_dir).inventory()


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables as views and return each view's row and column counts."""
    star = create_gold_tables(spark, data_dir)
    database = Database.scratch(spark, "gold")
    views = star.publish_views(database)
    log.info(
        "Published %s in %s; some facts: %s",
        views,
        database.name,
        star.preview().collect(),
    )
    view_dfs = run_concurrently(
        spark, (partial(database.table, view) for view in views)
    )
    return table_inventory(dict(zip(views, view_dfs))).select(
        F.col("table_name").alias("view_name"), "row_count", "column_count"
    )
