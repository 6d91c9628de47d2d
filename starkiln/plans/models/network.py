"""Graph models of the taxi zones. Trips are first aggregated to one edge per zone pair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.numbers import to_hundredths
from starkiln.operators.graph import all_pairs_shortest_paths, page_rank
from starkiln.operators.joins import lookup_join
from starkiln.operators.quantiles import MEDIAN, exact_quantiles
from starkiln.plans.lake.silver import ROUTE, silver_trips
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import materialize

_EDGE_COLUMNS = ["source", "target"]


def rank_zones(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickup count, dropoff count and trip-weighted PageRank ``score``."""
    edges = materialize(
        _trips_between_known_zones(silver, zones)
        .groupBy(*_EDGE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    scores = page_rank(zones.select(F.col("location_id").alias("node")), edges)
    for endpoint, count_col in zip(_EDGE_COLUMNS, ("trips_out", "trips_in")):
        trip_counts = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        scores = scores.join(trip_counts, "node", "left").fillna({count_col: 0})
    return scores.select(
        F.col("node").alias("location_id"), "trips_out", "trips_in", "score"
    )


def find_fastest_paths(
    silver: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest travel times over routes with at least ``min_trips`` trips.

    The edge cost is the route's median duration. ``direct_mins`` is the cost of the direct route,
    or null if there is none.
    """
    trips = _trips_between_known_zones(silver, zones)
    edges = materialize(
        exact_quantiles(trips, _EDGE_COLUMNS, "trip_duration_mins", {"median": MEDIAN})
        .filter(F.col("value_count") >= min_trips)
        .select(*_EDGE_COLUMNS, to_hundredths("median").cast("long").alias("cost"))
    )
    paths = all_pairs_shortest_paths(edges).join(
        edges.withColumnRenamed("cost", "direct"), _EDGE_COLUMNS, "left"
    )
    return paths.select(
        F.col("source").alias("from_location_id"),
        F.col("target").alias("to_location_id"),
        _as_minutes("cost").alias("best_mins"),
        "legs",
        _as_minutes("direct").alias("direct_mins"),
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the zones by PageRank over the passenger flow graph."""
    return rank_zones(
        silver_trips(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time table from shortest paths over observed routes."""
    return find_fastest_paths(
        silver_trips(spark, data_dir), read_input(spark, data_dir, "taxi_zones")
    )


def _trips_between_known_zones(silver: DataFrame, zones: DataFrame) -> DataFrame:
    matched = trips = silver.withColumnsRenamed(dict(zip(ROUTE, _EDGE_COLUMNS)))
    for endpoint in _EDGE_COLUMNS:
        zone_ids = zones.select(F.col("location_id").alias(endpoint))
        matched = lookup_join(matched, zone_ids, endpoint, "inner", keys_like=trips)
    return matched


def _as_minutes(cost_col: str) -> Column:
    return (F.col(cost_col).cast("decimal(10,0)") / 100).cast("decimal(10,2)")
