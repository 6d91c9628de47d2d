"""Streaming jobs that clean, deduplicate, aggregate and monitor incoming trips.

None of these jobs sets a watermark: trips arrive up to a month late and some timestamps are off by
years, so any watermark would drop valid rows. See ``final_hours`` for the job that applies one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.clock import date_key, day_of, hour_start
from starkiln.functions.money import sum_money, total_as_double
from starkiln.functions.predicates import all_of, is_false_or_null
from starkiln.operators.profile import match_counts
from starkiln.operators.table_writes import append_new_rows
from starkiln.plans.lake.gates import GateThresholds
from starkiln.plans.lake.gold import LABELLED_TYPES, label_trips, with_zone_labels
from starkiln.plans.lake.rules import PICKUP, cleaning_rules
from starkiln.plans.lake.silver import PICKUP_MONTH, clean_trips
from starkiln.session import split_codegen, enable_concurrent_writers
from starkiln.sources.inputs import DELIVERY, TRIP_COLUMNS, read_input
from starkiln.sources.schema import column_list
from starkiln.sources.scratch import scratch_folder
from starkiln.sources.versioned import VersionedTable
from starkiln.streaming.runtime import StreamRun, await_queries, stream_input

_MONITORED_RULES = ("fare", "total", "distance", "passengers", "duration", "period")


def start_lake_stream(
    raw_df: DataFrame,
    zones_df: DataFrame,
    silver_path: str,
    gold_path: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Append incoming trips to the silver and gold layers with exactly-once semantics.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those.
    """
    enable_concurrent_writers(raw_df.sparkSession)
    silver_df = clean_trips(raw_df)
    gold_df = label_trips(split_codegen(silver_df), zones_df)
    layers = {"silver": (silver_df, silver_path), "gold": (gold_df, gold_path)}
    return [
        run.writer(df, name).partitionBy(*PICKUP_MONTH).start(path, format="parquet")
        for name, (df, path) in layers.items()
    ]


def start_dedupe(
    raw_df: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated raw trips to a table, no matter how late a duplicate arrives.

    ``dropDuplicates`` would keep every trip in the state store and shuffle all copies of a trip to
    one task. Instead, the target table serves as the state. It is partitioned by ``pickup_day``
    (YYYYMMDD or 0) and stores a hash of each trip in ``digest``. A micro-batch reads the hashes for
    its own pickup days and compares full rows only where a hash matches.
    """
    pickup_day = F.coalesce(date_key(day_of(PICKUP)), F.lit(0)).alias("pickup_day")
    trips_df = raw_df.select(
        *TRIP_COLUMNS, F.xxhash64(*TRIP_COLUMNS).alias("digest"), pickup_day
    )
    table.ensure(trips_df.schema, partition_by=["pickup_day"])
    return run.for_each_batch(
        trips_df, lambda batch_df, _: append_new_rows(table, batch_df, "digest"), table
    )


def start_hourly_revenue(
    raw_df: DataFrame, zones_df: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain trip counts and revenue per pickup zone and hour, with one state row per group."""
    group_keys = ["hour_start", "pickup_location_id"]
    totals_df = (
        clean_trips(raw_df)
        .withColumn("hour_start", hour_start("pickup_datetime"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            sum_money("fare_amount").alias("revenue"),
            F.max("fare_amount").alias("max_fare"),
        )
        .withColumn("revenue", total_as_double("revenue"))
    )
    summary_df = with_zone_labels(totals_df, zones_df, roles=["pickup"]).select(
        *group_keys, "pickup_zone", "trips", "passengers", "revenue", "max_fare"
    )
    return run.keep_summary(summary_df, table, group_keys)


def start_quality_monitor(
    raw_df: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    max_reject_rate: float = 0.1,
    thresholds: GateThresholds = GateThresholds(),
) -> StreamingQuery:
    """Maintain rejected row counts per delivery and vendor.

    ``alert`` is set when the reject rate exceeds ``max_reject_rate`` or the vendor is not accepted.
    """
    rules = cleaning_rules()
    failure_conditions = {
        "rows_rejected": is_false_or_null(all_of(rules.values())),
        **{f"bad_{name}": is_false_or_null(rules[name]) for name in _MONITORED_RULES},
    }
    reject_rate = F.col("rows_rejected") / F.col("rows_seen")
    is_unknown_vendor = is_false_or_null(
        F.col("vendor_id").isin(list(thresholds.accepted_vendors))
    )
    summary_df = (
        raw_df.groupBy(*DELIVERY, F.col("vendorid").alias("vendor_id"))
        .agg(F.count("*").alias("rows_seen"), *match_counts(failure_conditions))
        .withColumns(
            {
                "reject_rate": reject_rate,
                "alert": (reject_rate > max_reject_rate) | is_unknown_vendor,
            }
        )
    )
    return run.keep_summary(summary_df, table, [*DELIVERY, "vendor_id"])


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips into the silver and gold layers, and read back the gold layer."""
    silver_path = scratch_folder(spark, "silver")
    gold_path = scratch_folder(spark, "gold")
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    zones_df = read_input(spark, data_dir, "taxi_zones")
    await_queries(
        *start_lake_stream(
            raw_df, zones_df, silver_path, gold_path, StreamRun.scratch(spark)
        )
    )
    return (
        spark.read.schema(column_list(LABELLED_TYPES))
        .parquet(gold_path)
        .select(*LABELLED_TYPES)
    )


def stream_trip_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw trips through deduplication, and return the stored records."""
    table = VersionedTable.scratch(spark, "trips")
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    await_queries(start_dedupe(raw_df, table, StreamRun.scratch(spark)))
    return table.read().select(*TRIP_COLUMNS)


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips, and return the revenue summary per pickup zone and hour."""
    table = VersionedTable.scratch(spark, "hourly")
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    zones_df = read_input(spark, data_dir, "taxi_zones")
    await_queries(
        start_hourly_revenue(raw_df, zones_df, table, StreamRun.scratch(spark))
    )
    return table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips through the data quality monitor, and return its counts and alerts."""
    table = VersionedTable.scratch(spark, "quality")
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    await_queries(start_quality_monitor(raw_df, table, StreamRun.scratch(spark)))
    return table.read()
