"""Hourly trip totals that are immutable once published.

A delivery can span many files arriving in any order, so it is considered complete only when a later
delivery begins. An hour is final once a complete delivery has a valid trip at least the allowed
lateness past the end of that hour. Spark's built-in watermark would silently drop late rows, and
one timestamp that is off by years would advance it past every real trip. Instead, the watermark is
stored in the table metadata, only plausible trips advance it, and all excluded rows are written to
a quarantine table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.clock import (
    day_of,
    epoch_seconds,
    hour_start,
    month_number,
    month_number_of,
)
from starkiln.functions.labels import first_matching_label
from starkiln.functions.money import add_totals, sum_money, total_as_double
from starkiln.functions.predicates import all_of, is_false_or_null
from starkiln.operators.cleaning import round_measures
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.plans.lake.rules import PICKUP, validity_rules
from starkiln.sources.inputs import DELIVERY
from starkiln.sources.literal import as_schema, literal_table
from starkiln.sources.scratch import cached
from starkiln.sources.versioned import VersionedTable
from starkiln.streaming.runtime import StreamRun, await_queries, stream_input

ALLOWED_LATENESS = timedelta(days=2)
MAX_MONTHS_BEHIND = 3

_HOURS_SCHEMA = (
    "hour_start timestamp_ntz, trips bigint, fares struct<blocks: double, cents: bigint>,"
    " published_in bigint"
)

# _LINE is the key of the watermark, in epoch seconds. Hours ending at or before it are final.
_LAST_BATCH = "last_batch"
_LINE = "line"
_NEWEST = "newest_pickups"


def start_final_hours(
    raw_df: DataFrame,
    hourly_table: VersionedTable,
    quarantine_table: VersionedTable,
    run: StreamRun,
    lateness: timedelta = ALLOWED_LATENESS,
    max_months_behind: int = MAX_MONTHS_BEHIND,
) -> StreamingQuery:
    """Aggregate valid trips into ``hourly_table`` and write all other rows to ``quarantine_table``.

    ``published_in`` is null while an hour is open, then the ID of the micro-batch that finalized it.
    A quarantined row's ``reason`` is 'invalid', 'late' or 'wrong_clock' (a pickup after its
    delivery month, or more than ``max_months_behind`` months before it).

    Each row is checked only against the watermark set by earlier deliveries. As long as deliveries
    arrive in order, the result does not depend on micro-batch boundaries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = hourly_table.version().progress
        if batch_id <= progress.get(_LAST_BATCH, -1):
            return
        flagged_df = batch_df.withColumn("reason", _reject_reason(max_months_behind))
        with cached(
            _aggregate_hourly_totals(flagged_df.filter(F.isnull("reason")), *DELIVERY)
        ) as batch_totals_df:
            watermarks_df, new_progress = _compute_watermarks(
                batch_totals_df, progress, lateness
            )
            # Quarantine first: the hourly commit advances the watermark, and a replay needs the old one.
            if batch_id > quarantine_table.version().progress.get(_LAST_BATCH, -1):
                quarantine_table.append(
                    _select_diverted_rows(flagged_df, watermarks_df),
                    progress={_LAST_BATCH: batch_id},
                )
            on_time_df = lookup_join(batch_totals_df, watermarks_df, DELIVERY).filter(
                is_false_or_null(_is_final(F.col(_LINE)))
            )
            totals_df = _merge_hourly_totals(
                hourly_table.read(), on_time_df, new_progress[_LINE], batch_id
            )
            hourly_table.overwrite(totals_df, {_LAST_BATCH: batch_id, **new_progress})

    hourly_table.ensure(as_schema(_HOURS_SCHEMA))
    quarantine_table.ensure(raw_df.withColumn("reason", F.lit("")).schema)
    return run.for_each_batch(raw_df, process_batch, quarantine_table)


def reconcile_row_counts(
    hourly_table: VersionedTable, quarantine_table: VersionedTable
) -> DataFrame:
    """Return trip counts and revenue per hour and ``status``, covering every streamed row.

    The status is 'final' or 'open' for accepted trips, and the quarantine reason otherwise.
    """
    status = F.when(F.isnull("published_in"), "open").otherwise("final")
    quarantine_totals_df = _aggregate_hourly_totals(
        quarantine_table.read().withColumnRenamed("reason", "status"), "status"
    )
    return union_by_name(
        [hourly_table.read().withColumn("status", status), quarantine_totals_df]
    ).select("hour_start", "status", "trips", total_as_double("fares").alias("revenue"))


def stream_final_hours_and_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips and return hourly totals for both accepted and quarantined rows."""
    hourly_table, quarantine_table = (
        VersionedTable.scratch(spark, label) for label in ("hours", "diverted")
    )
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    await_queries(
        start_final_hours(
            raw_df, hourly_table, quarantine_table, StreamRun.scratch(spark)
        )
    )
    return reconcile_row_counts(hourly_table, quarantine_table)


def _reject_reason(max_months_behind: int) -> Column:
    months_behind = month_number(*DELIVERY) - month_number_of(day_of(PICKUP))
    return first_matching_label(
        {
            "wrong_clock": is_false_or_null(
                months_behind.between(0, max_months_behind)
            ),
            "invalid": is_false_or_null(all_of(validity_rules().values())),
        }
    )


def _aggregate_hourly_totals(raw_df: DataFrame, *group_columns: str) -> DataFrame:
    return (
        round_measures(raw_df, ["fare_amount"])
        .groupBy(hour_start(PICKUP).alias("hour_start"), *group_columns)
        .agg(
            F.count("*").alias("trips"),
            sum_money("fare_amount").alias("fares"),
            F.max(epoch_seconds(PICKUP)).alias("newest"),
        )
    )


def _compute_watermarks(
    batch_totals_df: DataFrame, progress: dict, lateness: timedelta
) -> tuple[DataFrame, dict]:
    """Return the watermark applied to each delivery, and updated progress holding the last one."""
    max_pickups = [
        *progress.get(_NEWEST, []),
        *batch_totals_df.groupBy(*DELIVERY).max("newest").collect(),
    ]
    latest_by_delivery = {
        (year, month): pickup for year, month, pickup in sorted(map(tuple, max_pickups))
    }
    watermark_rows = []
    watermark = progress.get(_LINE)
    for delivery, pickup in latest_by_delivery.items():
        watermark_rows.append((*delivery, watermark))
        candidate = pickup - int(lateness.total_seconds())
        watermark = candidate if watermark is None else max(watermark, candidate)
    schema = f"file_year int, file_month int, {_LINE} bigint"
    return literal_table(batch_totals_df.sparkSession, watermark_rows, schema), {
        _LINE: watermark_rows[-1][-1] if watermark_rows else None,
        _NEWEST: [
            [*delivery, pickup] for delivery, pickup in latest_by_delivery.items()
        ],
    }


def _is_final(watermark: Column, time_column: str = "hour_start") -> Column:
    return F.floor(epoch_seconds(time_column) / 3600) < F.floor(watermark / 3600)


def _select_diverted_rows(flagged_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", F.when(_is_final(F.col(_LINE), PICKUP), "late"))
    classified_df = lookup_join(flagged_df, watermarks_df, DELIVERY).withColumn(
        "reason", reason
    )
    return classified_df.filter(F.isnotnull("reason")).drop(_LINE)


def _merge_hourly_totals(
    existing_df: DataFrame, new_df: DataFrame, watermark: int | None, batch_id: int
) -> DataFrame:
    batch_id_if_final = F.when(_is_final(F.lit(watermark).cast("long")), batch_id)
    return (
        union_by_name([existing_df, new_df])
        .groupBy("hour_start")
        .agg(
            F.sum("trips").alias("trips"),
            add_totals("fares").alias("fares"),
            F.coalesce(F.max("published_in"), batch_id_if_final).alias("published_in"),
        )
    )
