"""Track food orders from a stream of revisions that may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.labels import first_matching_label, normalize_text
from starkiln.operators.dedupe import latest_per_key
from starkiln.operators.joins import lookup_join
from starkiln.sources.versioned import VersionedTable
from starkiln.streaming.runtime import StreamRun, await_queries, stream_input

DELIVERY_SLA = timedelta(minutes=60)

_PLACED = "placed"
_DELIVERED = "delivered"
_CANCELLED = "cancelled"


def start_order_upsert(
    feed: DataFrame, orders: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the highest revision of each order. Equal and lower revisions are ignored."""
    select_latest_revision = partial(
        latest_per_key, keys=["order_id"], order_by=["revision"]
    )
    return run.keep_reduced(feed, "order_id", orders, select_latest_revision)


def start_overdue_watch(
    feed: DataFrame,
    milestones: VersionedTable,
    overdue: VersionedTable,
    run: StreamRun,
    promised: timedelta = DELIVERY_SLA,
) -> StreamingQuery:
    """Maintain a table of orders that are still open or were delivered late.

    ``milestones`` stores every placed, delivered and cancelled event. Each new event causes its
    order to be re-evaluated, and removed from ``overdue`` if it is no longer open or late.
    """
    status = F.col("status")
    events_df = feed.select(
        "order_id",
        "revision",
        normalize_text("order_status").alias("status"),
        "restaurant_id",
        "ordered_at",
        "rider_id",
        "delivered_at",
    ).filter(
        status.isin(_DELIVERED, _CANCELLED)
        | ((status == _PLACED) & F.isnotnull("ordered_at"))
    )
    derive_overdue = partial(find_overdue, promised=promised)
    return run.keep_derived(
        events_df,
        "order_id",
        milestones,
        _deduplicate_milestones,
        overdue,
        derive_overdue,
    )


def find_overdue(
    milestones: DataFrame, promised: timedelta = DELIVERY_SLA
) -> DataFrame:
    """Return orders that are still open or were delivered late.

    Each order's first placed event is matched with the first delivery or cancellation after it.
    """
    is_placed = F.col("status") == _PLACED
    opening_event = F.min_by(
        F.struct("revision", "restaurant_id", "ordered_at"), "revision"
    )
    opening_events_df = (
        milestones.filter(is_placed)
        .groupBy("order_id")
        .agg(opening_event.alias("opening"))
    )

    is_closing_event = ~is_placed & (F.col("revision") > F.col("opening.revision"))
    closing_event = F.min_by(
        F.struct("status", "rider_id", "delivered_at"),
        F.when(is_closing_event, F.col("revision")),
    )
    exceeds_sla = F.col("closing.delivered_at") > F.col("opening.ordered_at") + F.lit(
        promised
    )
    outcomes = {
        "open": F.isnull("closing"),
        "late": (F.col("closing.status") == _DELIVERED) & exceeds_sla,
    }
    return (
        lookup_join(milestones, opening_events_df, "order_id", "inner")
        .groupBy("order_id", "opening")
        .agg(closing_event.alias("closing"))
        .select(
            "order_id",
            first_matching_label(outcomes).alias("outcome"),
            "opening.restaurant_id",
            "opening.ordered_at",
            "closing.rider_id",
            "closing.delivered_at",
        )
        .filter(F.isnotnull("outcome"))
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into an empty table, and return every order's latest state."""
    orders = VersionedTable.scratch(spark, "orders")
    feed_df = stream_input(spark, data_dir, "food_orders")
    await_queries(start_order_upsert(feed_df, orders, StreamRun.scratch(spark)))
    return orders.read()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed, and return the orders that were delivered late or are still open."""
    milestones, overdue = (
        VersionedTable.scratch(spark, name) for name in ("steps", "overdue")
    )
    feed_df = stream_input(spark, data_dir, "food_orders")
    await_queries(
        start_overdue_watch(feed_df, milestones, overdue, StreamRun.scratch(spark))
    )
    return overdue.read()


def _deduplicate_milestones(milestones: DataFrame) -> DataFrame:
    return milestones.distinct()
