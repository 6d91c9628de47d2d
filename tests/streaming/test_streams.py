"""Stream results must be independent of input batching, ordering, restarts and replays."""

import os
import random
from contextlib import ExitStack
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starkiln.plans.lake.gold import LABELLED_COLUMNS
from starkiln.plans.lake.silver import SILVER_COLUMNS
from starkiln.sources.inputs import TRIP_COLUMNS, read_input
from starkiln.statements import load_statement
from starkiln.streaming import customers, orders, trips
from starkiln.streaming.final_hours import reconcile_row_counts, start_final_hours
from starkiln.streaming.runtime import StreamRun, read_feed_stream, await_queries
from tests.comparison import assert_same_table, run_sql
from tests.feeds import make_arrow_table, generate_edge_case_feeds, make_trip
from tests.helpers import row_multiset, unreadable


class StreamSourceDir:
    """A file source directory and the checkpoint of the stream that reads it."""

    def __init__(self, spark, folder: Path, feed):
        self.feed, self.folder = feed, folder / "inbox"
        self.folder.mkdir()
        self.rows = read_feed_stream(spark, str(self.folder), feed)
        self.run = StreamRun(
            str(folder / "checkpoint"), compact_every=3, state_partitions=2
        )

    def receive(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.feed, rows), self.folder / f"{file_index}.parquet"
        )

    def forget_commit(self, batch_id):
        """Simulate a crash after a batch is written but before its checkpoint commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            for commit_file in Path(self.run.checkpoint).glob(f"*/commits/{name}"):
                commit_file.unlink()

    def play_odd_feed(self, start_stream):
        """Stream the shuffled edge-case feed over three runs, replaying the second batch."""
        rows = generate_edge_case_feeds()[self.feed]
        random.Random(8).shuffle(rows)
        for batch_id in range(3):
            self.receive(rows[batch_id::3])
            queries = start_stream()
            await_queries(*(queries if isinstance(queries, list) else [queries]))
            if batch_id == 1:
                self.forget_commit(batch_id)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda feed: StreamSourceDir(spark, tmp_path, feed)


@pytest.fixture
def zones(spark, odd_dir):
    return read_input(spark, odd_dir, "taxi_zones")


@pytest.fixture
def assert_equals(odd_dir):
    return lambda df, statement_name: assert_same_table(
        df.toArrow(), run_sql(odd_dir, load_statement(statement_name))
    )


def test_writes_silver_and_gold_exactly_once(
    spark, tmp_path, inbox, zones, assert_equals
):
    source = inbox("taxi_trips")
    silver_path = f"{tmp_path}/silver"
    gold_path = f"{tmp_path}/gold"
    source.play_odd_feed(
        lambda: trips.start_lake_stream(
            source.rows, zones, silver_path, gold_path, source.run
        )
    )

    assert_equals(
        spark.read.parquet(silver_path).select(*SILVER_COLUMNS), "bronze_to_silver"
    )
    assert_equals(
        spark.read.parquet(gold_path).select(*LABELLED_COLUMNS), "labelled_trips"
    )


def test_deduplicates_across_restarts(inbox, new_table, assert_equals):
    source = inbox("taxi_trips")
    source.play_odd_feed(
        lambda: trips.start_dedupe(source.rows, new_table(), source.run)
    )
    assert_equals(new_table().read().select(*TRIP_COLUMNS), "stream_trip_dedupe")
    assert new_table().version().operation == "compact"


def test_dedupe_reads_only_days_in_batch(inbox, new_table):
    source, table = inbox("taxi_trips"), new_table()
    daily_trips = [make_trip(datetime(2024, 1, day)) for day in (1, 2, 3)]
    source.receive(daily_trips)
    await_queries(trips.start_dedupe(source.rows, table, source.run))

    source.receive([daily_trips[1], make_trip(datetime(2024, 1, 2, 9))])
    with unreadable(table, "pickup_day <> 20240102"):
        await_queries(trips.start_dedupe(source.rows, table, source.run))

    assert table.read().count() == 4


@pytest.mark.parametrize(
    ("start", "feed", "key", "names"),
    [
        (orders.start_order_upsert, "food_orders", "order_id", ["orders"]),
        (
            orders.start_overdue_watch,
            "food_orders",
            "order_id",
            ["milestones", "overdue"],
        ),
        (
            customers.start_customer_history,
            "customer_staging",
            "customer_id",
            ["days", "versions"],
        ),
    ],
)
def test_batch_of_adjacent_keys_reads_and_rewrites_only_matching_ranges(
    inbox, new_table, start, feed, key, names
):
    source = inbox(feed)
    tables = [*map(new_table, names)]
    noon = datetime(2024, 1, 1, 12)
    row = {
        "revision": 1,
        "order_status": "placed",
        "ordered_at": noon,
        "batch_date": noon.date(),
    }
    source.receive([row | {key: n, "change_id": n} for n in range(100)])
    await_queries(start(source.rows, *tables, source.run))

    source.receive([row | {key: n, "change_id": n} for n in range(97, 103)])
    with ExitStack() as stack:
        for table in tables:
            stack.enter_context(unreadable(table, f"{key} < 80"))
        await_queries(start(source.rows, *tables, source.run))

    for table in tables:
        assert table.read().count() == 103
        assert table.read_rewritten(table.version().number)[1].count() <= 20


def test_late_trips_update_hourly_revenue(inbox, zones, new_table, assert_equals):
    source = inbox("taxi_trips")
    source.play_odd_feed(
        lambda: trips.start_hourly_revenue(source.rows, zones, new_table(), source.run)
    )
    assert_equals(new_table().read(), "stream_hourly_zone_revenue")


def test_quality_monitor_does_not_double_count_rows(inbox, new_table, assert_equals):
    source = inbox("taxi_trips")
    source.play_odd_feed(
        lambda: trips.start_quality_monitor(source.rows, new_table(), source.run)
    )
    assert_equals(new_table().read(), "stream_quality_monitor")


def test_order_upsert_keeps_highest_revision(inbox, new_table, assert_equals):
    source = inbox("food_orders")
    source.play_odd_feed(
        lambda: orders.start_order_upsert(source.rows, new_table(), source.run)
    )
    assert_equals(new_table().read(), "stream_order_upsert")


def test_settled_orders_are_removed_from_overdue_table(inbox, new_table, assert_equals):
    source = inbox("food_orders")
    tables = (new_table("milestones"), new_table())
    source.play_odd_feed(
        lambda: orders.start_overdue_watch(source.rows, *tables, source.run)
    )

    assert_equals(new_table().read(), "stream_overdue_orders")
    assert (
        new_table().read(1).join(new_table().read(), "order_id", "left_anti").count()
        > 0
    )


def test_scd2_customer_history_handles_out_of_order_records(
    inbox, new_table, assert_equals
):
    source = inbox("customer_staging")
    tables = (new_table("records"), new_table())
    source.play_odd_feed(
        lambda: customers.start_customer_history(source.rows, *tables, source.run)
    )
    assert_equals(new_table().read(), "stream_scd2_customers")


def test_finalized_hours_are_immutable_and_no_rows_are_lost(
    inbox, new_table, monkeypatch
):
    source = inbox("taxi_trips")
    hours = new_table("hours")
    diverted = new_table("diverted")
    eight, ten, noon = (datetime(2024, 1, 15, hour) for hour in (8, 10, 12))

    def run_stream():
        await_queries(
            start_final_hours(
                source.rows, hours, diverted, source.run, timedelta(hours=2)
            )
        )

    february_file_trip = make_trip(ten, file_month=2)
    source.receive(
        [
            make_trip(eight),
            make_trip(noon),
            make_trip(datetime(2088, 1, 1), file_year=2024),
            february_file_trip,
        ]
    )
    run_stream()
    source.forget_commit(0)
    source.receive([make_trip(eight), make_trip(ten), make_trip(noon, fare_amount=0.0)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(hours, "overwrite", None)
        run_stream()
    run_stream()

    totals_df = hours.read().select("hour_start", "trips", "published_in")
    assert row_multiset(totals_df) == row_multiset(
        [(eight, 1, 0), (ten, 2, None), (noon, 1, None)]
    )
    reasons_df = diverted.read().select("reason")
    assert row_multiset(reasons_df) == row_multiset(
        [("wrong_clock",), ("late",), ("invalid",)]
    )


def test_backlog_hourly_counts_are_independent_of_micro_batch_size(
    spark, inbox, new_table
):
    source, results = inbox("taxi_trips"), []
    january_trips = [make_trip(datetime(2024, 1, day, 8)) for day in range(1, 32)]
    late_arrivals = [
        january_trips[0] | {"file_month": 2},
        january_trips[-1] | {"file_month": 2},
    ]
    too_old_trip = make_trip(datetime(2023, 12, 31), file_year=2024, file_month=2)
    for file_index, rows in enumerate(
        [*(january_trips[n::4] for n in range(4)), [*late_arrivals, too_old_trip]]
    ):
        source.receive(rows)
        os.utime(
            source.folder / f"{file_index}.parquet", (file_index + 1, file_index + 1)
        )

    for batch_bytes, num_batches in [(1 << 30, 1), (1, 5)]:
        hours = new_table(f"hours{num_batches}")
        diverted = new_table(f"diverted{num_batches}")
        rows = read_feed_stream(spark, str(source.folder), "taxi_trips", batch_bytes)
        run = StreamRun(f"{source.run.checkpoint}{num_batches}")
        await_queries(
            start_final_hours(rows, hours, diverted, run, max_months_behind=1)
        )
        assert hours.version().number == num_batches
        results.append(reconcile_row_counts(hours, diverted))

    assert row_multiset(results[0]) == row_multiset(results[1])
    trips_by_status = dict(results[1].groupBy("status").sum("trips").collect())
    assert trips_by_status == {"final": 28, "open": 4, "late": 1, "wrong_clock": 1}
