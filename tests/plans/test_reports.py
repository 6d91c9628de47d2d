"""Test reports on small synthetic inputs against hand-calculated values and row ordering."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starkiln.operators.scd import OPEN_END
from starkiln.plans.audits import keys, money
from starkiln.plans.customers import changes
from starkiln.plans.lake.gold import gold_trips
from starkiln.plans.ledger.lifecycle import time_travel_totals
from starkiln.plans.reports import deliveries, revenue, traffic, trips
from tests.feeds import ZONES, make_trip, write_feeds
from tests.helpers import row_multiset

MONDAY = datetime(2024, 1, 15, 8)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given trips and feeds and returns its rows in order."""

    def run_job(job, taxi_trips=(), **feeds):
        data_dir = write_feeds(
            tmp_path, {"taxi_trips": taxi_trips, "taxi_zones": ZONES, **feeds}
        )
        return [tuple(row) for row in job(spark, data_dir).collect()]

    return run_job


def make_order(order_id, total="10", minutes=30, at=MONDAY, **overrides):
    """Build a delivered order for customer 1, restaurant 1 and rider 1, with optional overrides."""
    return {
        **dict.fromkeys(("revision", "customer_id", "restaurant_id", "rider_id"), 1),
        "order_id": order_id,
        "ordered_at": at,
        "delivered_at": at + timedelta(minutes=minutes),
        "total_amount": total and Decimal(total),
        "delivery_fee": Decimal(2),
        "order_status": " Delivered",
        **overrides,
    }


def test_vendor_summary_is_sorted_by_total_fare(run):
    fares = [(1, 10.0), (1, 10.01), (2, 30.0), (6, 1.0), (None, 25.0), (2, -5.0)]
    assert run(
        trips.vendor_summary, [make_trip(vendorid=v, fare_amount=f) for v, f in fares]
    ) == [
        (2, 1, 30.0, 30.0, 2.0),
        (None, 1, 25.0, 25.0, 2.0),
        (1, 2, 20.01, 10.01, 2.0),
        (6, 1, 1.0, 1.0, 2.0),
    ]


def test_five_busiest_hours_break_ties_by_earlier_hour(run):
    hours = [23, 23, 23, 17, 17, 4, 4, 22, 9, 0]
    actual = run(
        trips.busiest_hours, [make_trip(MONDAY.replace(hour=hour)) for hour in hours]
    )
    assert actual == [
        (23, 3, 10.0),
        (4, 2, 10.0),
        (17, 2, 10.0),
        (0, 1, 10.0),
        (9, 1, 10.0),
    ]


def test_distance_buckets_include_upper_bound_and_sort_by_trip_count(run):
    miles = [1.0, 1.004, 1.005, 3.005, 10.0, 9.0, 4.0, 10.01, 11.0, 499.0]
    assert run(
        trips.trip_size_breakdown, [make_trip(trip_distance=m) for m in miles]
    ) == [
        ("Long (3-10 miles)", 4, 10.0),
        ("Very Long (10+ miles)", 3, 10.0),
        ("Short (0-1 mile)", 2, 10.0),
        ("Medium (1-3 miles)", 1, 10.0),
    ]


def test_vendor_revenue_groups_unknown_vendors_and_sorts_by_revenue(run):
    fares = [(1, 5.0), (6, 4.0), (None, 4.01), (2, 9.0)]
    assert run(
        revenue.revenue_by_vendor,
        [make_trip(vendorid=v, fare_amount=f) for v, f in fares],
    ) == [
        ("VeriFone Inc", 1, 9, 9),
        (None, 2, Decimal("8.01"), Decimal("4.01")),
        ("Creative Mobile Technologies", 1, 5, 5),
    ]


def test_pickup_zones_group_by_name_break_ties_by_name_and_paginate(run):
    fares = {1: 3.0, 2: 3.0, 3: 6.0, 4: 7.0, 5: 6.0, 999: 6.0}
    rows = [
        make_trip(pulocationid=zone, fare_amount=fare) for zone, fare in fares.items()
    ]
    expected = [
        ('Mill, "Old"', None, 1, 7),
        ("Harbour", "North", 2, 6),
        ("harbour ", "South", 1, 6),
        (None, "South", 1, 6),
        (None, None, 1, 6),
    ]

    def get_second_page(spark, data_dir):
        return revenue.rank_pickup_zones(gold_trips(spark, data_dir), top=2, skip=2)

    assert run(revenue.top_pickup_zones, rows) == expected
    assert run(get_second_page, rows) == expected[2:4]


def test_weekdays_sort_by_trip_count_and_exclude_dates_outside_calendar(run):
    day_offsets = [0, 2, 9, 6, 6, 13, 20, 4, 4, 4, 1000]
    actual = run(
        revenue.trips_by_weekday,
        [make_trip(MONDAY + timedelta(days)) for days in day_offsets],
    )
    assert actual == [
        ("Sunday", 4, 10),
        ("Friday", 3, 10),
        ("Wednesday", 2, 10),
        ("Monday", 1, 10),
    ]


def test_cube_distinguishes_null_dimensions_from_subtotals(run):
    actual = run(
        revenue.revenue_cube,
        [make_trip(), make_trip(vendorid=6, pulocationid=2, passenger_count=3)],
    )
    assert len(actual) == 8 * 2 + 8
    assert row_multiset([row for row in actual if row[0] in (11, 15)]) == row_multiset(
        [
            (11, None, "Creative Mobile Technologies", None, None, 1, 1, 10.0, 1),
            (11, None, None, None, None, 1, 3, 10.0, 1),
            (15, None, None, None, None, 2, 4, 20.0, 2),
        ]
    )


def test_seven_day_rolling_window_spans_month_boundary(run):
    rows = [
        make_trip(datetime(2024, 1, 28)),
        make_trip(datetime(2024, 2, 3), fare_amount=5.0),
    ]
    trend = {row[:2]: row[2:] for row in run(revenue.daily_zone_trend, rows)}
    assert len(trend) == len(ZONES) * (31 + 29)
    assert trend[1, date(2024, 2, 3)] == (1, 5, 15, 5, 0)
    assert trend[1, date(2024, 2, 4)] == (0, 0, 5, 5, 1)


def test_flow_shares_are_computed_per_borough_and_day_part(run):
    rows = [
        make_trip(),
        make_trip(seconds=1200),
        make_trip(seconds=1800),
        make_trip(dolocationid=2),
    ]
    assert row_multiset(
        run(
            traffic.borough_flows_by_day_part, [*rows, make_trip(datetime(2024, 1, 14))]
        )
    ) == row_multiset(
        [
            ("North", "South", False, "Morning Rush", 3, 30.0, 20.0, 6.0, 0.75),
            ("North", "North", False, "Morning Rush", 1, 10.0, 10.0, 12.0, 0.25),
            ("North", "South", True, "Late Night", 1, 10.0, 10.0, 12.0, 1.0),
        ]
    )


def test_concurrent_trips_are_counted_at_whole_minutes_across_midnight(run):
    base_time = datetime(2024, 1, 15, 23, 57)
    intervals = [(0, 300), (90, 60), (10, 20)]
    rows = [
        make_trip(base_time + timedelta(seconds=offset), seconds)
        for offset, seconds in intervals
    ]
    assert sorted(run(traffic.peak_trips_in_progress, rows)) == [
        ("North", date(2024, 1, 15), 2, 2359, 4),
        ("North", date(2024, 1, 16), 1, 0, 2),
    ]


def test_top_five_routes_per_borough_break_ties_by_lower_ids(run):
    routes = [(2, 1), (2, 2), (1, 999), (1, 5), (1, 1), (2, 3)]
    rows = [
        make_trip(pulocationid=pickup_id, dolocationid=dropoff_id)
        for pickup_id, dropoff_id in routes
    ]
    actual = sorted(
        run(
            traffic.top_routes_per_borough,
            [*rows, make_trip(seconds=60, pulocationid=2)],
        )
    )
    assert actual[0] == ("North", 1, 2, 3, "Harbour", "harbour ", 2, 20.0, 1.0)
    assert [row[1:4] for row in actual[1:]] == [
        (2, 1, 1),
        (3, 1, 5),
        (4, 1, 999),
        (5, 2, 1),
    ]


def test_refund_matches_at_most_one_charge(run):
    totals = [12.0, -12.0, -11.995, -3.0, 8.0, -0.004, math.nan]
    actual = run(
        money.refund_matching, [make_trip(total_amount=total) for total in totals]
    )
    assert sorted(row[5:] for row in actual) == [(3, 1, 0, 0, 1), (12, 2, 1, 1, 1)]


def test_raw_fares_equal_rejected_plus_valid_fares(run):
    rows = [
        make_trip(),
        make_trip(vendorid=6, fare_amount=2.0),
        make_trip(fare_amount=-3.0),
    ]
    rows += [
        make_trip(passenger_count=0, fare_amount=7.0),
        make_trip(fare_amount=math.inf),
    ]
    assert run(money.revenue_reconciliation, rows) == [
        (2024, 1, 1, 16, 7, -3, 12, 12, 2)
    ]


def test_fare_at_threshold_is_not_an_outlier(run):
    fares = [3.99, 4.0, *[10.0] * 4, *[12.0] * 4, 18.0, 18.01]
    undersized_group = [
        make_trip(ratecodeid=2, fare_amount=fare) for fare in [*[10.0] * 6, 99.0]
    ]
    actual = run(
        money.route_fare_outliers,
        [*(make_trip(fare_amount=f) for f in fares), *undersized_group],
    )
    assert sorted(row[5:] for row in actual) == [
        (3.99, 12, 10.0, 12.0, "low"),
        (18.01, 12, 10.0, 12.0, "high"),
    ]


def test_duplicates_are_counted_across_any_number_of_monthly_files(run):
    yearly_duplicates = [
        make_trip(file_year=year, total_amount=1.0) for year in range(1950, 2090)
    ]
    rows = [
        make_trip(),
        make_trip(),
        make_trip(file_month=2),
        make_trip(total_amount=-12.0),
        *yearly_duplicates,
    ]
    assert sorted(row[5:] for row in run(keys.duplicate_trip_report, rows)) == [
        (1.0, 140, 140, 195001),
        (12.0, 3, 2, 202401),
    ]


def test_cuisine_revenue_counts_delivered_orders_at_latest_revision(run):
    orders = [
        make_order(1),
        make_order(1),
        make_order(2, "10.01", minutes=1440, customer_id=2),
        make_order(3, None),
    ]
    orders += [
        make_order(4),
        make_order(4, revision=2, order_status="refunded"),
        make_order(5, restaurant_id=9),
    ]
    restaurants = [(1, 1, "Pot", "Soup", "Ash"), (1, 2, "Pot", " THAI ", "Ash")]
    job = deliveries.cuisine_revenue_by_month
    assert row_multiset(
        run(job, food_orders=orders, food_restaurants=restaurants)
    ) == row_multiset(
        [
            ("thai", 202401, 3, 2, Decimal("20.01"), 6, Decimal("10.01"), 1),
            (None, 202401, 1, 1, 10, 2, 10, 0),
        ]
    )


def test_top_three_restaurants_per_city_break_ties_by_lower_id(run):
    totals = {1: "10", 2: "20", 3: "50", 4: "20"}
    actual = run(
        deliveries.top_restaurants_per_city,
        food_orders=[
            make_order(n, total, restaurant_id=n) for n, total in totals.items()
        ],
        food_restaurants=[(n, 1, "Pot", None, "Ash") for n in totals],
    )
    assert sorted(actual) == [
        (2, "Ash", 2, "Pot", 1, 20, 0.2),
        (3, "Ash", 1, "Pot", 1, 50, 0.5),
        (4, "Ash", 3, "Pot", 1, 20, 0.2),
    ]


def test_rider_delivery_times_exclude_negative_durations(run):
    orders = [
        make_order(n, minutes=minutes) for n, minutes in enumerate([10, 20, 60, 61, -5])
    ]
    riders = [(1, 1, "Ada", None), (2, 1, "Bo", None)]
    assert sorted(
        run(deliveries.rider_delivery_times, food_orders=orders, food_riders=riders)
    ) == [
        (1, "Ada", 5, 4, 1200, 3660, 1),
        (2, "Bo", 0, 0, None, None, 0),
    ]


def test_cohort_retention_spans_year_boundary(run):
    december = datetime(2023, 12, 31)
    orders = [
        make_order(1, at=december),
        make_order(2, at=december, customer_id=2),
        make_order(3),
        make_order(4),
    ]
    orders += [
        make_order(5, customer_id=3),
        make_order(6, at=datetime(2001, 1, 1), customer_id=3),
    ]
    assert sorted(run(deliveries.customer_cohort_retention, food_orders=orders)) == [
        (202312, 0, 2, 2, 20, 2, 1.0),
        (202312, 1, 1, 2, 20, 2, 0.5),
        (202401, 0, 1, 1, 10, 1, 1.0),
    ]


def test_staged_customers_are_classified_by_change_type(run):
    load_date = date(2024, 4, 1)
    history = [
        (n, n, "Ada", "Ash", None, date.min, OPEN_END, n != 2) for n in (2, 3, 4, 5)
    ]
    updates = [
        (1, "Ada", "Ash"),
        (2, "Ada", "Ash"),
        (3, "Ada", "ash"),
        (4, "Bo", "Ash"),
    ]
    updates += [(5, "Ada", "Elm"), (5, "Ada", "Ash")]
    staging = [
        (10 + n, *update, None, None, load_date) for n, update in enumerate(updates)
    ]
    actual = run(
        changes.staging_change_classes,
        customer_history=history,
        customer_staging=staging,
    )
    assert sorted(actual) == [
        (1, 10, "new", 0, 1),
        (2, 11, "returning", 0, 1),
        (3, 12, "changed", 1, 1),
        (4, 13, "name_only", 0, 1),
        (5, 15, "unchanged", 0, 2),
    ]


def test_scd2_inserts_backdated_change_and_merges_matching_later_version(run):
    start_date, move_date, recorded_date, load_date = (
        date(year, 1, 1) for year in (2020, 2021, 2022, 2024)
    )
    history = [
        (1, 1, "Ada", "Ash", None, start_date, recorded_date, False),
        (2, 1, "Ada", "Elm", None, recorded_date, OPEN_END, True),
    ]
    staging = [
        (1, 1, "Adah", "Elm", None, move_date, load_date),
        (2, 1, "Ada", "Oak", None, None, load_date),
    ]
    actual = run(
        changes.scd2_backdated_changes,
        customer_history=history,
        customer_staging=staging,
    )
    assert sorted(actual) == [
        (1, start_date, move_date, False, "Ada", "Ash", None),
        (1, move_date, load_date, False, "Adah", "Elm", None),
        (1, load_date, OPEN_END, True, "Ada", "Oak", None),
    ]


def test_time_travel_returns_totals_for_each_ledger_version(run):
    row = {"trip_id": 1, "vendor_id": 1, "fare_amount": 10.0}
    resent_row = row | {"batch_no": 1, "fare_amount": 4.0, "payment_method": ""}
    ledger = [row, row | {"trip_id": 2, "fare_amount": math.nan}]
    assert sorted(
        run(time_travel_totals, trip_ledger=ledger, trip_appends=[resent_row] * 2)
    ) == [
        (0, 1, 9, 2, 2, 10.0, 0.0, None),
        (1, 1, 9, 2, 2, 11.0, 0.0, None),
        (2, 1, 11, 4, 2, 19.0, 0.0, 2),
        (3, 1, 11, 2, 2, 4.0, 0.0, 1),
        (4, 1, 11, 2, 2, 4.0, 0.0, 1),
    ]
