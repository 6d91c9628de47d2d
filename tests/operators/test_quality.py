import math
from datetime import date

import pytest

from starkiln.operators import quality
from starkiln.operators.calendars import dim_date, dim_time
from starkiln.sources.literal import literal_table


@pytest.fixture
def report(spark):
    checks = [
        quality.check_min_rows("rows", 1),
        quality.check_positive("positive", "x"),
        quality.check_not_null("filled", "y"),
        quality.check_equals("nine", "y", 9),
        quality.check_time_order("ordered", "x", "y"),
        quality.check_accepted_values("known", "y", [0, 9]).report_only(),
    ]
    rows = [
        ("good", 1.0, 9.0),
        ("good", None, 9.0),
        ("bad", 0.0, None),
        ("bad", math.nan, 3.0),
    ]
    df = literal_table(spark, rows, "name string, x double, y double")
    expected_groups_df = literal_table(spark, [("absent",), ("good",)], "name string")
    return quality.run_quality_gate([(df, checks)], ["name"], expected_groups_df)


def test_quality_gate_reports_each_check_per_group(report):
    rows = report.collect()
    failures = [
        (r.name, r.check_name, r.observed, r.first_failure)
        for r in rows
        if not r.passed
    ]

    assert len(rows) == 3 * 6
    assert ("bad", 6, "known", 1, True, False) in rows
    assert sorted(failures) == [
        ("absent", "rows", 0, True),
        ("bad", "filled", 1, False),
        ("bad", "nine", 1, False),
        ("bad", "ordered", 1, False),
        ("bad", "positive", 1, True),
    ]


def test_enforce_quality_gate_raises_with_first_failed_check_and_count(report):
    assert quality.enforce_quality_gate(report.filter("name = 'good'")).count() == 6
    with pytest.raises(
        quality.QualityGateError, match="positive failed: observed 1, name bad"
    ):
        quality.enforce_quality_gate(report.filter("name != 'absent'"))


def test_dim_date_covers_every_day_in_range(spark):
    days = {row.date_key: row for row in dim_date(spark).collect()}

    assert len(days) == 1096
    leap_day = (
        date(2024, 2, 29),
        29,
        2,
        "February",
        "Q1",
        2024,
        "Thursday",
        False,
        False,
    )
    assert days[20240229][1:] == leap_day
    assert all(
        row.is_weekend == (row.full_date.weekday() >= 5) for row in days.values()
    )
    assert dim_date(spark, date(2024, 1, 5), date(2024, 1, 1)).count() == 0


def test_dim_time_labels_change_at_hour_boundaries(spark):
    minutes = dim_time(spark).orderBy("time_key").collect()
    period_starts = {row.time_of_day: row.time_key for row in reversed(minutes)}

    assert len(minutes) == 1440
    assert minutes[719:721] == [
        (1159, "11:59:00", 11, 59, "AM", "Late Morning"),
        (1200, "12:00:00", 12, 0, "PM", "Afternoon"),
    ]
    assert sorted(period_starts.values()) == [0, 500, 900, 1200, 1600, 2000]
