from datetime import datetime, timedelta

import pytest

from starkiln.functions import clock
from starkiln.functions.labels import (
    all_matching_labels,
    bucketize,
    decode,
    normalize_text,
)
from starkiln.sources.literal import literal_table

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS = [
    datetime(1582, 10, 10, 12, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    EPOCH,
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    # DST transitions in the session time zone: a nonexistent time, then an ambiguous one.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime.max,
]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (clock.epoch_seconds, lambda t: (t - EPOCH) // timedelta(seconds=1)),
        (clock.day_of, datetime.date),
        (clock.hour_of_day, lambda t: t.hour),
        (clock.hour_start, lambda t: t.replace(minute=0, second=0, microsecond=0)),
        (clock.next_whole_minute, lambda t: -((EPOCH - t) // timedelta(minutes=1))),
        (lambda t: clock.time_key(clock.minute_of_day(t)), lambda t: int(f"{t:%H%M}")),
        (lambda t: clock.date_key(clock.day_of(t)), lambda t: int(f"{t:%Y%m%d}")),
    ],
    ids=["seconds", "day", "hour", "hour_start", "next_minute", "time_key", "date_key"],
)
def test_wall_clock_functions_match_python_datetime(spark, function, expected):
    timestamps_df = literal_table(
        spark, [(t,) for t in [*TIMESTAMPS, None]], "t timestamp_ntz"
    )
    actual = (
        timestamps_df.repartition(2)
        .select("t", function("t").alias("result"))
        .toArrow()
    )
    for row in actual.to_pylist():
        assert row["result"] == (row["t"] and expected(row["t"]))


def test_bucketize_uses_inclusive_upper_bounds_and_default_for_null(spark):
    df = literal_table(spark, [(1.0,), (1.01,), (3.0,), (3.01,), (None,)], "x double")
    buckets_df = df.select(bucketize("x", {"short": 1, "medium": 3}, "long"))
    assert [row[0] for row in buckets_df.collect()] == [
        "short",
        "medium",
        "medium",
        "long",
        "long",
    ]


def test_decode_normalize_text_and_all_matching_labels(spark):
    df = literal_table(
        spark, [(1, " Thai "), (9, "  "), (None, None)], "code int, text string"
    )
    conditions = {"low": df.code < 5, "odd": df.code % 2 == 1}
    result_df = df.select(
        decode("code", {1: "one"}),
        normalize_text("text"),
        all_matching_labels(conditions),
    )
    assert result_df.collect() == [
        ("one", "thai", "low,odd"),
        (None, None, "odd"),
        (None, None, ""),
    ]
