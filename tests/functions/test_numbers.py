import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkiln.functions.money import (
    mean_as_decimal,
    sum_money,
    total_as_decimal,
    total_as_double,
)
from starkiln.functions.numbers import divide_half_up, round_half_up, to_decimal
from starkiln.functions.predicates import rounded_between
from starkiln.sources.literal import literal_table

CENT = Decimal("0.01")

amounts = st.one_of(
    st.integers(-(10**11), 10**11).map(lambda thousandths: thousandths / 1000),
    st.floats(-600, 600),
)


def make_doubles_df(spark, values):
    return literal_table(spark, [(value,) for value in values], "x double")


def compute_sum_and_mean(df):
    """Return the sum as a decimal, the sum as a double, and the sum divided by the row count."""
    totals_df = df.agg(sum_money("x").alias("t"), F.count("*").alias("n"))
    columns = (
        total_as_decimal("t", 20),
        total_as_double("t"),
        mean_as_decimal("t", "n", 20),
    )
    return totals_df.select(*columns).first()


def as_written(value):
    return Decimal(repr(value)).quantize(CENT, ROUND_HALF_UP)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(amounts, min_size=50, max_size=200))
@example(
    [1.005, -1.005, 2.675, 0.004, 0.005, 499.995, 499.994999, 99999999.995, 21474836.48]
)
def test_doubles_round_by_their_decimal_representation(spark, values):
    result_df = make_doubles_df(spark, values).select(
        round_half_up("x"), to_decimal("x", 10, 2), rounded_between("x", 0, 500)
    )
    for value, (rounded, decimal, in_range) in zip(
        values, result_df.collect(), strict=True
    ):
        expected = as_written(value)
        assert rounded == float(expected)
        assert decimal == (expected if abs(expected) < 10**8 else None)
        assert in_range == (0 < expected < 500)


@pytest.mark.parametrize("value", [math.nan, math.inf, -math.inf, None])
def test_null_and_non_finite_values_cast_to_null_and_fail_range_check(spark, value):
    row = (
        make_doubles_df(spark, [value])
        .select(to_decimal("x", 10, 2), rounded_between("x", 0))
        .first()
    )
    assert row[0] is None
    assert not row[1]


def test_division_rounds_only_once(spark):
    pairs = [
        (5, 2),
        (-5, 2),
        (7, 3),
        (0, 4),
        (4_999_999, 10_000_000),
        (10**17 + 1, 2),
        (1, 0),
    ]
    result_df = literal_table(spark, pairs, "a bigint, b bigint").select(
        divide_half_up(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in result_df.collect()] == [
        3,
        -3,
        2,
        0,
        0,
        5 * 10**16 + 1,
        None,
    ]


@pytest.mark.parametrize("tasks", [1, 7])
def test_sum_money_is_exact_regardless_of_partitioning(spark, tasks):
    rng = random.Random(1)
    values = [rng.randrange(-(10**14), 10**15) / 100 for _ in range(300)] + [0.01] * 300
    expected_sum = sum(map(as_written, values))

    result = compute_sum_and_mean(
        make_doubles_df(spark, [*values, None, math.nan, math.inf]).repartition(tasks)
    )

    assert result[0] == expected_sum
    assert result[1] == float(expected_sum)
    assert abs(Fraction(result[2]) - Fraction(expected_sum) / 603) <= Fraction(1, 200)


def test_decimal_overflow_returns_null(spark):
    assert compute_sum_and_mean(make_doubles_df(spark, [1e300, 5.0])) == (
        None,
        1e300,
        None,
    )


def test_sum_of_only_nulls_is_zero(spark):
    assert compute_sum_and_mean(make_doubles_df(spark, [None])) == (0, 0, 0)
