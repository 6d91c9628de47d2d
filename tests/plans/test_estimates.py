import math

import numpy as np

from starkiln.plans.reports import estimates
from starkiln.statements import load_statement
from tests.comparison import run_sql


def filter_by_borough(trips, borough):
    boroughs = trips.pickup_borough
    return trips[boroughs.isna() if borough is None else boroughs == borough]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir, gold):
    report = estimates.approx_fare_quantiles(spark, data_dir).collect()

    assert len(report) == 3 * gold.pickup_borough.nunique(dropna=False)
    for row in report:
        values = filter_by_borough(gold, row.pickup_borough)[row.measure]
        assert row.trips == len(values)
        for probability, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1


def test_distinct_customer_counts_are_within_tolerance_and_order_counts_exact(
    spark, data_dir
):
    expected_rows = run_sql(
        data_dir, load_statement("exact_distinct_customers")
    ).to_pylist()
    actual = {
        row[:2]: row
        for row in estimates.approx_distinct_customers(spark, data_dir).collect()
    }

    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        row = actual[expected["restaurant_city"], expected["month_key"]]
        assert row.order_count == expected["order_count"]
        assert (
            abs(row.customers - expected["customers"]) <= 0.03 * expected["customers"]
        )


def test_stratified_sample_matches_distribution_per_borough(spark, data_dir, gold):
    sample = estimates.stratified_trip_sample(spark, data_dir).toArrow().to_pandas()

    assert math.isclose(sample.weight.sum(), len(gold))
    for borough in [*gold.pickup_borough.dropna().unique(), None]:
        sampled, population = filter_by_borough(sample, borough), filter_by_borough(
            gold, borough
        )
        assert len(sampled) == math.ceil(len(population) / 100)
        for column in ("pickup_datetime", "fare_amount"):
            ecdfs = [
                np.searchsorted(np.sort(trips[column]), population[column]) / len(trips)
                for trips in (sampled, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 3 / math.sqrt(len(sampled))
