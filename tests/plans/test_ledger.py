import pytest

from starkiln.operators.table_writes import batch_ids
from starkiln.plans.ledger.batches import totals_after_each_batch, update_daily_totals
from starkiln.plans.ledger.lifecycle import compare_fares, raise_fares
from starkiln.sources.inputs import read_input
from starkiln.statements import load_statement
from tests.comparison import assert_same_table, run_sql
from tests.helpers import feed


def test_fare_increase_rounds_half_cent_away_from_zero(spark, new_table):
    fares = {1: (10.05, 1), 2: (-3.35, 1), 3: (None, 1), 4: (8.0, 2), 5: (8.0, None)}
    rows = [
        {"trip_id": n, "fare_amount": f, "vendor_id": v} for n, (f, v) in fares.items()
    ]
    ledger = new_table()
    ledger.create(feed(spark, "trip_ledger", rows))

    version = raise_fares(ledger)

    differences_df = compare_fares(ledger, old=0).select("trip_id", "difference")
    assert version.rows_updated == 3
    assert dict(differences_df.collect()) == {
        1: 1.01,
        2: -0.34,
        3: None,
        4: 0.0,
        5: 0.0,
    }


def test_corrected_outlier_fares_leave_no_residual_error_in_totals(spark, new_table):
    outliers = [
        {"trip_id": n, "fare_amount": fare}
        for n, fare in enumerate((1e300, 1e25, 9000.01))
    ]
    corrections = [{"trip_id": n, "batch_no": n, "fare_amount": 5.0} for n in (0, 1)]

    update_daily_totals(
        new_table(),
        feed(spark, "trip_ledger", outliers),
        feed(spark, "trip_appends", corrections),
    )

    totals_df = totals_after_each_batch(new_table()).select("batch_no", "fare_total")
    assert dict(totals_df.collect()) == {0: 1e25, 1: 9010.01}


def test_incremental_daily_totals_match_full_recompute(spark, odd_dir, new_table):
    initial_df = read_input(spark, odd_dir, "trip_ledger")
    appends_df = read_input(spark, odd_dir, "trip_appends")

    for max_batch_no in (2, 2, 7):
        update_daily_totals(
            new_table(), initial_df, appends_df.filter(f"batch_no <= {max_batch_no}")
        )

    expected = run_sql(odd_dir, load_statement("incremental_daily_totals"))
    assert_same_table(totals_after_each_batch(new_table()).toArrow(), expected)


def test_single_batch_updates_match_full_recompute(
    spark, odd_dir, new_table, monkeypatch
):
    initial_df = read_input(spark, odd_dir, "trip_ledger")
    appends_df = read_input(spark, odd_dir, "trip_appends")
    first_batch, *remaining_batches = batch_ids(appends_df, "batch_no")

    # Fail the first call after the trips are written but before the summary is updated.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("starkiln.plans.ledger.batches.follow_ledger", None)
        update_daily_totals(
            new_table(), initial_df, appends_df.filter(f"batch_no = {first_batch}")
        )
    for batch_no in [*remaining_batches, first_batch]:
        update_daily_totals(
            new_table(), initial_df, appends_df.filter(f"batch_no = {batch_no}")
        )

    expected = run_sql(odd_dir, load_statement("incremental_daily_totals"))
    assert_same_table(totals_after_each_batch(new_table()).toArrow(), expected)
