"""Tests for the customer dimension jobs. All customer data is synthetic."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from starkiln.operators.maintenance import file_ranges
from starkiln.operators.scd import OPEN_END
from starkiln.plans.customers.changes import (
    apply_pending_batches,
    cluster_for_lookups,
    merge_staging,
    build_initial_dimension,
)
from starkiln.plans.customers.history import export_history, repair_dimension
from starkiln.sources.inputs import read_input
from tests.helpers import row_multiset, feed

SINCE, TODAY = date(2020, 1, 1), date(2024, 4, 1)


def test_scd2_merge_expires_and_inserts_in_one_commit_and_is_idempotent(
    spark, new_table
):
    existing_rows = [
        (11, 1, "Ada", "Ash", "Sales", SINCE, OPEN_END, True),
        (12, 2, "Bo", "Elm", None, SINCE, OPEN_END, True),
        (13, 3, "Cy", "Oak", "Legal", SINCE, OPEN_END, True),
        (40, 4, "Di", "Oak", "Legal", SINCE, OPEN_END, True),
    ]
    staged_rows = [
        (1, 1, "Ada", "Elm", "Sales", None, TODAY),
        (2, 2, "Bo", "Elm", "Legal", None, TODAY),
        (3, 3, "Cyd", "Oak", "Legal", None, TODAY),
        (4, 41, "Ed", "Ash", "Sales", None, TODAY),
    ]
    dimension = new_table()
    dimension.create(feed(spark, "customer_history", existing_rows))
    staging_df = feed(spark, "customer_staging", staged_rows)

    merged, replayed = (merge_staging(dimension, staging_df) for _ in range(2))
    apply_pending_batches(dimension, staging_df)

    assert dimension.version().number == replayed.number
    assert (merged.number, merged.rows_added, merged.rows_updated) == (1, 3, 2)
    assert (replayed.rows_added, replayed.rows_updated) == (0, 0)
    assert sorted(dimension.read().collect()) == [
        (11, 1, "Ada", "Ash", "Sales", SINCE, TODAY, False),
        (12, 2, "Bo", "Elm", None, SINCE, TODAY, False),
        *existing_rows[2:],
        (41, 1, "Ada", "Elm", "Sales", TODAY, OPEN_END, True),
        (42, 2, "Bo", "Elm", "Legal", TODAY, OPEN_END, True),
        (43, 41, "Ed", "Ash", "Sales", TODAY, OPEN_END, True),
    ]


def test_replaying_old_batch_after_newer_batch_is_noop(spark, odd_dir, new_table):
    dimension = new_table()
    staging_df = read_input(spark, odd_dir, "customer_staging")
    dimension.create(read_input(spark, odd_dir, "customer_history"), key="customer_id")
    older_df = staging_df.filter("day(batch_date) <= 4")
    newer_df = staging_df.filter("day(batch_date) > 4")

    versions = [
        merge_staging(dimension, df)
        for df in (older_df, newer_df, older_df, staging_df)
    ]

    assert [version.rows_added > 0 for version in versions] == [
        True,
        True,
        False,
        False,
    ]
    assert dimension.version_count() == 3


def test_skewed_key_spans_more_files_as_file_count_increases(spark, new_table):
    name_col = F.when(F.col("id") % 3 > 0, F.md5(F.col("id").cast("string")))
    dimension, file_counts = new_table(), []
    columns = {"customer_name": name_col, "is_current": F.lit(True)}
    dimension.create(spark.range(6000).withColumns(columns))

    for num_files in (16, 64):
        cluster_for_lookups(dimension, num_files)
        null_name_df = dimension.read().filter("customer_name IS NULL")
        file_counts.append(file_ranges(null_name_df, []).count())

    assert file_counts[0] <= 3 and file_counts[1] >= 10


@pytest.mark.parametrize("scd_type", [1, 2, 3])
def test_incremental_loads_match_single_bulk_load(spark, odd_dir, new_table, scd_type):
    history_df = read_input(spark, odd_dir, "customer_history")
    staging_df = read_input(spark, odd_dir, "customer_staging")
    bulk_dim = new_table("at-once")
    incremental_dim = new_table("in-steps")
    bulk_dim.create(build_initial_dimension(history_df, scd_type))
    incremental_dim.create(
        build_initial_dimension(history_df, scd_type), key="customer_id"
    )

    apply_pending_batches(bulk_dim, staging_df)
    for day in (1, 5, 9, 9):
        apply_pending_batches(
            incremental_dim, staging_df.filter(f"day(batch_date) <= {day}")
        )

    assert incremental_dim.version_count() == 4
    # For SCD type 1, `action` reflects only the latest load, which differs between the two tables.
    assert row_multiset(incremental_dim.read().drop("action")) == row_multiset(
        bulk_dim.read().drop("action")
    )


def test_previous_dimension_version_is_readable_after_repair(spark, odd_dir, new_table):
    dimension = new_table()
    inconsistent_df = read_input(spark, odd_dir, "customer_history")
    dimension.create(inconsistent_df)

    version = repair_dimension(dimension)

    assert version.rows_updated == dimension.read().filter("repaired").count() > 0
    assert row_multiset(dimension.read(0)) == row_multiset(inconsistent_df)


def test_export_is_globally_sorted_in_filename_order(
    spark, odd_dir, tmp_path, as_if_large
):
    history_df = read_input(spark, odd_dir, "customer_history")
    export_history(history_df, f"{tmp_path}/export")

    files, records = sorted(tmp_path.glob("export/*.csv")), []
    for file in files:
        with file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)

    names = [record["customer_name"] for record in records]
    assert len(files) > 1
    assert names == sorted(row.customer_name or "" for row in history_df.collect())
    assert [int(record["position"]) for record in records] == list(
        range(1, len(names) + 1)
    )
