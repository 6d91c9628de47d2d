"""Test that multi-year writes stay below the per-task open file limit to avoid a fallback sort."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest

from starkiln.plans.lake.run import Lake
from starkiln.plans.lake.silver import load_quarantine, load_silver
from starkiln.session import OPEN_FILES_PER_TASK
from starkiln.sources.inputs import read_input
from starkiln.sources.scratch import get_checkpoint_folder
from tests.feeds import make_trip, write_feeds
from tests.helpers import list_parquet_files

LAKE_JOBS = [
    "gold_zone_relabel",
    "gold_quality_gate",
    "gold_table_inventory",
    "silver_to_gold",
    "monthly_lake_run",
    "publish_gold_views",
]
PICKUPS = [
    datetime(year, month, 10) for month in range(1, 13) for year in (2023, 2024, 2025)
]


@pytest.fixture(autouse=True)
def full_tasks(configure):
    """Pack small files into one task to simulate a table that is large for the available cores."""
    configure("spark.sql.files.minPartitionNum", "1")


@contextmanager
def no_task_runs_out_of_files(folder, limit=OPEN_FILES_PER_TASK):
    files_before = list_parquet_files(folder)
    yield
    # The filename prefix before the first dot identifies the task and write job.
    files_per_task = Counter(
        file.name.partition(".")[0]
        for file in list_parquet_files(folder) - files_before
    )
    assert 0 < max(files_per_task.values()) < limit


def test_multi_year_load_counts_valid_and_rejected_trips_once(spark, tmp_path):
    trips = [
        make_trip(pickup, fare_amount=fare)
        for fare in (10.0, -1.0, 10.0)
        for pickup in PICKUPS
    ]
    raw_df = read_input(
        spark, write_feeds(tmp_path, {"taxi_trips": trips}), "taxi_trips"
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    with no_task_runs_out_of_files(tmp_path):
        result = load_silver(raw_df, lake.silver)
        reject_counts = load_quarantine(raw_df, lake.quarantine)

    assert (result.rows_read, result.rows_kept, result.rows_removed) == (108, 72, 36)
    assert result.stored_rows == {(pickup.year, pickup.month): 2 for pickup in PICKUPS}
    assert reject_counts["fare"] == lake.quarantine.read().count() == 36
