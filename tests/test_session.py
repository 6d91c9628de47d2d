import time

import pytest

from starkiln.session import (
    OPEN_FILES_SETTING,
    fewer_shuffle_partitions,
    open_files_per_task,
    run_concurrently,
    shuffle_partitions,
    enable_concurrent_writers,
)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []

    def run_slow_job():
        time.sleep(0.3)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert finished == ["slow"]


def test_run_concurrently_returns_results_in_submission_order(spark):
    assert run_concurrently(spark, (spark.range(n).count for n in (500_000, 0, 7))) == [
        500_000,
        0,
        7,
    ]


@pytest.mark.parametrize("limit", [1, 1000])
def test_shuffle_partitions_are_capped_in_context_and_restored_on_exit(spark, limit):
    original_partitions = shuffle_partitions(spark)
    with fewer_shuffle_partitions(spark, limit):
        assert shuffle_partitions(spark) == min(original_partitions, limit)
    assert shuffle_partitions(spark) == original_partitions


@pytest.mark.parametrize(
    ("own", "used"), [(-1, 32), (0, 32), (1, 1), (8, 8), (500, 500)]
)
def test_session_preserves_positive_open_file_limit(spark, configure, own, used):
    configure(OPEN_FILES_SETTING, own)
    assert open_files_per_task(spark) == used
    enable_concurrent_writers(spark)
    assert spark.conf.get(OPEN_FILES_SETTING) == str(used)
