import math
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from starkiln.operators import matching, zorder
from starkiln.sources.literal import literal_table
from starkiln.sources.scratch import materialize
from tests.helpers import executed_plans, list_parquet_files


def test_chunked_sort_writes_files_in_zorder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zorder, "ROWS_PER_SORT", 200)
    df = materialize(spark.range(1024).selectExpr("id % 32 AS x", "id div 32 AS y"))

    zorder.write_zordered(df, ["x", "y"], 2, str(tmp_path / "clustered"))

    files = sorted(list_parquet_files(tmp_path / "clustered"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert (
        written_rows == zorder.cluster_zorder(df, ["x", "y"], 1).toArrow().to_pylist()
    )
    assert len(files) == 2
    chunk_sizes = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path) - set(files)
    ]
    assert sum(chunk_sizes) == 1024 and max(chunk_sizes) <= 200


@pytest.mark.parametrize(("rows_per_task", "reads"), [(100, 8), (3, 8), (3, 1)])
def test_rows_match_one_to_one_regardless_of_partitioning(
    spark, monkeypatch, rows_per_task, reads
):
    monkeypatch.setattr(matching, "ROWS_PER_COMPARISON", rows_per_task)
    monkeypatch.setattr(matching, "MAX_READS_PER_DAY", reads)
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    common = [(day1, 1.0, 1.0)] * 3 + [
        (day1, math.nan, None),
        (day2, 2.0, 2.0),
        (None, 3.0, 3.0),
    ]
    removed = [(day1, 1.0, 1.0), (day1, None, 4.0), (day2, 5.0, 5.0), (None, 6.0, 6.0)]
    added = [(day1, math.nan, None), (day1, 4.0, None), (day3, 5.0, 5.0)]
    old_df, new_df = (
        materialize(
            literal_table(spark, common + rows, "day date, fare double, tip double")
        )
        for rows in (removed + [(day1, 0.0, 7.0)], added + [(day1, -0.0, 7.0)])
    )

    with executed_plans(spark) as plans:
        assert matching.count_matching_rows(old_df, new_df, "day") == len(common) + 1

    shuffle_plans = [
        plan for plan in plans if "_pairs" in plan and re.search(r"\bExchange", plan)
    ]
    assert bool(shuffle_plans) == (reads == 1)
