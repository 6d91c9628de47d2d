import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkiln.operators import dedupe
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, get_physical_plan


@pytest.mark.parametrize("rows", [1000, 4000])
def test_groups_per_partition_stay_bounded_as_input_grows(spark, monkeypatch, rows):
    monkeypatch.setattr(dedupe, "GROUPS_PER_TASK", 100)
    groups_df = dedupe.group_duplicates(spark.range(0, rows, numPartitions=2), ["id"])

    partition_sizes = row_multiset(groups_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == rows and max(partition_sizes.values()) < 150
    assert "HashAggregate" not in get_physical_plan(groups_df).partition("Exchange")[2]


def test_frequent_rows_are_aggregated_separately_without_double_counting(
    spark, monkeypatch
):
    monkeypatch.setattr(dedupe, "GROUPS_PER_TASK", 10)
    rows = (
        [(None, 1.0)] * 30
        + [(1.0, None), (0.0, 2.0), (-0.0, 2.0)]
        + [(math.nan, 3.0)] * 3
    )
    groups_df = dedupe.group_duplicates(
        literal_table(spark, rows, "a double, b double"), ["a", "b"]
    )

    expected = Counter([(1.0, 30), (None, 1), (2.0, 2), (3.0, 3)])
    assert row_multiset(groups_df.select("b", "copies")) == expected
    assert "Union" in get_physical_plan(groups_df)
