"""With Spark's default settings, partitioned writes do not buffer rows for a sort."""

import re
from contextlib import contextmanager

import pytest

from starkiln.operators.maintenance import compact
from tests.helpers import row_multiset, executed_plans

LAKE_JOBS = [
    "silver_partition_counts",
    "gold_zone_relabel",
    "gold_quality_gate",
    "gold_table_inventory",
    "silver_to_gold",
    "monthly_lake_run",
    "publish_gold_views",
]


@contextmanager
def no_write_sorts(spark):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    with executed_plans(spark) as plans:
        yield
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert write_plans
    assert not any(re.search(r"\bSort\b", plan) for plan in write_plans)


def test_partitions_are_written_and_compacted_without_a_sort(spark, new_table):
    table = new_table()
    df = spark.range(0, 90, numPartitions=3).selectExpr("id", "id % 3 AS part")
    with no_write_sorts(spark):
        table.create(df, ["part"])
        compact(table)

    assert row_multiset(table.read()) == row_multiset(df)
    assert len(table.read().inputFiles()) == 3
