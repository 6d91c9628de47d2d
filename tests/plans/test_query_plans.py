"""Check physical plans for scalability properties that query results cannot reveal."""

import re

import pytest

from starkiln.plans.audits.keys import duplicate_trip_report
from starkiln.plans.lake.gates import silver_gate
from starkiln.plans.lake.gold import label_trips
from starkiln.plans.lake.silver import silver_trips, stored_silver
from starkiln.plans.reports.revenue import revenue_by_vendor, top_pickup_zones
from starkiln.session import split_codegen
from starkiln.sources.inputs import read_input
from starkiln.sources.monthly import Month
from tests.helpers import get_physical_plan


@pytest.fixture
def labelled(spark, small_dir):
    silver_df = split_codegen(silver_trips(spark, small_dir))
    return label_trips(silver_df, read_input(spark, small_dir, "taxi_zones"))


def test_gold_plan_has_no_shuffle_or_python_udfs(labelled):
    plan = get_physical_plan(labelled)
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange|Python|Arrow", plan)


def test_gold_codegen_stays_under_jit_method_size_limit(labelled, configure):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(labelled, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_split_codegen_preserves_partition_count(spark):
    assert (
        split_codegen(spark.range(0, 100, numPartitions=37)).rdd.getNumPartitions()
        == 37
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(revenue_by_vendor(spark, small_dir), "formatted")
    pushed_filters, read_schema = (
        re.search(f"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )

    assert "GreaterThanOrEqual(fare_amount,0.005)" in pushed_filters
    assert "LessThan(trip_distance,499.995)" in pushed_filters
    assert "tip_amount" not in read_schema
    assert "pulocationid" not in read_schema


def test_top_n_ranking_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(top_pickup_zones(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "rangepartitioning" not in plan


def test_quality_gate_uses_single_scan_with_partition_pruning(spark, small_dir):
    january = [Month(2024, 1)]
    report_df = silver_gate(stored_silver(spark, small_dir).read(january), january)

    assert get_physical_plan(report_df).count("FileScan") == 1
    assert all("pickup_month=1/" in file for file in report_df.inputFiles())


def test_duplicate_report_uses_one_shuffle_and_no_sort(spark, small_dir):
    plan = get_physical_plan(duplicate_trip_report(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("ObjectHashAggregate|Sort", plan)


def test_duplicate_report_skips_map_side_aggregation(spark, small_dir):
    post_shuffle, _, pre_shuffle = get_physical_plan(
        duplicate_trip_report(spark, small_dir)
    ).partition("Exchange")
    assert "HashAggregate" in post_shuffle and "HashAggregate" not in pre_shuffle
