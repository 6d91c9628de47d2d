import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkiln.operators import dedupe
from starkiln.operators.joins import filter_by_keys, lookup_join, role_playing_join
from starkiln.operators.keys import max_key, monthly_surrogate_key, number_rows
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, get_physical_plan


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 80% of rows have key 0, and some keys are null or unmatched."""
    key = F.when(F.col("id") % 5 > 0, 0).when(F.col("id") % 3 > 0, F.col("id") % 70)
    return spark.range(0, 2000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )


def test_small_lookup_is_broadcast_without_shuffle(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_salts_hot_key_and_matches_plain_join(
    as_if_large, facts, lookup, how
):
    joined_df = lookup_join(facts, lookup, "key", how)
    unsalted_df = facts.join(lookup, "key", how).select(joined_df.columns)

    assert row_multiset(joined_df) == row_multiset(unsalted_df)
    assert largest_task_share(joined_df) < 0.75 < largest_task_share(unsalted_df)


def test_hot_keys_beyond_salting_limit_are_still_joined(
    as_if_large, monkeypatch, facts, lookup
):
    monkeypatch.setattr("starkiln.operators.joins.MAX_HOT_KEYS", 2)
    joined_df = lookup_join(facts, lookup, "key")
    assert row_multiset(joined_df) == row_multiset(
        facts.join(lookup, "key", "left").select(joined_df.columns)
    )


def test_role_playing_join_adds_prefixed_columns_per_role(spark, lookup):
    fact_df = literal_table(spark, [(1, 2), (99, None)], "a bigint, b bigint")
    joined_df = role_playing_join(fact_df, lookup, "key", {"from": "a", "to": "b"})

    assert joined_df.columns == ["a", "b", "from_label", "to_label"]
    assert row_multiset(joined_df) == row_multiset(
        [(1, 2, 2, 4), (99, None, None, None)]
    )


def test_filter_by_keys_is_null_safe(spark):
    df = literal_table(spark, [(1,), (None,), (2,)], "key int")
    keys_df = literal_table(spark, [(1,), (None,)], "key int")

    assert row_multiset(filter_by_keys(df, keys_df)) == row_multiset(keys_df)
    assert row_multiset(filter_by_keys(df, keys_df, "left_anti")) == row_multiset(
        [(2,)]
    )


def test_latest_per_key_selects_whole_row_and_deduplicates_before_shuffle(spark):
    rows = [
        (1, None, "a"),
        (1, 2, None),
        (1, 1, "b"),
        (None, None, "c"),
        (None, None, "c"),
    ]
    revisions_df = literal_table(spark, rows, "key int, revision int, text string")

    latest_df = dedupe.latest_per_key(revisions_df, ["key"], ["revision"])

    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert row_multiset(latest_df) == row_multiset([(1, 2, None), (None, None, "c")])


def test_expand_copies_replicates_rows_by_count_column(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "COPIES_PER_TASK", 4)
    counts = {"none": 0, "surplus": -2, "few": 4, "many": 11}
    df = literal_table(spark, counts.items(), "name string, copies bigint")

    expected = [(name, n + 1) for name, copies in counts.items() for n in range(copies)]
    assert row_multiset(dedupe.expand_copies(df, "copies")) == row_multiset(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), rng.choice((None, 5, 5, 5, rng.randrange(30))))
        for _ in range(500)
    ]
    df = literal_table(spark, rows, "part string, value int")

    numbered_df = number_rows(df, ["value"], "n", within=["part"])

    expected = []
    for part in "ab":
        values = sorted(
            (v for p, v in rows if p == part), key=lambda v: (v is not None, v)
        )
        expected += [(part, value, n) for n, value in enumerate(values, start=1)]
    assert row_multiset(numbered_df) == row_multiset(expected)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_monthly_surrogate_keys_are_unique_across_loads(spark):
    df = spark.range(0, 100, numPartitions=4)
    keys = [
        key
        for year, month in [(2023, 12), (2024, 1), (2024, 12), (1969, 1)]
        for (key,) in df.select(
            monthly_surrogate_key(F.lit(year), F.lit(month))
        ).collect()
    ]
    assert len(set(keys)) == 400
    assert min(keys) >= 0


def test_max_key_is_zero_for_empty_table(spark):
    assert spark.range(1).select(max_key(spark.range(0), "id")).first()[0] == 0
