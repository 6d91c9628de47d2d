from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starkiln.operators.maintenance import (
    RewriteMismatchError,
    compact,
    describe_table,
    file_ranges,
    stale_files,
    table_files,
    zorder,
)
from starkiln.operators.zorder import interleave_bits
from starkiln.sources.literal import literal_table
from tests.helpers import row_multiset, list_parquet_files


@pytest.fixture
def fragmented(spark, new_table):
    """Create a table with six files in partition 0 and one file in partition 1."""
    table = new_table()
    df = spark.range(0, 700, numPartitions=7).withColumn(
        "part", (F.col("id") / 600).cast("int")
    )
    table.create(df, ["part"])
    return table


def test_describe_table_matches_files_on_disk(fragmented):
    total_bytes = sum(
        file.stat().st_size for file in list_parquet_files(fragmented.root)
    )
    assert describe_table(fragmented).collect() == [
        ("parquet", 700, 2, 7, total_bytes, fragmented.root)
    ]


def test_compaction_preserves_rows_and_skips_unfragmented_partitions(fragmented):
    files_before = set(fragmented.read().inputFiles())
    compact(fragmented)
    files_after = set(fragmented.read().inputFiles())

    assert row_multiset(fragmented.read()) == row_multiset(fragmented.read(0))
    assert len(files_after) == 2
    assert ["part=1" in file for file in files_before & files_after] == [True]


def test_compaction_respects_target_file_size(fragmented):
    partition_bytes = (
        table_files(fragmented)
        .filter("partition = 'part=0'")
        .agg(F.sum("bytes"))
        .first()[0]
    )
    compact(fragmented, target_bytes=partition_bytes // 3 + 1, small_share=1)
    assert table_files(fragmented).filter("partition = 'part=0'").count() == 3


def test_compaction_skips_large_files(spark, fragmented):
    fragmented.append(
        spark.range(0, 9000, numPartitions=1).withColumn("part", F.lit(0))
    )
    largest_file = table_files(fragmented).orderBy(F.desc("bytes")).first()

    compact(fragmented, target_bytes=2 * largest_file.bytes)

    files = table_files(fragmented).filter("partition = 'part=0'").collect()
    assert len(files) == 2
    assert largest_file in files


def test_rewrite_that_changes_data_is_not_committed(fragmented, monkeypatch):
    original_stage = fragmented.stage
    monkeypatch.setattr(
        fragmented,
        "stage",
        lambda df, *args: original_stage(df.replace(5, 6, "id"), *args),
    )
    with pytest.raises(RewriteMismatchError):
        compact(fragmented)
    assert fragmented.version_count() == 1


def test_only_files_unreferenced_by_retained_versions_are_stale(fragmented):
    superseded_at = compact(fragmented).committed_at
    files = list_parquet_files(fragmented.root)

    stale_at_cutoff = stale_files(
        fragmented, superseded_at + timedelta(days=7)
    ).collect()
    stale_after_cutoff = stale_files(
        fragmented, superseded_at + timedelta(days=7, seconds=1)
    ).collect()

    assert stale_at_cutoff == []
    assert [(row.version, "part=0" in row.path) for row in stale_after_cutoff] == [
        (0, True)
    ] * 6
    assert list_parquet_files(fragmented.root) == files


def test_uncommitted_files_become_stale_after_retention_period(spark, fragmented):
    fragmented.stage(spark.range(0, 1, numPartitions=1))
    now = datetime.now(UTC)

    assert stale_files(fragmented, now).count() == 0
    assert row_multiset(
        stale_files(fragmented, now + timedelta(days=8)).select("version")
    ) == row_multiset([(None,)])


def test_interleaves_bits_with_first_column_most_significant(spark):
    df = literal_table(
        spark, [(0b11, 0b00, 0b01), (0b01, 0b10, 0b00)], "a int, b int, c int"
    )
    interleaved_df = df.select(interleave_bits(["a", "b", "c"], bits=2))
    assert interleaved_df.collect() == [(0b100_101,), (0b010_100,)]


def test_zorder_preserves_table_partitions(fragmented):
    zorder(fragmented, ["id"], files=2)
    assert describe_table(fragmented).first().partition_count == 2
    assert row_multiset(fragmented.read()) == row_multiset(fragmented.read(0))


def test_zorder_splits_hot_key_across_files_and_preserves_rows(spark, new_table):
    table = new_table()
    is_cold_key = F.col("id") % 3 > 0
    name_col = F.when(is_cold_key, F.md5(F.col("id").cast("string"))).otherwise("hot")
    table.create(
        spark.range(6000).withColumns(
            {"name": name_col, "n": F.when(is_cold_key, F.hash("id"))}
        )
    )

    zorder(table, ["name", "n"], files=16)

    rows_per_file = [
        row.row_count for row in file_ranges(table.read(), ["name"]).collect()
    ]
    assert len(rows_per_file) <= 16
    assert max(rows_per_file) < 6000 / 8
    assert row_multiset(table.read()) == row_multiset(table.read(0))


def test_compaction_and_zorder_preserve_key_ranges(spark, new_table):
    table = new_table()
    df = spark.range(60).withColumn("value", F.hash("id"))
    initial_version = table.create(df, key="id")
    table.append(df)

    assert len(compact(table).folders) == len(initial_version.folders) == 6
    assert len(zorder(table, ["value"], files=12).folders) == 6
    assert row_multiset(table.read()) == row_multiset(df.union(df))
