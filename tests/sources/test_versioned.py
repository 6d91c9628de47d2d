from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from starkiln.sources.literal import literal_table
from starkiln.sources.versioned import SchemaMismatchError, UnknownVersionError
from tests.helpers import row_multiset, inject_task_failure, list_parquet_files


@pytest.fixture
def table(spark, new_table):
    table = new_table()
    table.create(literal_table(spark, [(1, "a"), (2, None)], "id bigint, name string"))
    return table


def test_each_version_preserves_its_rows_and_schema(spark, table):
    table.append(literal_table(spark, [(7, 3)], "extra int, id bigint"), widen=True)
    table.overwrite(table.read().select((F.col("id") * 10).alias("tens")))

    assert row_multiset(table.read(0)) == row_multiset([(1, "a"), (2, None)])
    assert row_multiset(table.read(1)) == row_multiset(
        [(1, "a", None), (2, None, None), (3, None, 7)]
    )
    assert row_multiset(table.read()) == row_multiset([(10,), (20,), (30,)])


def test_append_preserves_existing_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.append(spark.range(5, 8))
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize(
    ("schema", "widen"), [("extra int", False), ("name int", True)]
)
def test_append_rejects_schema_mismatch(spark, table, schema, widen):
    with pytest.raises(SchemaMismatchError):
        table.append(literal_table(spark, [(1,)], schema), widen)
    assert table.version_count() == 1


def test_failed_and_uncommitted_writes_are_not_visible(table):
    with pytest.raises(Exception, match="stopped for the test"):
        table.overwrite(inject_task_failure(table.read()))
    table.stage(table.read())

    assert table.read().count() == 2
    with pytest.raises(UnknownVersionError):
        table.read(1)


def test_history_is_persisted_with_monotonic_commit_timestamps(spark, table, new_table):
    table.overwrite(spark.range(5), committed_at=datetime(2001, 1, 1, tzinfo=UTC))

    newer, older = new_table().history().collect()

    assert (newer.version, newer.operation, newer.row_count) == (1, "overwrite", 5)
    assert (newer.rows_added, newer.rows_removed, newer.column_count) == (5, 2, 1)
    assert newer.committed_at >= older.committed_at


def test_reopened_table_finds_latest_version(table, new_table):
    for expected_count in range(2, 20):
        table.restore(0)
        assert new_table().version_count() == expected_count


def test_restore_is_metadata_only_and_retains_reverted_version(spark, table):
    table.append(spark.range(5, 8), progress={"batch": 1})
    files_before = list_parquet_files(table.root)

    restored = table.restore(0)

    assert (restored.operation, restored.rows_removed, restored.progress) == (
        "restore",
        3,
        {},
    )
    assert row_multiset(table.read()) == row_multiset(table.read(0))
    assert table.read(1).count() == 5
    assert list_parquet_files(table.root) == files_before


def test_version_tracks_partition_folders_instead_of_files(spark, new_table):
    table = new_table()
    df = spark.range(0, 40, numPartitions=10)
    table.create(df.withColumn("odd?", F.col("id") % 2), ["odd?"])
    table_slice = table.slice(table.version().folders_of("odd?", [1]))

    version = table.rewrite(table_slice, table_slice.rows.filter("id < 5"), "delete")

    assert [folder.split("/")[1:] for folder in version.folders] == [
        ["odd%3F=0"],
        ["odd%3F=1"],
    ]
    assert version.row_count == table.read().count() == 22
    assert [slice_df.count() for slice_df in table.read_rewritten(1)] == [20, 2]


def test_partial_rewrite_rejects_column_type_change(spark, table):
    table_slice = table.slice(table.append(spark.range(5, 8)).folders[-1:])
    with pytest.raises(SchemaMismatchError):
        table.rewrite(
            table_slice, table_slice.rows.withColumn("id", F.col("id") * 1.5), "update"
        )


def test_catalog_table_exposes_latest_version_to_sql(spark, database):
    table = database.versioned_table("numbers")
    table.create(spark.range(0))
    assert database.table("numbers").count() == 0

    table.append(spark.range(2))
    table.append(spark.range(2, 3).withColumn("note", F.lit("new")), widen=True)
    assert row_multiset(database.table("numbers")) == row_multiset(
        [(0, None), (1, None), (2, "new")]
    )
