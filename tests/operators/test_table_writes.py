import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starkiln.operators.changes import (
    RepeatedKeyError,
    changes_between,
    prepare_for_upserts,
    upsert,
)
from starkiln.operators.dedupe import unseen_rows
from starkiln.operators.table_writes import (
    BatchOrderError,
    append_new_rows,
    merge_update,
    update_table,
    upsert_batches,
)
from starkiln.sources.literal import literal_table
from starkiln.sources.versioned import SchemaMismatchError
from tests.helpers import (
    row_multiset,
    list_parquet_files,
    get_physical_plan,
    unreadable,
)

SCHEMA = "id int, a double, b double"


@pytest.fixture
def table(spark, new_table):
    """Create a three-row table with the first row stored in a separate folder."""
    table = new_table()
    table.create(literal_table(spark, [(1, 1.0, 2.0)], SCHEMA))
    table.append(literal_table(spark, [(2, None, 4.0), (3, 5.0, 6.0)], SCHEMA))
    return table


def test_update_uses_original_values_and_rewrites_only_affected_folders(table):
    files_before = set(table.read().inputFiles())

    version = update_table(table, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")})

    assert row_multiset(table.read()) == row_multiset(
        [(1, 2.0, 1.0), (2, None, 4.0), (3, 5.0, 6.0)]
    )
    assert (version.row_count, version.rows_updated) == (3, 1)
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_update_and_merge_preserve_decimal_column_type(spark, new_table):
    table = new_table()
    rows = [(n, Decimal("10.05")) for n in range(100)]
    table.create(literal_table(spark, rows, "id int, total decimal(10,2)"), key="id")

    update_table(table, F.col("id") == 0, {"total": F.col("total") * 1.10})
    merge_update(
        table,
        literal_table(spark, [(99, 2.5)], "id int, total double"),
        "id",
        ["total"],
    )

    assert len(table.version().folders) > 2
    assert table.read().dtypes == table.read(0).dtypes
    assert row_multiset(table.read()) == row_multiset(
        [(0, Decimal("11.06")), *rows[1:-1], (99, Decimal("2.50"))]
    )


def test_special_character_partitions_are_updated_in_isolation_and_visible_in_view(
    spark, database
):
    table = database.versioned_table("places")
    places = list(enumerate(["a b", "50%/x=y", None, "é+", "{a,b}*"]))
    table.create(literal_table(spark, places, "id int, place string"), ["place"])

    update_table(table, F.col("id").isin(1, 4), {"id": -F.col("id")})

    assert row_multiset(table.read_rewritten(1)[0]) == row_multiset(
        [places[1], places[4]]
    )
    expected = [(-n if n in (1, 4) else n, place) for n, place in places]
    assert (
        row_multiset(database.table("places"))
        == row_multiset(table.read())
        == row_multiset(expected)
    )


def test_batch_of_adjacent_keys_reads_and_rewrites_only_matching_key_ranges(
    spark, new_table
):
    table = new_table()
    df = spark.range(100).select(
        (F.col("id") * 10**15).alias("id"), F.lit(0).alias("value")
    )
    table.create(prepare_for_upserts(df, df), key="id")
    batch_df = df.filter(F.col("id") > 95 * 10**15).withColumn("value", F.lit(1))

    with unreadable(table, F.col("id") < 85 * 10**15):
        upsert_batches(table, batch_df.withColumn("batch", F.lit(1)), "id", "batch")
        merge_update(table, batch_df.withColumn("value", F.lit(2)), "id", ["value"])

    assert all(
        table.read_rewritten(version_no)[1].count() <= 11 for version_no in (1, 2)
    )
    assert dict(table.read().groupBy("value").count().collect()) == {0: 96, 2: 4}


def test_key_ranges_handle_nulls_extreme_values_key_updates_and_empty_batches(
    spark, new_table
):
    keys = [None, -(2**63), *range(2**63 - 60, 2**63), *range(30), *[7] * 40]
    table = new_table()
    df = literal_table(spark, [(k, 0) for k in keys], "id long, value int")
    table.create(df, key="id")

    update_table(table, F.col("id") == 2**63 - 1, {"id": F.lit(-5)})
    source_df = table.read().distinct().withColumn("value", F.lit(1))

    assert merge_update(table, source_df.limit(0), "id", ["value"])[1:] == (0, 0)
    assert merge_update(table, source_df.filter("id IN (-5, 7)"), "id", ["value"])[
        1:
    ] == (42, 42)
    assert merge_update(table, source_df, "id", ["value"]).rows_matched == len(keys) - 1
    assert table.version().row_count == table.read().count() == len(keys)
    with pytest.raises(SchemaMismatchError):
        table.create(df.select(F.col("id").cast("string")), key="id")


def test_oversized_key_range_is_split(spark, new_table):
    table = new_table()
    batches_df = spark.range(-50, 100).withColumn(
        "batch", ((F.col("id") + 50) / 50).cast("int")
    )
    batches_df = batches_df.withColumn("value", F.col("id"))
    table.create(
        prepare_for_upserts(*[batches_df.drop("batch").limit(0)] * 2), key="id"
    )

    upsert_batches(table, batches_df, "id", "batch")

    version = table.version()
    assert all(
        table.scan(version, [folder]).count() <= 20 for folder in version.folders
    )
    assert len(table.read().inputFiles()) == len(version.folders) <= 20
    assert len(list_parquet_files(table.root)) <= len(version.folders) + 2
    assert row_multiset(table.read().select("id")) == row_multiset(
        batches_df.select("id")
    )


def test_update_rejects_unknown_column(table):
    with pytest.raises(SchemaMismatchError):
        update_table(table, F.lit(True), {"typo": F.lit(1)})


def test_merge_updates_only_changed_rows_without_inserting(spark, table):
    source_df = literal_table(
        spark, [(1, math.nan, 9.0), (2, None, 9.0), (7, 1.0, 1.0)], SCHEMA
    )

    merged, replayed = (merge_update(table, source_df, "id", ["a"]) for _ in range(2))

    assert (merged.rows_matched, merged.rows_updated, replayed.rows_updated) == (
        2,
        1,
        0,
    )
    result_df = table.read().select("id", F.isnan("a"), "b")
    assert row_multiset(result_df) == row_multiset(
        [(1, True, 2.0), (2, False, 4.0), (3, False, 6.0)]
    )


def test_merge_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(RepeatedKeyError):
        merge_update(
            table, literal_table(spark, [(1, 0.0, 0.0)] * 2, SCHEMA), "id", ["a"]
        )
    assert table.version_count() == 2


def test_upserts_resume_from_next_batch_and_reject_out_of_order_batch(spark, new_table):
    rows = [
        (1, 1, "b"),
        (1, 1, "b"),
        (1, 2, "new"),
        (3, 1, None),
        (3, 2, "new"),
        (2, 1, "late"),
    ]
    batches_df = literal_table(spark, rows, "batch int, id int, text string")
    initial_df = literal_table(spark, [(1, "a"), (5, "e")], "id int, text string")
    new_table().create(prepare_for_upserts(initial_df, batches_df.drop("batch")))

    for batch_filter in ("batch = 1", "batch IN (1, 3)", "batch IN (1, 3)"):
        upsert_batches(new_table(), batches_df.filter(batch_filter), "id", "batch")

    assert new_table().version_count() == 3
    assert row_multiset(new_table().read()) == row_multiset(
        [(1, None, 3, 2), (2, "new", 1, 0), (5, "e", None, 0)]
    )
    with pytest.raises(BatchOrderError):
        upsert_batches(new_table(), batches_df, "id", "batch")


def test_small_batch_upsert_gives_same_result_without_shuffling_large_target(
    spark, configure
):
    initial_df = spark.range(60_000).select(F.lit("old").alias("text"), "id")
    batch_df = literal_table(
        spark, [("old", 1), ("new", 2), ("new", -1)], "text string, id bigint"
    )
    target_df = prepare_for_upserts(initial_df, batch_df)
    baseline_df = upsert(target_df, batch_df, "id", 1)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    optimized_df = upsert(target_df, batch_df, "id", 1)

    assert "LeftAnti" in get_physical_plan(optimized_df)
    assert "LeftAnti" not in get_physical_plan(baseline_df)
    assert optimized_df.toArrow().sort_by("id").columns == (
        baseline_df.toArrow().sort_by("id").columns
    )


@pytest.mark.parametrize("new_rows", [0, 600_000])
def test_unseen_rows_broadcasts_one_hash_for_duplicates_of_existing_row(
    spark, new_rows
):
    df = spark.range(-3_000_000, new_rows + 1).select(
        F.greatest("id", F.lit(0)).alias("id")
    )
    unseen_df = unseen_rows(df, spark.range(-1000, 1))

    assert unseen_df.toArrow().num_rows == new_rows
    assert re.search(
        r"BroadcastQueryStage.*rowCount=1\)", get_physical_plan(unseen_df, "formatted")
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(unseen_df))


def test_large_batch_appends_only_new_rows(spark, table, as_if_large):
    batch_df = literal_table(
        spark, [(2, None, 4.0), (2, 0.0, 4.0), (2, -0.0, 4.0)], SCHEMA
    )
    assert [append_new_rows(table, batch_df).rows_added for _ in range(2)] == [1, 0]


def test_snapshot_diff_returns_inserts_updates_and_deletes(spark, table):
    new_df = literal_table(
        spark, [(2, None, 4.0), (3, None, 6.0), (4, 0.0, 0.0)], SCHEMA
    )
    assert row_multiset(changes_between(table.read(), new_df, "id")) == row_multiset(
        [
            (1, "delete", 1.0, 2.0),
            (3, "update_before", 5.0, 6.0),
            (3, "update_after", None, 6.0),
            (4, "insert", 0.0, 0.0),
        ]
    )
