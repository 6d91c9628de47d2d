import pytest

from starkiln.session import OPEN_FILES_SETTING
from starkiln.sources.literal import literal_table
from starkiln.sources.monthly import (
    MissingDataError,
    Month,
    MonthlyTable,
    limit_months_per_task,
)
from tests.helpers import (
    row_multiset,
    inject_task_failure,
    list_parquet_files,
    get_physical_plan,
)

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
STORED_ROWS = [(10, 2024, 1), (20, 2024, 2)]
SIX_YEARS = [Month(year, month) for year in range(2019, 2025) for month in range(1, 13)]


def rows(spark, values):
    return literal_table(spark, values, "value int, y int, m int")


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(
        spark, str(tmp_path), ("y", "m"), {"value": "int", "y": "int", "m": "int"}
    )
    table.replace(rows(spark, STORED_ROWS))
    return table


def test_replace_leaves_other_partitions_untouched(spark, table):
    february_files = list_parquet_files(table.folder(FEBRUARY))
    table.replace(rows(spark, [(11, 2024, 1)]))

    assert row_multiset(table.read()) == row_multiset([(11, 2024, 1), (20, 2024, 2)])
    assert list_parquet_files(table.folder(FEBRUARY)) == february_files


def test_replace_with_empty_input_clears_specified_partition(spark, table):
    table.replace(rows(spark, []), [JANUARY])
    assert row_multiset(table.partition_counts()) == row_multiset([(2024, 2, 1)])


def test_failed_load_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(inject_task_failure(rows(spark, [(11, 2024, 1)])), [JANUARY])
    assert row_multiset(table.read()) == row_multiset(STORED_ROWS)


def test_missing_path_or_partition_raises(spark, table):
    with pytest.raises(MissingDataError):
        MonthlyTable(
            spark, f"{table.path}-typo", table.partition_by, table.columns
        ).read()
    with pytest.raises(MissingDataError, match="2024-03"):
        table.require([JANUARY, Month(2024, 3)])


def test_read_merges_schemas_across_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), ("y", "m"), {}, keeps_file_schema=True)
    table.replace(literal_table(spark, [(1, 2024, 1)], "fee int, y int, m int"))
    table.replace(
        literal_table(spark, [(1.5, 7, 2024, 2)], "Fee double, new int, y int, m int")
    )

    assert row_multiset(table.read().select("m", "fee", "new")) == row_multiset(
        [(1, 1.0, None), (2, 1.5, 7)]
    )


def test_months_are_split_into_ranges_by_pushdown_without_shuffle(spark, tmp_path):
    rows(spark, [(1, *month) for month in SIX_YEARS]).coalesce(1).write.parquet(
        f"{tmp_path}/all"
    )
    split_df = limit_months_per_task(
        spark.read.parquet(f"{tmp_path}/all"), ("y", "m"), SIX_YEARS[::-1]
    )

    assert sorted(
        row_multiset(split_df.selectExpr("spark_partition_id()")).values()
    ) == [10, 31, 31]
    assert "GreaterThan(y,2021)" in get_physical_plan(split_df, "formatted")
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize(
    ("limit", "spans"), [(1, [72]), (25, [24, 24, 24]), (500, [10, 31, 31])]
)
def test_month_ranges_respect_open_file_limit(spark, tmp_path, configure, limit, spans):
    configure(OPEN_FILES_SETTING, limit)
    rows(spark, [(1, *month) for month in SIX_YEARS]).coalesce(1).write.parquet(
        f"{tmp_path}/all"
    )
    split_df = limit_months_per_task(
        spark.read.parquet(f"{tmp_path}/all"), ("y", "m"), SIX_YEARS
    )

    assert (
        sorted(row_multiset(split_df.selectExpr("spark_partition_id()")).values())
        == spans
    )


def test_month_ranges_preserve_duplicates_and_unexpected_or_null_months(spark):
    unexpected_months = [
        (1900, 1),
        (2021, 13),
        (9999, 0),
        (2021, None),
        (2030, None),
        (None, 8),
        (None, None),
    ]
    values = [(1, *month) for month in (*SIX_YEARS, *unexpected_months)] * 2
    assert row_multiset(
        limit_months_per_task(rows(spark, values), ("y", "m"), SIX_YEARS)
    ) == row_multiset(values)


def test_limit_months_per_task_is_noop_within_limit(spark):
    df = rows(spark, STORED_ROWS)
    assert limit_months_per_task(df, ("y", "m"), SIX_YEARS[:31]) is df


def test_month_parse_round_trips_and_rejects_invalid_month():
    assert Month.parse(str(FEBRUARY)) == FEBRUARY
    with pytest.raises(ValueError, match="YYYY-MM"):
        Month.parse("2024-13")
