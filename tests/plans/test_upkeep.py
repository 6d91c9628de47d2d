from datetime import timedelta
from pathlib import Path

from starkiln.plans.upkeep import clustering, storage
from starkiln.sources.inputs import read_input
from starkiln.statements import load_statement
from tests.comparison import assert_same_table, run_sql
from tests.helpers import list_parquet_files


def mean_files_scanned(pdf, columns):
    """Return the mean number of files scanned to look up each row with min/max data skipping."""
    pdf = pdf.dropna(subset=columns)
    in_range_masks = (
        ((pdf[columns] >= file_rows.min()) & (pdf[columns] <= file_rows.max())).all(
            axis=1
        )
        for _, file_rows in pdf.groupby("file_no")[columns]
    )
    return sum(in_range_masks).mean()


def test_zorder_preserves_trips_and_enables_data_skipping_by_zone_or_time(
    spark, data_dir
):
    clustered = clustering.zorder_trips(spark, data_dir).toArrow()
    actual = clustered.drop_columns("file_no")
    trips = clustered.to_pandas()

    silver = run_sql(data_dir, load_statement("bronze_to_silver"))
    assert_same_table(actual, silver.select(actual.column_names))
    assert trips.file_no.between(0, 63).all()
    if len(trips) >= 2000:
        assert trips.file_no.value_counts().max() <= len(trips) / 32
        assert mean_files_scanned(trips, ["pickup_location_id"]) <= 20
        assert mean_files_scanned(trips, ["pickup_datetime"]) <= 20


def test_zorder_preserves_customer_history_and_enables_data_skipping(spark, data_dir):
    clustered = clustering.zorder_customer_history(spark, data_dir).toArrow()
    versions = clustered.drop_columns("end_date").to_pandas()
    lookup_columns = ["is_current", "customer_name"]
    max_rows_per_key = versions.groupby(lookup_columns, dropna=False).size().max()

    assert_same_table(
        clustered.drop_columns("file_no"), run_sql(data_dir, "FROM customer_history")
    )
    assert versions.file_no.between(0, 15).all()
    assert versions.file_no.value_counts().max() <= len(versions) / 8 + max_rows_per_key
    assert mean_files_scanned(versions, lookup_columns) <= 4


def test_table_detail_matches_stored_data(spark, odd_dir):
    details = {
        row.table_name: row for row in storage.table_detail(spark, odd_dir).collect()
    }
    month_count = run_sql(odd_dir, load_statement("delivery_contents")).num_rows

    assert {name: row.partition_count for name, row in details.items()} == {
        "taxi_trips": month_count,
        "trip_ledger": 0,
        "customer_history": 0,
    }
    for name, row in details.items():
        assert row.row_count == run_sql(odd_dir, f"FROM {name}").num_rows
        assert row.size_in_bytes > row.num_files >= max(row.partition_count, 1)


def test_only_stale_versions_have_reclaimable_files(spark, odd_dir):
    report = storage.stale_files_report(spark, odd_dir).orderBy("version").collect()

    assert [row.stale for row in report] == [True, True, False, False, False]
    assert all(
        row.stale == (row.stale_files > 0) == (row.stale_bytes > 0) for row in report
    )


def test_retention_report_writes_stale_paths_without_deleting_files(
    spark, odd_dir, new_table
):
    table = new_table()
    storage.write_staging_versions(
        table, read_input(spark, odd_dir, "customer_staging")
    )
    files_before = list_parquet_files(table.data_folder)

    storage.retention_report(
        table, table.version(1).committed_at + timedelta(days=7, hours=1)
    )

    stale_file_rows = spark.read.parquet(f"{table.root}/stale-files/*").collect()
    first_version_files = list_parquet_files(
        f"{table.data_folder}/{table.version(0).folders[0]}"
    )
    assert (
        {Path(row.path.removeprefix("file:")) for row in stale_file_rows}
        == first_version_files
        != set()
    )
    assert list_parquet_files(table.data_folder) == files_before


def test_compaction_preserves_rows_and_days_per_partition(spark, odd_dir, new_table):
    table = new_table()
    trips_df = spark.read.parquet(f"{odd_dir}/taxi_trips.parquet")
    table.create(trips_df.repartition(4), ["file_year", "file_month"])

    report = storage.compact_trips(table).toArrow()

    expected = run_sql(odd_dir, load_statement("delivery_contents"))
    assert_same_table(report.select(expected.column_names), expected)
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) == 4
