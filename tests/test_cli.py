"""End-to-end tests of operator workflows through the CLI."""

import shlex
from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from starkiln.cli import main
from starkiln.sources.jdbc import SETTINGS_PREFIX, SqlDatabase
from starkiln.statements import load_statement
from tests.comparison import assert_same_table, run_sql
from tests.feeds import ZONE_CSV_LINES, make_arrow_table, make_trip


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command and asserts its exit status."""

    def run_command(command, status=0):
        assert main(shlex.split(command)) == status

    return run_command


@pytest.fixture
def ask(run, tmp_path):
    """Return a function that runs a CLI command and reads its full output as an Arrow table."""

    def run_and_read_output(command):
        output_dir = tmp_path / uuid4().hex
        run(f"{command} --output {output_dir}")
        return pq.read_table(output_dir)

    return run_and_read_output


@pytest.fixture
def zone_file(tmp_path):
    (tmp_path / "zones.csv").write_text("\n".join(ZONE_CSV_LINES), encoding="utf-8")
    return tmp_path / "zones.csv"


@pytest.fixture
def delivery(tmp_path):
    trips = [
        make_trip(),
        make_trip(vendorid=6),
        make_trip(fare_amount=-1.0),
        make_trip(datetime(2024, 2, 1)),
    ]
    arrow_table = make_arrow_table("taxi_trips", trips).drop_columns(
        ["file_year", "file_month"]
    )
    pq.write_table(arrow_table, tmp_path / "delivery.parquet")
    return tmp_path / "delivery.parquet"


def test_monthly_pipeline_steps_from_ingestion_to_database_export(
    spark, run, ask, tmp_path, zone_file, delivery, configure
):
    lake_arg = f"--lake {tmp_path}/lake"
    zones_arg = f"--zones {zone_file}"
    month_args = f"{lake_arg} --months 2024-01"
    warehouse_args = f"--database stars --location {tmp_path}/stars"

    run(f"lake land {lake_arg} --month 2024-01 --source {delivery}", status=1)
    run(f"lake clean {month_args}", status=1)
    run(f"lake land {lake_arg} --month 2024-01 --source {delivery} --min-bytes 0")
    run(f"lake clean {month_args}")
    run(f"lake check-silver {month_args} --enforcing", status=1)
    run(f"lake check-silver {month_args} --enforcing --row-floor 1")
    run(f"lake enrich {month_args} {zones_arg}")
    run(f"lake check-gold {month_args} --enforcing --row-floor 1", status=1)
    run(f"lake publish {lake_arg} --database published")
    assert spark.table("published.vw_fact_taxi_trips").count() == 2
    assert ask(f"report pickup-zones {lake_arg}")["pickup_zone"].to_pylist() == [
        "Harbour"
    ]
    weekday_query = "SELECT day_of_week FROM vw_fact_taxi_trips JOIN vw_dim_date ON pickup_date = full_date"
    assert (
        ask(f"report sql {lake_arg} --query '{weekday_query}'")[0].to_pylist()
        == ["Monday"] * 2
    )

    run(f"warehouse taxi-star {warehouse_args} {lake_arg} {zones_arg}")
    run(f"warehouse dimensions {warehouse_args} --zone-file {zone_file}")
    run(f"warehouse export {warehouse_args}", status=1)
    configure(f"{SETTINGS_PREFIX}url", SqlDatabase.embedded(spark).url)
    assert (
        ask(f"warehouse export {warehouse_args}").drop_null()["amount"].to_pylist()
        == [12] * 9
    )

    assert ask(f"lake maintain {month_args} --layer gold")[
        "files_after"
    ].to_pylist() == [1]
    assert ask(f"lake detail {lake_arg} --layer silver")[
        "pickup_month"
    ].to_pylist() == [1]
    assert ask(f"lake replaced-files {lake_arg}").num_rows == 1


def test_validates_delivery_before_ingestion(ask, delivery):
    deliveries_arg = f"--deliveries 2024-01={delivery}"
    assert ask(f"lake check-size {deliveries_arg}")["passed"].to_pylist() == [False]
    assert ask(f"lake check-columns {deliveries_arg}").num_rows == 0
    assert ask(f"lake conform {deliveries_arg}").num_rows == 4


def test_csv_append_uses_table_schema(run, ask, tmp_path, odd_dir):
    table_arg = f"--table {tmp_path}/zones"
    csv_path = tmp_path / "more.csv"
    csv_path.write_text(
        'location_id,borough,zone_name,service_zone\n77,West,"Pier, Old",\n'
    )
    run(
        f"table create {table_arg} --source {odd_dir}/taxi_zones.parquet --key location_id"
    )
    run(f"table append {table_arg} --source {csv_path}")

    inserted_rows = ask(
        f"table changes {table_arg} --key location_id --since 0"
    ).to_pylist()
    assert [tuple(row.values()) for row in inserted_rows] == [
        (77, "insert", "West", "Pier, Old", None)
    ]


def test_enforcing_run_fails_when_month_fails_validation(
    run, tmp_path, zone_file, delivery, capsys
):
    command = (
        f"lake run --lake {tmp_path}/lake --deliveries 2024-01={delivery} --zones {zone_file}"
        " --min-bytes 0 --row-floor 0 --enforcing"
    )
    run(command, status=1)
    run(f"{command} --vendors 1 6")
    assert "published" in capsys.readouterr().out


def test_table_modifications_and_time_travel(run, ask, tmp_path, odd_dir):
    table_arg = f"--table {tmp_path}/trips"
    assignments = "fare_amount=fare_amount*1.1D total_amount=total_amount*1.1D"

    run(f"table create {table_arg} --source {odd_dir}/trip_ledger.parquet")
    run(f"table update {table_arg} --where vendor_id=1 --assign {assignments}")
    run(f"table append {table_arg} --source {odd_dir}/trip_appends.parquet", status=1)
    run(f"table append {table_arg} --source {odd_dir}/trip_appends.parquet --widen")
    run(f"table deduplicate {table_arg} --key trip_id --order-by batch_no")
    run(f"table compact {table_arg}")
    run(f"table restore {table_arg} --version 0")

    expected = run_sql(odd_dir, load_statement("versioned_trip_table"))
    assert_same_table(ask(f"table show {table_arg} --version 4"), expected)
    assert ask(f"table changes {table_arg} --key trip_id --since 0").num_rows == 0
    assert (
        ask(
            f"table sql {table_arg} --query 'TABLE latest EXCEPT TABLE version_0'"
        ).num_rows
        == 0
    )
    assert ask(f"table history {table_arg}").num_rows == 6
    assert ask(f"table stale-files {table_arg} --retain-days 0").num_rows > 0
    run(f"table show {table_arg} --version 6", status=1)


def test_applies_pending_batches_and_repairs_customer_dimension(
    run, ask, tmp_path, odd_dir
):
    table_arg = f"--table {tmp_path}/customers"
    run(f"customers create {table_arg} --source {odd_dir}/customer_history.parquet")

    run(f"customers catch-up {table_arg} --source {odd_dir}/customer_staging.parquet")
    expected = run_sql(odd_dir, load_statement("scd2_daily_batches"))
    assert_same_table(ask(f"table show {table_arg}"), expected)

    run(f"customers repair {table_arg}")
    assert ask(f"customers audit {table_arg}").num_rows == 0


def test_streams_sharing_a_target_each_process_all_files(run, ask, tmp_path, odd_dir):
    for job in ("overdue-orders", "latest-orders"):
        run(f"stream {job} --source {odd_dir}/food_orders.parquet --target {tmp_path}")
    expected = run_sql(odd_dir, load_statement("stream_order_upsert"))
    assert_same_table(ask(f"table show --table {tmp_path}/orders"), expected)
