import math
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starkiln.plans.lake import gold, run
from starkiln.plans.lake.backfill import backfill_late_trips
from starkiln.plans.lake.bronze import UndersizedDeliveryError, check_sizes
from starkiln.plans.lake.gates import GateThresholds, gold_gate
from starkiln.plans.lake.gold import (
    DIMENSION_VIEWS,
    FACT_KEY,
    FACT_VIEW,
    GoldStarSchema,
    label_trips,
)
from starkiln.plans.lake.reload import reload_month
from starkiln.plans.lake.run import Lake, run_months
from starkiln.plans.lake.silver import (
    clean_trips,
    load_quarantine,
    load_silver,
    with_trip_keys,
)
from starkiln.plans.lake.zones import relabel_zones
from starkiln.plans.upkeep.months import describe_months, optimize_months
from starkiln.sources import swaps
from starkiln.sources.monthly import Month
from tests.feeds import ZONES, make_arrow_table, make_trip
from tests.helpers import row_multiset, inject_task_failure, feed, list_parquet_files

JANUARY, FEBRUARY, MARCH = (Month(2024, month) for month in (1, 2, 3))
IN_FEBRUARY = datetime(2024, 2, 10)
IN_MARCH = datetime(2024, 3, 10)
NO_MINIMUM_LIMITS = GateThresholds(min_delivery_bytes=0, row_floor=0)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def zones(spark):
    return feed(spark, "taxi_zones", ZONES)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes trips to a Parquet delivery file and returns its path."""

    def write_delivery(*trips):
        path = tmp_path / f"{uuid4().hex}.parquet"
        table = make_arrow_table("taxi_trips", trips)
        pq.write_table(table.drop_columns(["file_year", "file_month"]), path)
        return str(path)

    return write_delivery


def stop(*arguments):
    raise InterruptedError


@pytest.mark.parametrize(
    ("column", "kept", "dropped"),
    [
        ("fare_amount", [0.005, 1e12], [0.0, 0.004, -1.0, None, math.nan, math.inf]),
        ("total_amount", [0.005], [0.004, None, math.nan, math.inf]),
        ("trip_distance", [0.005, 499.994], [0.004, 499.995, 500.0, None, math.nan]),
        ("passenger_count", [1, 6], [0, 7, None, 2**32 + 1]),
        ("seconds", [1, 17_999.9], [0, 0.9, -60, 18_000]),
        ("file_month", [1], [2, 13]),
        ("file_year", [2024], [2023]),
    ],
)
def test_clean_trips_boundary_values(spark, column, kept, dropped):
    values = [*kept, *dropped]
    trips = [
        make_trip(**{column: value}, extra=float(n)) for n, value in enumerate(values)
    ]
    valid_rows = clean_trips(feed(spark, "taxi_trips", trips)).collect()
    assert [values[int(row.extra)] for row in valid_rows] == kept


def test_land_rejects_undersized_delivery_and_accepts_exact_minimum(lake, deliver):
    first_path = deliver(make_trip(), make_trip())
    second_path = deliver(make_trip(IN_MARCH))
    size = pa.OSFile(second_path).size()
    lake.land(JANUARY, first_path, min_bytes=0)

    with pytest.raises(UndersizedDeliveryError):
        lake.land(JANUARY, second_path, min_bytes=size + 1)
    assert lake.bronze.read().count() == 2

    lake.land(JANUARY, second_path, min_bytes=size)
    assert lake.bronze.read().count() == 1
    assert list_parquet_files(
        f"{lake.root}/bronze/year=2024/month=01"
    ) == list_parquet_files(lake.root)


def test_check_sizes_does_not_read_file_contents(spark, tmp_path):
    # These are dummy files, not valid Parquet.
    for name, size in {"one": 99, "two/a": 40, "two/b": 60}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    paths = {JANUARY: "one", FEBRUARY: "two", MARCH: "absent"}

    report = check_sizes(
        spark, {m: str(tmp_path / name) for m, name in paths.items()}, 100
    )

    assert sorted(report.collect()) == [
        (2024, 1, 1, 99, False),
        (2024, 2, 2, 100, True),
        (2024, 3, 0, 0, False),
    ]


def test_rebuild_handles_schema_drift_in_column_case_and_type(lake, zones, deliver):
    legacy_path = deliver(make_trip(IN_FEBRUARY, passenger_count=3))
    table = pq.read_table(legacy_path)
    table = table.set_column(
        3, "passenger_count", table["passenger_count"].cast(pa.float64())
    )
    column_mapping = {"vendorid": "VendorID", "airport_fee": "Airport_fee"}
    pq.write_table(table.rename_columns(column_mapping), legacy_path)
    lake.land(JANUARY, deliver(make_trip()), min_bytes=0)
    lake.land(FEBRUARY, legacy_path, min_bytes=0)

    for months in ([JANUARY, FEBRUARY], [FEBRUARY]):
        lake.rebuild(months, zones)
        fact_df = lake.gold.fact.read().select(
            "vendor_id", "passenger_count", "airport_fee"
        )
        assert row_multiset(fact_df) == row_multiset([(1, 1, 0.0), (1, 3, 0.0)])


def test_load_reports_input_metrics_and_rerun_overwrites_only_input_months(spark, lake):
    invalid_trip = make_trip(fare_amount=-10.0, passenger_count=None)
    raw_df = feed(
        spark, "taxi_trips", [make_trip(), invalid_trip, make_trip(IN_FEBRUARY)]
    )

    result = load_silver(raw_df, lake.silver)
    reject_counts = load_quarantine(raw_df, lake.quarantine)

    assert (result.rows_read, result.rows_kept, result.rows_removed) == (3, 2, 1)
    assert (
        result.profile["negative_fare"] == result.profile["null_passenger_count"] == 1
    )
    assert result.statistics[0]["min_value"] == -10.0
    assert {rule for rule, count in reject_counts.items() if count} == {
        "fare",
        "passengers",
    }

    assert load_silver(
        feed(spark, "taxi_trips", [invalid_trip]), lake.silver
    ).stored_rows == {FEBRUARY: 1}
    load_quarantine(feed(spark, "taxi_trips", [make_trip()]), lake.quarantine)
    assert lake.quarantine.read().count() == 0


def test_trip_keys_do_not_depend_on_other_months(spark):
    def generate_keys(trips):
        keyed_df = with_trip_keys(clean_trips(feed(spark, "taxi_trips", trips)))
        return row_multiset(keyed_df.select("trip_key", "vendor_id"))

    february_trips = [
        make_trip(IN_FEBRUARY),
        make_trip(IN_FEBRUARY, vendorid=None),
        make_trip(IN_FEBRUARY),
    ]
    expected = row_multiset(
        [(202402 * 10**10 + n, vendor) for n, vendor in [(1, None), (2, 1), (3, 1)]]
    )
    assert generate_keys(february_trips) == expected
    assert generate_keys([make_trip(), *february_trips]) > expected


def test_gold_gate_detects_join_fanout_from_duplicate_lookup_keys(spark):
    silver_df = clean_trips(feed(spark, "taxi_trips", [make_trip()]))
    fact_df = label_trips(silver_df, feed(spark, "taxi_zones", [ZONES[0], *ZONES]))

    failures_df = gold_gate(silver_df, fact_df, [JANUARY], NO_MINIMUM_LIMITS).filter(
        "NOT passed"
    )

    assert row_multiset(failures_df.select("check_name", "observed")) == row_multiset(
        [("gold_rows", 2)]
    )


def test_held_month_keeps_published_data_and_does_not_block_others(
    lake, zones, deliver, database
):
    run_months(
        lake, {JANUARY: deliver(make_trip())}, zones, database, NO_MINIMUM_LIMITS
    )
    published_files = list_parquet_files(lake.silver.path) | list_parquet_files(
        lake.gold.fact.path
    )
    deliveries = {
        JANUARY: deliver(make_trip(), make_trip(vendorid=6)),
        FEBRUARY: deliver(
            make_trip(IN_FEBRUARY), make_trip(IN_FEBRUARY, pulocationid=999)
        ),
        MARCH: deliver(make_trip()),
    }

    report = run_months(lake, deliveries, zones, database, NO_MINIMUM_LIMITS)

    assert sorted(report.collect()) == [
        (2024, 1, 2, 2, "invalid_vendor", "held", 0, 0.0),
        (2024, 2, 2, 2, None, "published", 2, 20.0),
        (2024, 3, 1, 0, "row_count", "held", 0, 0.0),
    ]
    assert published_files < list_parquet_files(lake.root)
    assert database.table(FACT_VIEW).count() == 3


def test_undersized_or_missing_delivery_is_held(lake, zones, deliver, database):
    deliveries = {
        JANUARY: deliver(make_trip()),
        FEBRUARY: f"{lake.root}/absent.parquet",
    }
    report = run_months(lake, deliveries, zones, database)
    assert row_multiset(report) == row_multiset(
        [(*m, 0, 0, "delivery_size", "held", 0, 0) for m in deliveries]
    )


@pytest.mark.parametrize(
    ("vendor", "new_zones", "check"),
    [(6, ZONES[:1], "invalid_vendor"), (1, ZONES * 2, "zone_key")],
)
def test_published_files_are_unchanged_when_all_months_are_held(
    spark, lake, zones, deliver, database, vendor, new_zones, check
):
    run_months(
        lake, {JANUARY: deliver(make_trip())}, zones, database, NO_MINIMUM_LIMITS
    )
    published_files = list_parquet_files(lake.silver.path), list_parquet_files(
        lake.gold.root
    )
    delivery = deliver(make_trip(vendorid=vendor))
    lookup_df = feed(spark, "taxi_zones", new_zones)

    report = run_months(
        lake, {JANUARY: delivery}, lookup_df, database, NO_MINIMUM_LIMITS
    )

    assert report.first().failed_check == check
    assert (
        list_parquet_files(lake.silver.path),
        list_parquet_files(lake.gold.root),
    ) == published_files


def test_run_cleans_bronze_once_and_publishes_validated_files(
    lake, zones, deliver, database, monkeypatch
):
    clean_calls = []
    validated_files = set()
    both_gates = run.both_gates

    def spy_on_gates(silver_df, fact_df, *arguments):
        validated_files.update(
            file.split("/")[-1]
            for file in silver_df.inputFiles() + fact_df.inputFiles()
        )
        return both_gates(silver_df, fact_df, *arguments)

    monkeypatch.setattr(run, "both_gates", spy_on_gates)
    monkeypatch.setattr(
        run, "clean_trips", lambda df: clean_calls.append(df) or clean_trips(df)
    )
    run_months(
        lake, {JANUARY: deliver(make_trip())}, zones, database, NO_MINIMUM_LIMITS
    )

    published_files = list_parquet_files(lake.silver.path) | list_parquet_files(
        lake.gold.fact.path
    )
    assert len(clean_calls) == 1
    assert validated_files == {file.name for file in published_files}


def test_failed_dimension_write_leaves_all_views_readable(
    lake, zones, deliver, database, monkeypatch
):
    run_months(
        lake, {JANUARY: deliver(make_trip())}, zones, database, NO_MINIMUM_LIMITS
    )
    views = [FACT_VIEW, *DIMENSION_VIEWS]
    row_counts = [database.table(view).count() for view in views]
    failing_dims = {
        name: inject_task_failure(df)
        for name, df in gold.build_dimensions(zones).items()
    }

    monkeypatch.setattr(gold, "build_dimensions", lambda _: failing_dims)
    with pytest.raises(Exception, match="stopped for the test"):
        lake.rebuild([JANUARY], zones)

    assert [database.table(view).count() for view in views] == row_counts


@pytest.mark.parametrize("step", ["load", "promote"])
def test_run_interrupted_before_gold_can_be_retried(
    lake, zones, deliver, database, monkeypatch, step
):
    deliveries = {JANUARY: deliver(make_trip(), make_trip())}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GoldStarSchema, step, stop)
        run_months(lake, deliveries, zones, database, NO_MINIMUM_LIMITS)

    report = run_months(lake, deliveries, zones, database, NO_MINIMUM_LIMITS)

    assert report.collect() == [(2024, 1, 2, 2, None, "published", 2, 20.0)]
    assert lake.silver.read().count() == 2


def test_reload_month_preserves_files_and_keys_of_other_months(lake, zones, deliver):
    lake.land(JANUARY, deliver(make_trip(), make_trip()), min_bytes=0)
    lake.land(FEBRUARY, deliver(make_trip(IN_FEBRUARY)), min_bytes=0)
    lake.rebuild([JANUARY, FEBRUARY], zones)
    tables = (lake.bronze, lake.silver, lake.gold.fact)
    february_files = [list_parquet_files(table.folder(FEBRUARY)) for table in tables]

    report = reload_month(
        lake, JANUARY, deliver(make_trip(fare_amount=7.0)), zones, min_bytes=0
    )

    assert sorted(report.collect()) == [
        (2024, 1, True, 2, 1, 20.0, 7.0, 1),
        (2024, 2, False, 1, 1, 10.0, 10.0, 1),
    ]
    assert [
        list_parquet_files(table.folder(FEBRUARY)) for table in tables
    ] == february_files


def test_backfill_adds_late_trips_idempotently_and_skips_redelivered_trips(spark, lake):
    late = make_trip(fare_amount=7.0, file_month=2)
    redelivered = make_trip(file_month=2)
    raw_df = feed(
        spark,
        "taxi_trips",
        [make_trip(), make_trip(IN_FEBRUARY), late, late, redelivered],
    )
    lake.silver.replace(clean_trips(raw_df))
    files_before = list_parquet_files(lake.root)

    for _ in range(2):
        backfill_late_trips(raw_df, lake.silver, [JANUARY, FEBRUARY])

    assert row_multiset(
        lake.silver.read([JANUARY]).select("fare_amount")
    ) == row_multiset([(10,), (7,), (7,)])
    assert list_parquet_files(lake.root) - files_before <= list_parquet_files(
        lake.silver.folder(JANUARY)
    )


def test_relabel_zones_preserves_keys_and_commits_atomically(
    spark, lake, zones, monkeypatch
):
    lake.gold.load(
        clean_trips(feed(spark, "taxi_trips", [make_trip(), make_trip()])), zones
    )
    rows_before = row_multiset(lake.gold.fact.read())
    new_zones_df = feed(spark, "taxi_zones", [(1, "West", "Pier", None)])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(GoldStarSchema, "mark_complete", stop)
        relabel_zones(lake.gold, new_zones_df)
    assert row_multiset(lake.gold.fact.read()) == rows_before

    relabel_zones(lake.gold, new_zones_df)
    labels_df = lake.gold.fact.read().select(FACT_KEY, "pickup_zone", "dropoff_zone")
    assert row_multiset(labels_df) == row_multiset(
        [(row[0], "Pier", None) for row in rows_before]
    )


def test_compaction_preserves_rows_keys_views_and_other_months(
    spark, lake, zones, database
):
    trips = [make_trip(fare_amount=1.0 + n, pulocationid=n % 5) for n in range(30)]
    raw_df = feed(
        spark,
        "taxi_trips",
        [*trips, make_trip(IN_FEBRUARY), make_trip(extra=7.0, file_month=2)],
    )
    lake.silver.replace(clean_trips(raw_df))
    backfill_late_trips(raw_df, lake.silver, [JANUARY])
    lake.gold.load(lake.silver.read(), zones)
    lake.gold.publish_views(database)
    facts_before = row_multiset(database.table(FACT_VIEW))

    for table in (lake.silver, lake.gold.fact):
        rows, january_dir, february_dir = row_multiset(table.read()), *map(
            table.folder, (JANUARY, FEBRUARY)
        )
        sizes = [file.stat().st_size for file in list_parquet_files(january_dir)]
        february_files = list_parquet_files(february_dir)
        details = describe_months(table, [JANUARY]).collect()
        assert details == [
            (*JANUARY, "parquet", f"file:{january_dir}", len(sizes), sum(sizes))
        ]

        report = optimize_months(table, [JANUARY]).first()

        assert report.files_before == len(sizes) > report.files_after == 1
        assert (
            row_multiset(table.read()) == rows
            and list_parquet_files(february_dir) == february_files
        )

    backfill_late_trips(raw_df, lake.silver, [JANUARY])
    assert lake.silver.read().count() == 32
    assert row_multiset(database.table(FACT_VIEW)) == facts_before
    assert lake.replaced_files().count() > 2


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch, moves
):
    lake.silver.replace(clean_trips(feed(spark, "taxi_trips", [make_trip()] * 5)))
    side_effects = iter([swaps.move] * moves + [stop])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(swaps, "move", lambda *arguments: next(side_effects)(*arguments))
        optimize_months(lake.silver, [JANUARY])

    assert lake.silver.read().count() == 5
