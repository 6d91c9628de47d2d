"""Small raw feeds for tests. All names, addresses and amounts are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starkiln.operators.scd import OPEN_END
from starkiln.sources.inputs import FEED_COLUMNS

_LEDGER_VALUE_COLUMNS = {
    "pickup_date": "string",
    "dropoff_date": "string",
    "passenger_count": "int",
    **dict.fromkeys(
        ("trip_distance", "fare_amount", "tip_amount", "total_amount"), "double"
    ),
    "vendor_id": "int",
}


def _dimension_columns(key, *string_columns):
    return {key: "bigint", "revision": "int", **dict.fromkeys(string_columns, "string")}


COLUMNS = {
    **FEED_COLUMNS,
    "taxi_zones": {
        "location_id": "bigint",
        **dict.fromkeys(("borough", "zone_name", "service_zone"), "string"),
    },
    "zone_file_lines": {"line_no": "bigint", "line_text": "string"},
    "trip_ledger": {"trip_id": "bigint", **_LEDGER_VALUE_COLUMNS},
    "trip_appends": {
        "trip_id": "bigint",
        "batch_no": "int",
        **_LEDGER_VALUE_COLUMNS,
        "payment_method": "string",
    },
    "customer_history": {
        "surrogate_key": "bigint",
        "customer_id": "bigint",
        **dict.fromkeys(("customer_name", "city", "department"), "string"),
        "start_date": "date",
        "end_date": "date",
        "is_current": "boolean",
    },
    "food_customers": _dimension_columns(
        "customer_id", "customer_name", "customer_city", "customer_email"
    ),
    "food_restaurants": _dimension_columns(
        "restaurant_id", "res_name", "cuisine_type", "res_city"
    ),
    "food_riders": _dimension_columns("rider_id", "rider_name", "rider_phone"),
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BIG_ID = 2**40
ZONES = [
    (1, "North", "Harbour", "Inner"),
    (2, "North", "Harbour", None),
    (3, "South", "harbour ", "N/A"),
    (4, None, 'Mill, "Old"', "Outer"),
    (5, "South", None, "Outer"),
    (BIG_ID, "Île", "𝒳" * 120, ""),
]
ZONE_CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    "1,North,Harbour,Inner",
    '"2","North","Dock, ""East""",""',
    "",
    "   ",
    "3,South,back\\slash ,N/A,surplus",
    "3,South,Again,Inner",
    "4,Too,Few",
    '5,Bad"Quote,x,y',
    " 6,North,Spaced id,Inner",
    "1234567890,North,Long id,Inner",
    f"007,,{'é' * 150},",
    "end of file",
]

_TEXTS = (None, "", " a", "A", "a", "É", 'q"u,o\\te', "two\nlines\r\n", "𝒳" * 110, "ｚ")
_PLACES = ("Ash", "Ash", "ash ", "Elm", None)
_AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.004,
    0.005,
    1.005,
    -2.675,
    1e8,
    3e13,
)


def make_trip(pickup=datetime(2024, 1, 15, 8), seconds=600, **overrides):
    """Build a valid raw trip whose file month matches its pickup month, then apply overrides."""
    return {
        **dict.fromkeys(FEED_COLUMNS["taxi_trips"], 0.0),
        **dict.fromkeys(
            ("vendorid", "passenger_count", "ratecodeid", "payment_type"), 1
        ),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 3,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "file_year": pickup.year,
        "file_month": pickup.month,
        **overrides,
    }


def make_arrow_table(feed_name, rows):
    """Build an Arrow table with the feed's schema from dicts or sequences in column order."""
    columns = COLUMNS[feed_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(records, schema)


def write_feeds(data_dir: Path, feeds) -> str:
    """Write every feed as Parquet and return the directory. Omitted feeds are written empty."""
    for feed_name in COLUMNS:
        pq.write_table(
            make_arrow_table(feed_name, feeds.get(feed_name, [])),
            data_dir / f"{feed_name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_feeds(seed=0):
    """Generate feeds with nulls, duplicates, ties, unmatched keys and boundary values."""
    rng = random.Random(seed)
    emails = (None, "none", "x@shared.invalid", " A1@example.org", "É@example.org")
    emails += ("é@example.org", *(f"a{n}@example.org" for n in range(12)))
    feeds = {
        "taxi_trips": _generate_trips(rng),
        "trip_appends": [
            (
                trip_id,
                batch,
                *_generate_ledger_values(rng),
                rng.choice((None, "", "Card", "card ")),
            )
            for batch in (2, 3, 7)
            for trip_id in rng.sample(range(40), 20)
        ],
        "customer_staging": _generate_staging_rows(rng),
        "food_orders": _generate_orders(rng),
        "food_customers": _generate_dimension_rows(rng, 14, _TEXTS, _PLACES, emails),
        "food_restaurants": _generate_dimension_rows(rng, 9, _TEXTS, _TEXTS, _PLACES),
        "food_riders": _generate_dimension_rows(rng, 7, _TEXTS, _TEXTS),
    }
    for rows in feeds.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return {
        **feeds,
        "taxi_zones": ZONES,
        "zone_file_lines": [
            (10 * n + 5, line) for n, line in enumerate(ZONE_CSV_LINES)
        ][::-1],
        "trip_ledger": [
            (trip_id, *_generate_ledger_values(rng)) for trip_id in (*range(30), BIG_ID)
        ],
        "customer_history": _generate_history(rng),
    }


def _generate_trips(rng):
    edge_case_values = {
        **{
            name: _AMOUNTS
            for name, dtype in COLUMNS["taxi_trips"].items()
            if dtype == "double"
        },
        "vendorid": (None, 6),
        "passenger_count": (None, -1, 0, 6, 7, BIG_ID),
        "trip_distance": (
            None,
            math.nan,
            0.004,
            1.0,
            1.005,
            3.0,
            10.0,
            499.99,
            499.995,
        ),
        "ratecodeid": (None, 2, 99, BIG_ID),
        "payment_type": (None, 0, 6, BIG_ID),
        "store_and_fwd_flag": (None, "", "𝒳yz"),
        "pulocationid": (None, 0, 2, 4, 5, BIG_ID),
        "dolocationid": (None, 999, 1, 2, BIG_ID),
        "tpep_pickup_datetime": (
            None,
            datetime(2002, 12, 31, 23),
            datetime(2088, 1, 1),
        ),
        "tpep_dropoff_datetime": (None,),
    }
    boundary_pickups = (
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 1, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 1),
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 12, 31, 23, 58),
    )
    durations = (-60, 0, 0.4, 1, 60, 17_999, 17_999.7, 18_000)
    rows = [
        make_trip(**{name: value})
        for name, values in edge_case_values.items()
        for value in values
    ]
    rows += [
        make_trip(pickup, seconds)
        for pickup in boundary_pickups
        for seconds in durations
    ]
    for _ in range(150):
        fare = rng.choice((7.25, 8.5, 9.0, 10.0, 10.05, 11.5, 0.5, 95.0))
        trip = make_trip(
            datetime(2024, 1, 20) + timedelta(minutes=rng.randrange(30 * 1440)),
            rng.randrange(120, 3000),
            vendorid=rng.choice((1, 2)),
            pulocationid=rng.choice((1, 1, 3)),
            dolocationid=rng.choice((2, 3, 3, 4)),
            trip_distance=rng.randrange(30, 1500) / 100,
            fare_amount=fare,
            total_amount=fare + 2,
        )
        late_trip = {**trip, "file_month": trip["file_month"] + 1}
        refund = {**trip, "fare_amount": -fare, "total_amount": -fare - 2}
        rows += rng.choice(
            [[late_trip], [trip, late_trip], [trip, refund], *[[trip]] * 9]
        )
    return [
        *rows,
        make_trip(file_year=2023, file_month=7, fare_amount=-1.0, total_amount=-1.0),
    ]


def _generate_ledger_values(rng):
    trip_date = rng.choice(("2024-01-05", "2024-01-05", "2024-1-5", None))
    fare = rng.choice(
        (10.05, 10.05, 10.05, 14.5, -3.35, 1.005, None, math.nan, math.inf)
    )
    tip = rng.choice((1.0, 1.0, None))
    vendor_id = rng.choice((1, 1, 2, None))
    return trip_date, trip_date, 1, 2.5, fare, tip, fare, vendor_id


def _generate_history(rng):
    dates = [date(2022, 11, 30) + timedelta(days=31 * n) for n in range(17)]
    rows = []
    for surrogate_key in rng.sample(range(BIG_ID, BIG_ID + 500), 70):
        start = rng.choice(dates)
        end = rng.choice([*dates, *[OPEN_END] * 8])
        is_current = (end == OPEN_END) != (rng.random() < 0.15)
        attributes = (
            rng.choice(_TEXTS),
            rng.choice(_PLACES),
            rng.choice(("x", "x", None)),
        )
        rows.append(
            (
                surrogate_key,
                rng.choice((1, rng.randrange(20))),
                *attributes,
                start,
                end,
                is_current,
            )
        )
    return rows


def _generate_staging_rows(rng):
    return [
        (
            change_id,
            rng.choice((1, rng.randrange(25), rng.randrange(25))),
            rng.choice(_TEXTS[:4]),
            rng.choice(_PLACES),
            rng.choice(("x", "x", None)),
            rng.choice((None, date(2023, 1, 31), date(2019, 5, 5), date(2024, 4, 1))),
            date(2024, 4, rng.choice((1, 2, 5, 6, 9))),
        )
        for change_id in range(90)
    ]


def _generate_orders(rng):
    statuses = ("placed", " Placed", "picked_up", "cancelled", None, "DELIVERED ")
    statuses += ("delivered",) * 4
    order_times = (
        None,
        datetime(2009, 1, 1),
        datetime(2023, 12, 31, 23, 30),
        datetime(2024, 1, 7),
    )
    order_times += (datetime(2023, 3, 3, 12), datetime(2024, 3, 10, 1, 45))
    amounts = (None, *map(Decimal, ("0", "10.01", "10.02", "-10.01", "99999999.99")))
    rows = []
    for order_id in range(90):
        for revision in rng.sample(range(9), rng.randrange(1, 5)):
            ordered_at = rng.choice(order_times)
            duration = timedelta(
                seconds=rng.choice((-5, 0, 900.9, 3600, 3600.5, 3601, 7200))
            )
            delivered_at = ordered_at and rng.choice(
                (None, *[ordered_at + duration] * 5)
            )
            foreign_keys = (
                rng.choice((None, BIG_ID, *range(count))) for count in (14, 9, 5)
            )
            order_amounts = rng.choices(amounts, k=2)
            attributes = rng.choice(statuses), rng.choice(_TEXTS)
            rows.append(
                (
                    order_id,
                    revision,
                    *foreign_keys,
                    ordered_at,
                    delivered_at,
                    2,
                    *order_amounts,
                    *attributes,
                )
            )
    return rows


def _generate_dimension_rows(rng, num_members, *attribute_choices):
    return [
        (member_id, revision, *map(rng.choice, attribute_choices))
        for member_id in range(num_members)
        for revision in rng.sample(range(1, 5), rng.randrange(1, 4))
    ]
