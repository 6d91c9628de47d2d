"""Raw input feeds, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

# Raw trip columns, as reported by the taxi meters.
TRIP_COLUMNS = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Columns that identify the monthly delivery a trip was loaded from.
DELIVERY = ("file_year", "file_month")

# Schemas of the feeds that support streaming reads, which need a schema before any file arrives.
FEED_COLUMNS = {
    "taxi_trips": {**TRIP_COLUMNS, "file_year": "int", "file_month": "int"},
    "customer_staging": {
        "change_id": "bigint",
        "customer_id": "bigint",
        "customer_name": "string",
        "city": "string",
        "department": "string",
        "changed_on": "date",
        "batch_date": "date",
    },
    "food_orders": {
        "order_id": "bigint",
        "revision": "int",
        "customer_id": "bigint",
        "restaurant_id": "bigint",
        "rider_id": "bigint",
        "ordered_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "items_ordered": "int",
        "total_amount": "decimal(10,2)",
        "delivery_fee": "decimal(10,2)",
        "order_status": "string",
        "payment_method": "string",
    },
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of a feed in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an entire feed using the schema stored in its files."""
    return spark.read.parquet(input_path(data_dir, name))
