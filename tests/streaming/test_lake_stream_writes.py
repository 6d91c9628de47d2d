from datetime import datetime

from starkiln.sources.inputs import read_input
from starkiln.streaming.runtime import StreamRun, await_queries, stream_input
from starkiln.streaming.trips import start_lake_stream
from tests.feeds import ZONES, make_trip, write_feeds
from tests.helpers import row_multiset


def test_lake_stream_starts_with_concurrent_partition_writers(spark, tmp_path):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.unset(config_key)
    trips = [make_trip(datetime(2024, month, 10)) for month in (1, 2, 1, 2)]
    data_dir = write_feeds(tmp_path, {"taxi_trips": trips, "taxi_zones": ZONES})
    raw_df = stream_input(spark, data_dir, "taxi_trips")
    zones_df = read_input(spark, data_dir, "taxi_zones")
    layer_paths = [str(tmp_path / name) for name in ("silver", "gold")]

    queries = start_lake_stream(
        raw_df, zones_df, *layer_paths, StreamRun.scratch(spark)
    )
    await_queries(*queries)

    # The sink's sort appears in no query plan, so check the config that controls it in the stream's cloned session.
    for query, layer_path in zip(queries, layer_paths, strict=True):
        stream_session = query._jsq.streamingQuery().lastExecution().sparkSession()
        assert int(stream_session.conf().get(config_key)) > 2
        assert row_multiset(spark.read.parquet(layer_path).select("pickup_month")) == {
            (1,): 2,
            (2,): 2,
        }
