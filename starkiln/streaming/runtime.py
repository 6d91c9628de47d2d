"""Helpers for reading feeds as streams and writing them to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starkiln.operators.joins import filter_by_keys
from starkiln.operators.maintenance import compact
from starkiln.operators.table_writes import merge_and_reduce, replace_keys
from starkiln.session import fewer_shuffle_partitions
from starkiln.sources.files import is_folder
from starkiln.sources.inputs import FEED_COLUMNS, input_path
from starkiln.sources.literal import literal_table
from starkiln.sources.schema import column_list
from starkiln.sources.scratch import cached, scratch_folder
from starkiln.sources.versioned import VersionedTable

# Cap the micro-batch size so that an interruption while processing a backlog loses little work.
MAX_BATCH_BYTES = 256 * 1024**3

# A transformation that processes each key's rows independently of all other keys.
PerKeyTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    With an ``interval`` such as "1 minute", the query runs until stopped. Without one, it processes
    the available files and terminates. Every job needs its own checkpoint.

    A streaming aggregation has one state store partition per shuffle partition, and each writes
    files in every micro-batch. ``state_partitions`` lowers that count while the query starts.
    """

    checkpoint: str
    interval: str | None = None
    compact_every: int = 100
    state_partitions: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a one-off run with its checkpoint in scratch storage."""
        return cls(scratch_folder(spark, "stream"))

    def writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        """Return a stream writer with this run's trigger and its own checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.checkpoint}/{name}"
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        *tables: VersionedTable,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID.

        The stream is the only writer to ``tables``, so it also compacts them periodically.
        """

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                for table in tables:
                    compact(table)

        return (
            self.writer(stream_df, "batches")
            .outputMode(mode)
            .foreachBatch(process_and_compact)
            .start()
        )

    def keep_summary(
        self, summary_df: DataFrame, table: VersionedTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Sync a table with a streaming aggregation, upserting only the groups that changed."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as updates_df:
                replace_keys(table, updates_df.select(*keys), updates_df)

        table.ensure(summary_df.schema)
        with fewer_shuffle_partitions(summary_df.sparkSession, self.state_partitions):
            return self.for_each_batch(summary_df, upsert_batch, table, mode="update")

    def keep_reduced(
        self,
        stream_df: DataFrame,
        key: str,
        table: VersionedTable,
        reduce_fn: PerKeyTransform,
    ) -> StreamingQuery:
        """Maintain a table as ``reduce_fn`` over all rows so far, recomputing only incoming keys.

        The table holds all streaming state, so it is not limited by executor capacity. It is
        range-partitioned by key, and a micro-batch touches only the ranges containing its keys.
        ``reduce_fn`` must be insensitive to row order, duplicates and previously reduced input.
        """
        table.ensure(_infer_result_schema(stream_df, reduce_fn), key=key)
        return self.for_each_batch(
            stream_df,
            lambda batch_df, _: merge_and_reduce(table, batch_df, key, reduce_fn),
            table,
        )

    def keep_derived(
        self,
        stream_df: DataFrame,
        key: str,
        state_table: VersionedTable,
        reduce_fn: PerKeyTransform,
        result_table: VersionedTable,
        derive_fn: PerKeyTransform,
    ) -> StreamingQuery:
        """Maintain ``state_table`` as in ``keep_reduced``, and derive ``result_table`` from it."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _, rewritten_df = state_table.read_rewritten(
                merge_and_reduce(state_table, batch_df, key, reduce_fn).number
            )
            keys = batch_df.select(key).distinct()
            replace_keys(
                result_table, keys, filter_by_keys(derive_fn(rewritten_df), keys)
            )

        state_table.ensure(_infer_result_schema(stream_df, reduce_fn), key=key)
        result_table.ensure(
            _infer_result_schema(state_table.read(), derive_fn), key=key
        )
        return self.for_each_batch(stream_df, process_batch, state_table, result_table)


def read_feed_stream(
    spark: SparkSession, path: str, feed: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the feed's declared schema."""
    if not is_folder(spark, path):
        # Spark's file source accepts only directories and globs, so wrap a single file in a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(column_list(FEED_COLUMNS[feed]))
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the named feed under ``data_dir`` as a stream."""
    return read_feed_stream(spark, input_path(data_dir, feed), feed)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _infer_result_schema(df: DataFrame, transform: PerKeyTransform) -> StructType:
    return transform(literal_table(df.sparkSession, [], df.schema)).schema
