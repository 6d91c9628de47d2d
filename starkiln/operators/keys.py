"""Generate surrogate keys and row numbers without moving all data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.clock import month_number
from starkiln.functions.columns import ColumnOrName
from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import materialize

# Layout of the 63-bit monthly key: 341 years of months, 2 million tasks per load and
# a billion rows per task.
_MONTH_BITS, _TASK_BITS, _ROW_BITS = 12, 21, 30

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_SPARK_ROW_BITS = 33


def monthly_surrogate_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a non-consecutive key, unique within a load and across loads of different months.

    It requires no shuffle or lookup of existing keys. Its values depend on the input partitioning,
    so add it in the step that writes the rows.
    """
    partition_id = F.spark_partition_id().cast("long")
    row_index = F.monotonically_increasing_id() % (1 << _SPARK_ROW_BITS)
    period = F.pmod(month_number(year, month), F.lit(1 << _MONTH_BITS))
    key = (
        F.shiftleft(period, _TASK_BITS + _ROW_BITS)
        + F.shiftleft(partition_id, _ROW_BITS)
        + row_index
    )
    in_range = (partition_id < 1 << _TASK_BITS) & (row_index < 1 << _ROW_BITS)
    return F.when(in_range, key).otherwise(
        F.raise_error("too many tasks, or rows in a task")
    )


def max_key(df: DataFrame, key: str) -> Column:
    """Return the maximum key, or 0 if there is none, as a scalar subquery."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers, starting from 1 in each ``within`` group.

    ``row_number`` would sort each group in one task. Instead, rows are range-partitioned, sorted
    and materialized, then offset by their group's row count in the preceding partitions.
    Tied rows get consecutive numbers, and are split across partitions if there are many.
    """
    group_key = F.struct(*within) if within else F.lit(0)
    ordered = (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*within, *order_by, "_source")
        .select(
            *df.columns,
            group_key.alias("_group"),
            F.spark_partition_id().alias("_stretch"),
            F.monotonically_increasing_id().alias("_slot"),
        )
    )
    materialized = materialize(ordered)

    partition_stats = materialized.groupBy("_group", "_stretch").agg(
        F.count("*").alias("_size"), F.max("_slot").alias("_last_slot")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_stretch")
    )
    offsets = partition_stats.select(
        "_group", "_stretch", (running_count - F.col("_last_slot")).alias("_shift")
    )
    if within:
        with_offsets = lookup_join(
            materialized, materialize(offsets), ["_group", "_stretch"]
        )
    else:
        # Without groups there is only one offset per partition, so broadcasting is safe.
        with_offsets = materialized.join(F.broadcast(offsets), "_stretch")
    return with_offsets.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(name)
    )
