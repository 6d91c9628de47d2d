"""Match dates to the periods that contain them, without a range join.

A join on ``start <= day < end`` compares every day of a key with every period of that key. This
module uses an interval tree instead (Kriegel, Pötke and Seidl, "Managing Intervals Efficiently in
Object-Relational Databases", 2000). The timeline is bisected recursively, and each period is
assigned the *level* of the first split point it spans. Left of that split it covers the days from
its start onward; right of it, the days before its end. Each is a one-sided condition, which a
running aggregate evaluates for all days in that half at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.operators.joins import union_by_name


def match_covering_periods(
    df: DataFrame,
    day: str,
    periods: DataFrame,
    key: str,
    bounds: tuple[str, str],
    value: Column,
) -> DataFrame:
    """Count the covering periods per key and day (``matches``), with max ``value`` as ``best``.

    ``bounds`` names the inclusive start and exclusive end columns. Periods may overlap. Days not
    covered by any period are omitted.
    """
    start, end = map(_day_number, bounds)
    level = F.length(F.bin(start.bitwiseXOR(end))) - 1
    indexed_periods = periods.filter(start < end).withColumn("_level", level)
    endpoints = (
        indexed_periods.withColumn("_day", F.explode(F.array(start, end)))
        .groupBy(key, "_level", "_day")
        .agg(F.count("*").alias("matches"), F.max(value).alias("best"))
    )
    query_points = (
        df.select(key, day)
        .dropna()
        .distinct()
        .join(indexed_periods.select(key, "_level").distinct(), key)
        .withColumn("_day", _day_number(day))
    )

    # Place query points just after same-day endpoints, making starts inclusive and ends exclusive.
    # Each half is scanned toward its split point and has at most two rows per calendar day.
    half_id = F.call_function("shiftright", "_day", "_level")
    position = 2 * F.col("_day") + F.isnotnull(day).cast("int")
    scan_order = F.when(half_id % 2 == 0, position).otherwise(-position)
    running_window = Window.partitionBy(key, "_level", half_id).orderBy(scan_order)
    aggs = {"matches": F.sum("matches"), "best": F.max("best")}
    return (
        union_by_name([endpoints, query_points])
        .withColumns({name: agg.over(running_window) for name, agg in aggs.items()})
        .filter(F.isnotnull(day) & F.isnotnull("matches"))
        .groupBy(key, day)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )


def _day_number(day: str) -> Column:
    """Return the days since the Unix epoch, offset to be non-negative."""
    return F.unix_date(day).cast("long") + 2**31
