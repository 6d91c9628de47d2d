"""Estimate the size of a DataFrame without executing it."""

from pyspark.sql import DataFrame

from starkiln.sources.files import MIB

# Tables below this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_BROADCAST_BYTES = 1 * MIB


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: input file size, scaled to the projected columns.

    Filters and aggregations do not lower the estimate, and joins multiply it. It ignores
    ``explode`` and compression, so it is only a useful bound for data with distinct keys, such as
    a lookup table: millions of identical rows compress to a few kilobytes.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    threshold = max(sql_conf.autoBroadcastJoinThreshold(), ALWAYS_BROADCAST_BYTES)
    return estimated_bytes(df) <= threshold
