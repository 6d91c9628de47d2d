"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle (up to its
    ``windowGroupLimitThreshold``, 1,000 by default), so a large group is never shuffled in full
    to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
