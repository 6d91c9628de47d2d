"""Exact quantiles per group, computed from value counts.

Sorting a group's rows would send a skewed group to a single task. Values in whole cents or seconds
have much lower cardinality, and counting them only needs a shuffle with partial aggregation.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def value_counts(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct value in each group."""
    return df.groupBy(*group_by, value_col).agg(F.count("*").alias("occurrences"))


def quantiles_of_counts(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's ``value_count`` n and, for each named quantile p, the value at rank n * p.

    Ranks are 1-based and rounded up, so the median of an even number of values is the lower
    middle one. Nulls are ignored. ``extra_aggs`` are additional aggregates over ``counts``.
    """
    window = Window.partitionBy(*group_by)
    weight = F.when(F.isnotnull(value_col), F.col("occurrences")).otherwise(0)
    cumulative_counts = counts.withColumns(
        {
            "_through": F.sum(weight).over(window.orderBy(value_col)),
            "_all": F.sum(weight).over(window),
        }
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_quantile = (
            F.col("_through") * quantile.denominator
            >= F.col("_all") * quantile.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return cumulative_counts.groupBy(*group_by).agg(
        F.sum(weight).alias("value_count"),
        *(
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        *extra_aggs,
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group from unaggregated rows. See ``quantiles_of_counts``."""
    return quantiles_of_counts(
        value_counts(df, group_by, value_col), group_by, value_col, quantiles
    )
