"""Data profiling helpers.

Profiles are lists of aggregate expressions, so any number of them can be computed in a single
scan, either in one ``agg`` or during a write via ``observe``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.numbers import finite_or_null, is_finite
from starkiln.operators.joins import union_by_name


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Build a ``null_<column>`` count for each column. NaN is not counted as null."""
    return [F.count_if(F.isnull(name)).alias(f"null_{name}") for name in columns]


def match_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one aggregate per named condition, counting the rows that satisfy it."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def numeric_statistics(column: str) -> Column:
    """Aggregate finite values into a struct of count, mean, sample stddev, min and max."""
    value = F.col(column).cast("double")
    finite = finite_or_null(value)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count(finite).alias("value_count"),
        F.count_if(~is_finite(value)).alias("non_finite"),
        F.avg(finite).alias("mean_value"),
        F.stddev_samp(finite).alias("std_dev"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
    )


def describe_numeric(
    df: DataFrame, columns: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``numeric_statistics`` per group and column."""
    statistics = F.array(*map(numeric_statistics, columns)).alias("_statistics")
    return df.groupBy(*by).agg(statistics).select(*by, F.inline("_statistics"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's shape by ``table_name``, plus a 'TOTAL' row summing the row counts."""
    shapes = union_by_name(
        table_shape(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    is_detail_row = F.grouping("table_name") == 0
    inventory = shapes.rollup("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.when(is_detail_row, F.max("column_count")).alias("column_count"),
    )
    return inventory.fillna({"table_name": "TOTAL"})
