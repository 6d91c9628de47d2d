"""Standardize raw data and validate it against named data quality rules.

Rules map a name to a condition that valid rows satisfy. A null result counts as a failure.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.labels import all_matching_labels
from starkiln.functions.numbers import divide_half_up, round_half_up
from starkiln.functions.predicates import all_of, is_false_or_null

Rules = Mapping[str, Column]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null instead of failing the job."""
    casts = [
        (name, dtype) for name, dtype in types.items() if (name, dtype) not in df.dtypes
    ]
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in casts})


def round_measures(df: DataFrame, columns: Iterable[str], scale: int = 2) -> DataFrame:
    """Round columns to ``scale`` decimal places, with ties rounded away from zero."""
    return df.withColumns({name: round_half_up(name, scale) for name in columns})


def accepted_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_of(rules.values()))


def rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return invalid rows with ``first_reason`` and ``reasons`` (all failed rules, in order)."""
    reasons = all_matching_labels(
        {name: is_false_or_null(rule) for name, rule in rules.items()}
    )
    rejected = df.filter(is_false_or_null(all_of(rules.values()))).withColumn(
        "reasons", reasons
    )
    first_reason = F.substring_index("reasons", ",", 1).alias("first_reason")
    return rejected.select(*df.columns, first_reason, "reasons")


def summarize_rule_counts(
    df: DataFrame, rules: Rules, by: Sequence[str], detail: str
) -> DataFrame:
    """Count accepted and rejected rows per ``by`` group and ``detail`` value.

    Each group also gets a subtotal row, in which ``is_total`` is true.
    """
    counts = df.groupBy(*by, detail).agg(
        F.count("*").alias("rows_in"),
        F.count_if(all_of(rules.values())).alias("rows_kept"),
    )
    totals = counts.groupingSets([[*by, detail], list(by)], *by, detail).agg(
        (F.grouping(detail) == 1).alias("is_total"),
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_kept").alias("rows_kept"),
    )
    removed_count = F.col("rows_in") - F.col("rows_kept")
    per_mille = divide_half_up(removed_count * 1000, F.col("rows_in"))
    return totals.withColumns(
        {
            "rows_removed": removed_count,
            "removed_pct": (per_mille / 10).cast("decimal(4,1)"),
        }
    )
