"""Reload one month of the lake from a corrected delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.dedupe import group_duplicates
from starkiln.plans.lake.bronze import MIN_DELIVERY_BYTES
from starkiln.plans.lake.gold import FACT_KEY
from starkiln.plans.lake.run import Lake, month_totals
from starkiln.plans.lake.silver import PICKUP_MONTH
from starkiln.sources.monthly import Month
from starkiln.sources.scratch import materialize


def reload_month(
    lake: Lake,
    month: Month,
    source: str,
    zones: DataFrame,
    min_bytes: int = MIN_DELIVERY_BYTES,
) -> DataFrame:
    """Overwrite one month in bronze, silver and gold without running the quality gates.

    Returns a report of each gold month's row count and revenue before and after the reload.
    ``unique_keys`` counts the month's rows whose surrogate key is unique across the fact table.
    """
    totals_before = materialize(month_totals(lake.gold.fact.read()))
    lake.land(month, source, min_bytes)
    lake.rebuild([month], zones)

    facts = lake.gold.fact.read()
    month_cols = list(PICKUP_MONTH)
    is_reloaded = (F.col("pickup_year") == month.year) & (
        F.col("pickup_month") == month.month
    )
    return (
        month_totals(facts)
        .toDF(*month_cols, "rows_after", "revenue_after")
        .join(
            totals_before.toDF(*month_cols, "rows_before", "revenue_before"),
            month_cols,
            "left",
        )
        .join(_count_unique_keys(facts), month_cols, "left")
        .fillna(0)
        .select(
            *month_cols,
            is_reloaded.alias("reloaded"),
            "rows_before",
            "rows_after",
            "revenue_before",
            "revenue_after",
            "unique_keys",
        )
    )


def _count_unique_keys(facts: DataFrame) -> DataFrame:
    month_aggs = (F.min(name).alias(name) for name in PICKUP_MONTH)
    key_counts = group_duplicates(facts, [FACT_KEY], *month_aggs)
    return key_counts.groupBy(*PICKUP_MONTH).agg(
        F.count_if(F.col("copies") == 1).alias("unique_keys")
    )
