"""Audit, repair and query a stored SCD type 2 dimension whose history may be inconsistent.

A member can have any number of versions, and they may overlap. Every operator therefore first
aggregates them to one row per member and day (or month), applies its window functions, and joins
the result back. A member's versions are ordered by start date, end date and surrogate key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.clock import month_number_of
from starkiln.functions.predicates import is_distinct_from
from starkiln.operators.changes import update_where
from starkiln.operators.dedupe import latest_per_key
from starkiln.operators.joins import lookup_join
from starkiln.operators.periods import match_covering_periods
from starkiln.operators.scd import OPEN_END, Dimension
from starkiln.sources.scratch import materialize

# Month ends are encoded as a bitmask in a long. Bit 0 of each span is the month before the span.
_MONTHS_PER_SPAN = 60


def current_members(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the attributes of current rows, keeping the highest surrogate key per member."""
    current = history.filter("is_current").select(
        dimension.key, *dimension.attributes, "surrogate_key"
    )
    return latest_per_key(current, [dimension.key], ["surrogate_key"]).drop(
        "surrogate_key"
    )


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Return one row per version and ``problem`` found. Valid versions are omitted.

    The problems are 'negative_length', 'gap', 'overlap', 'flag_mismatch', 'several_current' and
    'no_current'. Gaps and overlaps are checked against the latest end date of all earlier versions.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    is_current = F.col("is_current")
    tiebreaker = _same_day_tiebreaker()
    daily_stats = history.groupBy(key, "start_date").agg(
        F.min(tiebreaker).alias("_first"),
        F.min(F.when(end >= start, tiebreaker)).alias("_first_reaching"),
        F.min(F.when(end > start, tiebreaker)).alias("_first_passing"),
        F.max(tiebreaker).alias("_last"),
        F.count_if(is_current).alias("_current"),
    )
    window = Window.partitionBy(key).orderBy("start_date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    daily_stats = daily_stats.withColumns(
        {
            "_reach": F.max("_last.end_date").over(preceding_window),
            "_is_last_day": F.lead("start_date").over(window).isNull(),
            "_current": F.sum("_current").over(Window.partitionBy(key)),
        }
    )

    has_earlier = F.isnotnull("_reach") | (F.col("_first") < tiebreaker)
    meets_or_overlaps = (F.col("_reach") >= start) | (
        F.col("_first_reaching") < tiebreaker
    )
    problem_conditions = {
        "negative_length": end < start,
        "gap": has_earlier & is_distinct_from(meets_or_overlaps, F.lit(True)),
        "overlap": (F.col("_reach") > start) | (F.col("_first_passing") < tiebreaker),
        "flag_mismatch": is_current != (end == OPEN_END),
        "several_current": is_current & (F.col("_current") > 1),
        "no_current": (F.col("_current") == 0)
        & F.col("_is_last_day")
        & (F.col("_last") == tiebreaker),
    }
    problem_labels = F.array(
        *(
            F.when(condition, problem)
            for problem, condition in problem_conditions.items()
        )
    )
    return (
        lookup_join(history, materialize(daily_stats), [key, "start_date"])
        .select("surrogate_key", F.explode(problem_labels).alias("problem"), key)
        .filter(F.isnotnull("problem"))
    )


def repair_history(history: DataFrame, key: str) -> DataFrame:
    """Set each version's end date to the next start date, and mark the last one open and current.

    No rows are added or removed, so all surrogate keys referenced by fact tables remain valid.
    """
    last_per_day = history.groupBy(key, "start_date").agg(
        F.max(_same_day_tiebreaker()).alias("_last")
    )
    next_day = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    joined = lookup_join(
        history,
        materialize(last_per_day.withColumn("_next_day", next_day)),
        [key, "start_date"],
    )
    is_last_of_day = F.col("_last") == _same_day_tiebreaker()
    next_start = F.when(is_last_of_day, F.col("_next_day")).otherwise(
        F.col("start_date")
    )
    expected_end = F.coalesce(next_start, F.lit(OPEN_END))
    expected_current = next_start.isNull()
    needs_repair = (F.col("end_date") != expected_end) | (
        F.col("is_current") != expected_current
    )
    repaired = update_where(
        joined, needs_repair, {"end_date": expected_end, "is_current": expected_current}
    )
    return repaired.drop("_last", "_next_day")


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each fact with ``columns`` from the dimension version valid on its date.

    If several versions match, use the latest start date, then the highest surrogate key.
    ``matches`` holds the number of matching versions. The lookup runs once per member and date,
    regardless of how many facts share them.
    """
    version = F.struct(
        "start_date", "surrogate_key", F.struct(*columns).alias("values")
    )
    matched = match_covering_periods(
        facts, date_col, history, key, ("start_date", "end_date"), version
    )
    lookup = matched.select(key, date_col, "best.values.*", "matches")
    return lookup_join(facts, materialize(lookup), [key, date_col]).fillna(
        {"matches": 0}
    )


def month_end_counts(
    history: DataFrame, dimension: Dimension, first_month: date, last_month: date
) -> DataFrame:
    """Count members by tracked attributes at each month end from ``first_month`` to ``last_month``.

    ``members`` counts each member once, using its valid version with the latest start date, then
    the highest surrogate key. ``arrivals`` counts those that were in a different group, or absent,
    at the previous month end. The month ends a version covers are encoded as a bitmask to avoid
    shuffling one row per month.
    """
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    key, tracked = dimension.key, dimension.tracked
    precedence = ["start_date", "surrogate_key"]
    coverage = _covered_month_ends(history, first_month, num_months).select(
        key, "_span", "_covered", *precedence, *tracked
    )
    candidates = latest_per_key(coverage, [key, "_span", "_covered"], precedence)

    higher_precedence_window = (
        Window.partitionBy(key, "_span")
        .orderBy(*map(F.desc, precedence))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = F.coalesce(
        F.bit_or("_covered").over(higher_precedence_window), F.lit(0)
    )
    counts_by_mask = (
        candidates.withColumn(
            "_held", F.col("_covered").bitwiseAND(F.bitwise_not(superseded_mask))
        )
        .groupBy(key, "_span", *tracked)
        .agg(F.bit_or("_held").alias("_held"))
        .groupBy("_span", "_held", *tracked)
        .agg(F.count("*").alias("_members"))
    )

    bit = F.col("_bit")
    month_offset = F.col("_span") + bit - 1
    month_end = F.last_day(F.add_months(F.lit(first_month), month_offset))
    arrival_flag = 1 - F.bit_get("_held", bit - 1)
    return (
        counts_by_mask.withColumn(
            "_bit", F.explode(F.sequence(F.lit(1), F.lit(_MONTHS_PER_SPAN)))
        )
        .filter((F.bit_get("_held", bit) == 1) & (month_offset < num_months))
        .groupBy(month_end.alias("month_end"), *tracked)
        .agg(
            F.sum("_members").alias("members"),
            F.sum(F.col("_members") * arrival_flag).alias("arrivals"),
        )
    )


def _same_day_tiebreaker() -> Column:
    return F.struct("end_date", "surrogate_key")


def _covered_month_ends(
    history: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Add per-span bitmasks of the month ends each version covers: [start month, end month)."""

    def build_mask_before(date_col: str) -> Column:
        bit = (
            month_number_of(date_col)
            - month_number_of(F.lit(first_month))
            + 1
            - F.col("_span")
        )
        clipped = F.least(F.greatest(bit, F.lit(0)), F.lit(_MONTHS_PER_SPAN + 1)).cast(
            "int"
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), clipped) - 1

    span_offsets = F.lit(list(range(0, max(num_months, 1), _MONTHS_PER_SPAN)))
    covered_mask = build_mask_before("end_date").bitwiseAND(
        F.bitwise_not(build_mask_before("start_date"))
    )
    return (
        history.withColumn("_span", F.explode(span_offsets))
        .withColumn("_covered", covered_mask)
        .filter(F.col("_covered") != 0)
    )
