"""Data quality gates: ordered count-based checks, computed in one scan per table."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.functions.columns import ColumnOrName, as_column
from starkiln.functions.labels import first_matching_label
from starkiln.functions.predicates import not_in
from starkiln.operators.joins import union_by_name
from starkiln.sources.scratch import materialize

_REPORT_COLUMNS = ("check_no", "check_name", "observed", "passed", "first_failure")


class QualityGateError(JobError):
    """Raised when a check fails in an enforced quality gate."""

    def __init__(
        self, check_name: str, observed: int, group: dict[str, object]
    ) -> None:
        group_details = "".join(f", {name} {value}" for name, value in group.items())
        super().__init__(
            f"check {check_name} failed: observed {observed}{group_details}"
        )
        self.check_name = check_name
        self.observed = observed
        self.group = group


@dataclass(frozen=True)
class Check:
    """A named count metric and its pass condition. By default the count must be zero."""

    name: str
    observed: Column
    passes: Callable[[Column], Column] = lambda observed: observed == 0

    def report_only(self) -> "Check":
        """Return a copy of this check that reports its count but never fails."""
        return replace(self, passes=lambda observed: F.lit(True))


def check_min_rows(name: str, threshold: int) -> Check:
    """Check that the row count is strictly greater than ``threshold``."""
    return Check(name, F.count("*"), lambda observed: observed > threshold)


def check_counts_match(name: str, other_check: str) -> Check:
    """Check that the row count equals the count observed by another check in the same gate."""
    return Check(name, F.count("*"), lambda observed: observed == F.col(other_check))


def check_positive(name: str, column: ColumnOrName) -> Check:
    """Check that all values are greater than zero. Nulls and NaNs pass."""
    return Check(name, F.count_if(as_column(column) <= 0))


def check_not_null(name: str, column: ColumnOrName) -> Check:
    """Check that the column contains no nulls."""
    return Check(name, F.count_if(F.isnull(column)))


def check_equals(name: str, column: ColumnOrName, expected: Column | int) -> Check:
    """Check that all values equal ``expected``. Nulls pass."""
    return Check(name, F.count_if(as_column(column) != expected))


def check_time_order(name: str, start: ColumnOrName, end: ColumnOrName) -> Check:
    """Check that ``start`` is strictly before ``end``. Nulls pass."""
    return Check(name, F.count_if(as_column(start) >= as_column(end)))


def check_accepted_values(
    name: str, column: ColumnOrName, accepted: Iterable[object]
) -> Check:
    """Check that all values are in ``accepted``. Nulls pass."""
    return Check(name, F.count_if(not_in(column, accepted)))


def run_quality_gate(
    checks_by_table: Sequence[tuple[DataFrame, Sequence[Check]]],
    group_by: Sequence[str] = (),
    expected_groups: DataFrame | None = None,
) -> DataFrame:
    """Run checks on one or more tables and return a report with one row per group and check.

    The report has ``check_no``, ``check_name``, ``observed``, ``passed`` and ``first_failure``.
    Groups listed in ``expected_groups`` are reported even if no table has a row for them.
    """
    checks = [check for _, table_checks in checks_by_table for check in table_checks]
    metric_dfs = [
        df.groupBy(*group_by).agg(
            *(check.observed.alias(check.name) for check in table_checks)
        )
        for df, table_checks in checks_by_table
    ]
    if expected_groups is not None:
        metric_dfs.append(expected_groups.select(*group_by))
    totals = [
        F.coalesce(F.sum(check.name), F.lit(0)).alias(check.name) for check in checks
    ]
    counts = union_by_name(metric_dfs).groupBy(*group_by).agg(*totals)

    passed = {check.name: check.passes(F.col(check.name)) for check in checks}
    check_results = [
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            F.col(name).alias("observed"),
            passed[name].alias("passed"),
        )
        for check_no, name in enumerate(passed, start=1)
    ]
    first_failed_check = first_matching_label(
        {name: ~condition for name, condition in passed.items()}
    ).alias("_stopped_by")
    report = counts.select(
        *group_by, first_failed_check, F.inline(F.array(*check_results))
    )
    is_first_failure = F.col("check_name").eqNullSafe(F.col("_stopped_by"))
    return report.withColumn("first_failure", is_first_failure).select(
        *group_by, *_REPORT_COLUMNS
    )


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` for the first failed check in the first failing group.

    If all checks pass, return the materialized report so it can be shown without rerunning them.
    """
    group_by = [name for name in report.columns if name not in _REPORT_COLUMNS]
    materialized = materialize(report)
    failure = (
        materialized.filter("first_failure").orderBy(*group_by, "check_no").first()
    )
    if failure is not None:
        raise QualityGateError(
            failure["check_name"],
            failure["observed"],
            {name: failure[name] for name in group_by},
        )
    return materialized
