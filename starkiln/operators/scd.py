"""Merge staged records into slowly changing dimensions (SCD) of types 1, 2 and 3.

A type 2 dimension has one row per version, with ``surrogate_key``, ``start_date``, ``end_date``
and ``is_current``. The start date is inclusive and the end date is exclusive. Comparisons are
exact and null-safe.

``daily`` inputs hold at most one row per member and day, so a member's window partition is bounded
by the number of days, regardless of how many records or versions that member has.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.labels import first_matching_label
from starkiln.functions.predicates import is_distinct_from
from starkiln.operators.changes import update_where
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.operators.keys import max_key, number_rows
from starkiln.sources.scratch import materialize
from starkiln.sources.versioned import CHANGE, INSERTED, UPDATED

OPEN_END = date(9999, 12, 31)


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key, its attributes, and the subset tracked for changes."""

    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def state(self) -> Column:
        """The tracked attributes as a struct, for change detection."""
        return F.struct(*self.tracked)


def scd1_apply(
    members: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert staged records into a type 1 dimension. Both inputs must have one row per member."""
    attributes = F.struct(*dimension.attributes)
    joined = members.select(dimension.key, attributes.alias("_old")).join(
        staged.select(dimension.key, attributes.alias("_new")), dimension.key, "full"
    )
    merged = F.coalesce("_new", "_old")
    return joined.select(
        dimension.key,
        *(merged[name].alias(name) for name in dimension.attributes),
        first_matching_label(
            {INSERTED: F.isnull("_old"), UPDATED: is_distinct_from("_old", merged)}
        ).alias(CHANGE),
    )


def build_versions(daily: DataFrame, dimension: Dimension, date_col: str) -> DataFrame:
    """Collapse daily records into type 2 versions without gaps or overlaps.

    A version starts at a member's first record and at each change in a tracked attribute. Returns
    the first row of each version with ``start_date``, ``end_date`` and ``is_current`` added.
    """
    window = Window.partitionBy(dimension.key).orderBy(date_col)
    is_new_version = is_distinct_from(
        dimension.state, F.lag(dimension.state).over(window)
    )
    versions = (
        daily.withColumn("_opens", is_new_version).filter("_opens").drop("_opens")
    )
    next_start = F.lead(date_col).over(window)
    return versions.withColumns(
        {
            "start_date": F.col(date_col),
            "end_date": F.coalesce(next_start, F.lit(OPEN_END)),
            "is_current": next_start.isNull(),
        }
    )


def scd2_apply(
    history: DataFrame,
    daily: DataFrame,
    dimension: Dimension,
    date_col: str,
    max_surrogate_key: Column | None = None,
) -> DataFrame:
    """Merge any number of daily batches into a type 2 dimension in one pass.

    Equivalent to merging each day in order. No rows are deleted, and changes that only affect
    untracked attributes are ignored. ``history`` may be a subset containing the staged members'
    current rows; in that case, pass the full dimension's ``max_surrogate_key``.
    """
    if max_surrogate_key is None:
        max_surrogate_key = max_key(history, "surrogate_key")
    staged = daily.select(
        dimension.key, *dimension.attributes, F.col(date_col).alias("start_date")
    )
    versions = materialize(build_versions(staged, dimension, "start_date"))
    updated_history = scd2_close(history, versions, dimension)
    return union_by_name(
        [
            updated_history,
            scd2_new_versions(history, versions, dimension, max_surrogate_key),
        ]
    )


def scd2_close(
    history: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Close each current row on the date of the first staged change to its tracked attributes."""
    summary = F.struct(
        dimension.state.alias("state"),
        "start_date",
        F.when(~F.col("is_current"), F.col("end_date")).alias("next_change"),
    )
    first_versions = versions.groupBy(dimension.key).agg(
        F.min_by(summary, "start_date").alias("_first")
    )
    state_matches = dimension.state == F.col("_first.state")
    close_date = F.when(state_matches, F.col("_first.next_change")).otherwise(
        F.col("_first.start_date")
    )
    current = update_where(
        lookup_join(history.filter("is_current"), first_versions, dimension.key),
        close_date.isNotNull(),
        {"end_date": close_date, "is_current": F.lit(False)},
    )
    return union_by_name([history.filter(~F.col("is_current")), current.drop("_first")])


def scd2_new_versions(
    history: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    max_surrogate_key: Column,
) -> DataFrame:
    """Return the staged versions to insert, with new surrogate keys.

    A member's first staged version is skipped if its tracked attributes match a current row. Keys
    are assigned consecutively after ``max_surrogate_key``, ordered by start date and business key.
    """
    is_first = F.col("start_date") == F.min("start_date").over(
        Window.partitionBy(dimension.key)
    )
    member_state = F.struct(dimension.key, *dimension.tracked)
    current = (
        history.filter("is_current").select(member_state.alias("_current")).distinct()
    )
    new_versions = versions.withColumn("_is_first", is_first).join(
        current, (member_state == F.col("_current")) & F.col("_is_first"), "left_anti"
    )
    numbered = number_rows(
        new_versions.drop("_is_first"), ["start_date", dimension.key], "surrogate_key"
    )
    new_key = F.col("surrogate_key") + max_surrogate_key
    return numbered.withColumns({"surrogate_key": new_key, CHANGE: F.lit(INSERTED)})


def classify_changes(
    history: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify staged rows by how a type 2 merge would handle them. Expects one row per member.

    Adds ``rows_to_close`` and ``change_class``: 'new', 'returning' (no current row), 'changed',
    'name_only' (only untracked attributes differ) or 'unchanged'.
    """
    attributes = F.struct(*dimension.attributes)
    incoming = staged.select(
        dimension.key, dimension.state.alias("_state"), attributes.alias("_values")
    )
    is_current = F.col("is_current")
    match_counts = (
        lookup_join(history, incoming, dimension.key, "inner")
        .groupBy(dimension.key)
        .agg(
            F.count_if(is_current).alias("_current"),
            F.count_if(is_current & (dimension.state == F.col("_state"))).alias(
                "_agreeing"
            ),
            F.count_if(is_current & (attributes == F.col("_values"))).alias(
                "_identical"
            ),
        )
    )
    class_conditions = {
        "new": F.isnull("_current"),
        "returning": F.col("_current") == 0,
        "changed": F.col("_agreeing") == 0,
        "name_only": F.col("_identical") == 0,
    }
    return staged.join(match_counts, dimension.key, "left").select(
        *staged.columns,
        first_matching_label(class_conditions, "unchanged").alias("change_class"),
        F.coalesce(F.col("_current") - F.col("_agreeing"), F.lit(0)).alias(
            "rows_to_close"
        ),
    )


def scd3_initialize(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Initialize a type 3 dimension with null ``previous_<x>`` and ``<x>_changed_on`` columns."""
    columns = [F.col(dimension.key)]
    for name in dimension.attributes:
        columns.append(F.col(name))
        if name in dimension.tracked:
            columns.append(
                F.lit(None).cast(members.schema[name].dataType).alias(_previous(name))
            )
            columns.append(
                F.lit(None).cast("date").alias(_changed_on_column_name(name))
            )
    return members.select(*columns)


def scd3_apply(
    members: DataFrame, daily: DataFrame, dimension: Dimension, date_col: str
) -> DataFrame:
    """Merge any number of daily batches into a type 3 dimension in one pass.

    Each tracked attribute keeps its own previous value and the date of its latest change.
    """
    states = union_by_name(
        [members, daily.select(dimension.key, *dimension.attributes, date_col)]
    )
    window = Window.partitionBy(dimension.key).orderBy(F.asc_nulls_first(date_col))
    is_existing = F.isnull(date_col)
    for name in dimension.tracked:
        previous = F.lag(F.struct(name)).over(window)
        existing_change = F.struct(_previous(name), _changed_on_column_name(name))
        change = F.struct(
            previous[name].alias(_previous(name)),
            F.col(date_col).alias(_changed_on_column_name(name)),
        )
        states = states.withColumn(
            f"_change_{name}",
            F.when(is_existing, existing_change).when(
                previous != F.struct(name), change
            ),
        )

    attributes = F.struct(*dimension.attributes)
    latest_changes = [
        F.max_by(change, F.when(F.isnotnull(change), F.struct(date_col))).alias(change)
        for change in (f"_change_{name}" for name in dimension.tracked)
    ]
    latest_states = states.groupBy(dimension.key).agg(
        F.max_by(attributes, F.struct(date_col)).alias("_new"),
        F.max(F.when(is_existing, F.struct(*members.columns))).alias("_old"),
        *latest_changes,
    )
    flattened = latest_states.select(
        dimension.key,
        "_old",
        "_new.*",
        *(f"_change_{name}.*" for name in dimension.tracked),
    )
    change_conditions = {
        INSERTED: F.isnull("_old"),
        UPDATED: is_distinct_from("_old", F.struct(*members.columns)),
    }
    return flattened.select(
        *members.columns, first_matching_label(change_conditions).alias(CHANGE)
    )


def _previous(name: str) -> str:
    return f"previous_{name}"


def _changed_on_column_name(name: str) -> str:
    return f"{name}_changed_on"
