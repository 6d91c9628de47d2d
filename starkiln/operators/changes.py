"""Update, merge and change data capture operations as DataFrame transformations.

Results include the ``CHANGE`` column, from which a versioned table derives its row metrics.
Comparisons are exact and null-safe: null equals only null, and NaN equals only NaN.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.functions.labels import first_matching_label
from starkiln.functions.predicates import is_distinct_from
from starkiln.operators.joins import lookup_join, union_by_name
from starkiln.sources.sizes import fits_broadcast
from starkiln.sources.versioned import CHANGE, INSERTED, UPDATED

# Audit columns that upserts maintain on every row.
LAST_BATCH = "last_batch"
TIMES_REPLACED = "times_replaced"


class RepeatedKeyError(JobError):
    """A merge source contains duplicate keys, so the result would depend on row order."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``RepeatedKeyError`` if a key occurs more than once."""
    duplicate = (
        df.groupBy(key).agg(F.count(key).alias("_rows")).filter("_rows > 1").first()
    )
    if duplicate is not None:
        raise RepeatedKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['_rows']} times"
        )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows matching ``condition``. Every expression sees the original values.

    A column that does not exist yet is added, and is null in non-matching rows.
    """
    updates = {
        name: F.when(condition, value).otherwise(
            F.col(name) if name in df.columns else None
        )
        for name, value in assignments.items()
    }
    return df.withColumns({**updates, CHANGE: F.when(condition, UPDATED)})


def match_source(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Left join the source row onto each target row as a ``source`` struct, null if unmatched."""
    return lookup_join(target, source.select(key, F.struct("*").alias("source")), key)


def upsert(target: DataFrame, batch: DataFrame, key: str, batch_no: int) -> DataFrame:
    """Upsert a batch into ``target``, inserting new keys and updating changed rows.

    Both sides must have one row per key. ``target`` has the batch's columns plus the audit columns.
    If the batch is small, only the matching target rows are shuffled.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(target) or not fits_broadcast(batch_keys):
        return _upsert_by_join(target, batch, key, batch_no)
    matched, unmatched = (
        target.join(F.broadcast(batch_keys), key, how) for how in ("semi", "anti")
    )
    return union_by_name(
        [_upsert_by_join(matched, batch, key, batch_no), unmatched]
    ).select(*target.columns, CHANGE)


def prepare_for_upserts(df: DataFrame, batch_template: DataFrame) -> DataFrame:
    """Extend a table's initial load with any missing batch columns and the audit columns."""
    widened = union_by_name([df, batch_template.filter(F.lit(False))])
    return widened.withColumns(
        {LAST_BATCH: F.lit(None).cast("int"), TIMES_REPLACED: F.lit(0)}
    )


def pair_versions(
    old: DataFrame, new: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Return one row per key with ``before`` and ``after`` structs of the common columns."""
    row_struct = F.struct(
        *(name for name in new.columns if name in old.columns and name != key)
    )
    return old.select(key, row_struct.alias("before")).join(
        new.select(key, row_struct.alias("after")), key, how
    )


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the rows that differ between two table snapshots, each with its ``change_type``.

    The change types are 'insert', 'delete', and the pair 'update_before' and 'update_after'.
    """
    return _to_change_feed(pair_versions(old, new, key, "full"), [key])


def change_feed(
    base: DataFrame, batches: DataFrame, key: str, batch_col: str
) -> DataFrame:
    """Return the changes each batch would make if all were upserted into ``base`` in order.

    Equivalent to ``changes_between`` on each pair of consecutive snapshots, without building the
    snapshots. Only keys present in a batch are processed, with at most one row per key and batch.
    """
    affected = base.join(batches.select(key).distinct(), key, "left_semi")
    history = union_by_name([affected, batches.dropDuplicates([key, batch_col])])
    after = F.struct(
        *(name for name in history.columns if name not in (key, batch_col))
    )
    before = F.lag(after).over(Window.partitionBy(key).orderBy(batch_col))
    pairs = history.select(batch_col, key, before.alias("before"), after.alias("after"))
    return _to_change_feed(pairs.filter(F.isnotnull(batch_col)), [batch_col, key])


def _upsert_by_join(
    target: DataFrame, batch: DataFrame, key: str, batch_no: int
) -> DataFrame:
    value_cols = [name for name in batch.columns if name != key]
    joined = target.select(
        key, F.struct(*value_cols).alias("_old"), LAST_BATCH, TIMES_REPLACED
    ).join(batch.select(key, F.struct(*value_cols).alias("_new")), key, "full")
    is_insert = F.isnull("_old")
    is_update = (
        F.isnotnull("_old") & F.isnotnull("_new") & is_distinct_from("_old", "_new")
    )
    return joined.select(
        key,
        *(F.coalesce("_new", "_old")[name].alias(name) for name in value_cols),
        F.when(is_insert | is_update, batch_no)
        .otherwise(F.col(LAST_BATCH))
        .alias(LAST_BATCH),
        (F.coalesce(TIMES_REPLACED, F.lit(0)) + is_update.cast("int")).alias(
            TIMES_REPLACED
        ),
        first_matching_label({INSERTED: is_insert, UPDATED: is_update}).alias(CHANGE),
    ).select(*target.columns, CHANGE)


def _to_change_feed(pairs: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    def make_event(change_type: str, row_col: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"), F.col(row_col).alias("_row")
        )

    events = (
        F.when(F.isnull("before"), F.array(make_event("insert", "after")))
        .when(F.isnull("after"), F.array(make_event("delete", "before")))
        .otherwise(
            F.array(
                make_event("update_before", "before"),
                make_event("update_after", "after"),
            )
        )
    )
    changed = pairs.filter(is_distinct_from("before", "after"))
    return changed.select(*id_cols, F.inline(events)).select(
        *id_cols, "change_type", "_row.*"
    )
