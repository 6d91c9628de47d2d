"""Write operations for versioned tables. Each write commits one version atomically.

Only partition folders containing affected rows are rewritten. If the table is range-partitioned
on the merge key, the other partitions are also pruned from the read.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.functions.predicates import is_distinct_from
from starkiln.operators.changes import (
    match_source,
    require_unique,
    update_where,
    upsert,
)
from starkiln.operators.dedupe import latest_per_key, unseen_rows
from starkiln.operators.joins import filter_by_keys, union_by_name
from starkiln.sources.layout import KEY_FROM
from starkiln.sources.versioned import (
    CHANGE,
    INSERTED,
    SchemaMismatchError,
    TableSlice,
    Version,
    VersionedTable,
    data_file_folder,
)

_APPLIED, _FOLDER = "applied_batches", "_folder"


class BatchOrderError(JobError):
    """Raised when an out-of-order batch would overwrite a later batch that is already applied."""


class MergeReport(NamedTuple):
    """The committed version number and row counts of a merge."""

    version: int
    rows_matched: int
    rows_updated: int


def update_table(
    table: VersionedTable, condition: Column, assignments: Mapping[str, Column]
) -> Version:
    """Run ``UPDATE table SET assignments WHERE condition``, casting values to the column types."""
    if unknown_columns := sorted(
        set(assignments).difference(table.version().schema.names)
    ):
        raise SchemaMismatchError(
            f"the table has no column {', '.join(unknown_columns)}"
        )
    table_slice = _find_matching_slice(table, lambda df: df.filter(condition))
    updated = update_where(
        table_slice.rows, condition, _cast_to_table_schema(table, assignments)
    )
    return table.rewrite(table_slice, updated, "update")


def merge_update(
    table: VersionedTable,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    stamps: Sequence[str] = (),
) -> MergeReport:
    """Update ``columns`` from the source in matched rows where any of those columns differ.

    ``stamps`` are audit columns that are copied from the source but not compared. No rows are
    inserted. A source with duplicate keys is rejected.
    """
    require_unique(source, key)
    table_slice = slice_for_keys(table, source.select(key))
    observation = Observation()
    is_matched = F.isnotnull("source")
    assignments = _cast_to_table_schema(
        table, {name: F.col("source")[name] for name in (*columns, *stamps)}
    )
    is_changed = is_matched & is_distinct_from(
        F.struct(*columns), F.struct(*(assignments[n] for n in columns))
    )
    merged = update_where(
        match_source(table_slice.rows, source, key), is_changed, assignments
    )
    merged = merged.observe(observation, F.count_if(is_matched).alias("matched")).drop(
        "source"
    )
    version = table.rewrite(table_slice, merged, "merge")
    # Spark prunes empty stages from the plan, along with their observed metrics.
    rows_matched = (
        observation.get["matched"] if version.row_count > table_slice.other_rows else 0
    )
    return MergeReport(version.number, rows_matched, version.rows_updated)


def upsert_batches(
    table: VersionedTable, batches: DataFrame, key: str, batch_col: str
) -> None:
    """Upsert pending batches in order, committing one version per batch.

    Rows that share a key within a batch are treated as duplicates. The table must have been created
    from ``changes.prepare_for_upserts``. If interrupted, a rerun resumes with the next batch.
    """
    for batch_id in pending_batches(table, batch_ids(batches, batch_col)):
        batch = (
            batches.filter(F.col(batch_col) == batch_id)
            .drop(batch_col)
            .dropDuplicates([key])
        )
        table_slice = slice_for_keys(table, batch.select(key))
        upserted = upsert(table_slice.rows, batch, key, batch_id)
        table.rewrite(
            table_slice, upserted, "upsert", build_batch_progress(table, [batch_id])
        )


def deduplicate_table(
    table: VersionedTable, keys: Sequence[str], order_by: Sequence[str]
) -> Version:
    """Deduplicate the table by ``keys``, keeping the row with the highest ``order_by`` values."""
    table_slice = table.slice()
    return table.rewrite(
        table_slice, latest_per_key(table_slice.rows, keys, order_by), "deduplicate"
    )


def replace_keys(
    table: VersionedTable, keys: DataFrame, replacements: DataFrame
) -> Version:
    """Delete all rows matching the given distinct keys and insert ``replacements``."""
    table_slice = slice_for_keys(table, keys)
    unmatched = filter_by_keys(table_slice.rows, keys, "left_anti")
    return table.rewrite(
        table_slice,
        union_by_name([unmatched, replacements.withColumn(CHANGE, F.lit(INSERTED))]),
        "replace",
    )


def merge_and_reduce(
    table: VersionedTable,
    batch: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> Version:
    """Union a batch with the existing rows for its keys, apply ``reduce_fn`` and write the result.

    ``reduce_fn`` also receives the other rows in the same partitions, and must leave
    already-reduced rows unchanged.
    """
    table_slice = slice_for_keys(table, batch.select(key).distinct())
    combined = table_slice.rows.unionByName(batch.select(table_slice.rows.columns))
    return table.rewrite(table_slice, reduce_fn(combined), "merge")


def append_new_rows(
    table: VersionedTable, batch: DataFrame, hash_col: str | None = None
) -> Version:
    """Append the distinct rows of a batch that are not already in the table.

    Only the batch's partitions are read, so partition values must not be null or empty. If
    ``hash_col`` names a stored row hash, the scan is mostly limited to that column.
    """
    current = table.version()
    folders = set(current.folders)
    partition_by = current.layout.partition_by
    for name in partition_by if folders else ():
        folders &= set(
            current.folders_of(name, batch_ids(batch, F.col(name).cast("string")))
        )
    existing = table.scan(current, sorted(folders))
    new_rows = (
        unseen_rows(batch, existing, hash_col).drop("copies")
        if folders
        else batch.distinct()
    )
    return table.append(
        new_rows.hint("rebalance", *partition_by) if partition_by else new_rows
    )


def batch_ids(batches: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a batch column."""
    return sorted(value for (value,) in batches.select(column).distinct().collect())


def applied_batches(version: Version) -> list:
    """Return the sorted IDs of the batches applied as of a version."""
    return version.progress.get(_APPLIED, [])


def pending_batches(table: VersionedTable, incoming_ids: Iterable[int | str]) -> list:
    """Return the sorted incoming batch IDs that have not been applied to the table yet."""
    applied = applied_batches(table.version())
    pending = sorted(set(incoming_ids).difference(applied))
    if pending and applied and pending[0] < applied[-1]:
        raise BatchOrderError(
            f"batch {pending[0]} comes too late: {applied[-1]} is applied"
        )
    return pending


def build_batch_progress(
    table: VersionedTable, new_batch_ids: Sequence[int | str]
) -> dict[str, Any]:
    """Build the progress metadata to commit with the output of the given batches."""
    current = table.version()
    return {
        **current.progress,
        _APPLIED: sorted({*applied_batches(current), *new_batch_ids}),
    }


def slice_for_keys(table: VersionedTable, keys: DataFrame) -> TableSlice:
    """Return the slice of partitions that contain, or will receive, the given distinct keys.

    If the table is range-partitioned on a key column, the partitions are derived from the keys
    without a table scan, and oversized ranges are split when they are rewritten.
    """
    current = table.version()
    layout = current.layout
    if layout.key not in keys.columns:
        columns = [*keys.columns, _FOLDER]
        return _find_matching_slice(
            table, lambda df: filter_by_keys(df.select(columns).distinct(), keys)
        )
    keys_per_range = dict(keys.groupBy(layout.range_start()).count().collect())
    table_slice = table.slice(current.folders_of(KEY_FROM, keys_per_range))
    if (
        current.row_count - table_slice.other_rows + sum(keys_per_range.values())
        <= layout.rows_per_range
    ):
        return table_slice
    return table_slice._replace(
        layout=layout.split_for(union_by_name([table_slice.rows, keys]))
    )


def _find_matching_slice(
    table: VersionedTable, filter_fn: Callable[[DataFrame], DataFrame]
) -> TableSlice:
    if len(table.version().folders) <= 1:
        return table.slice()
    with_folder = table.read().withColumn(
        _FOLDER, data_file_folder("_metadata.file_path")
    )
    return table.slice(
        [unquote(folder) for folder in batch_ids(filter_fn(with_folder), _FOLDER)]
    )


def _cast_to_table_schema(
    table: VersionedTable, values: Mapping[str, Column]
) -> dict[str, Column]:
    schema = table.version().schema
    return {
        name: (
            value.cast(schema[name].dataType) if name in schema.names else value
        ).alias(name)
        for name, value in values.items()
    }
