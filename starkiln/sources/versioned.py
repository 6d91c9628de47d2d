"""Versioned Parquet tables with time travel.

Every write is a regular Spark write to a new folder, ``data/write_id=...``. Each version has a
small manifest, ``versions/N.json``, that lists its partition folders. The manifest is written
last, so an interrupted write is never visible, and unchanged folders are shared between
versions. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starkiln.errors import JobError
from starkiln.sources.files import (
    exists,
    list_partition_folders,
    read_text_file,
    write_text_atomically,
    write_parquet,
)
from starkiln.sources.layout import ROWS_PER_RANGE, PartitionLayout
from starkiln.sources.literal import literal_table
from starkiln.sources.schema import quoted, sql_text
from starkiln.sources.scratch import scratch_folder

# Optional input column holding each row's change type. Used for write metrics and not stored.
CHANGE = "_change"
INSERTED, UPDATED = "inserted", "updated"

_WRITE_PREFIX = "write_id="

_MANIFEST_SCHEMA = (
    "number int, committed_at string, operation string, folders array<string>,"
    " schema struct<fields: array<struct<name: string>>>, row_count bigint, rows_added bigint,"
    " rows_updated bigint, rows_removed bigint"
)


class UnknownVersionError(JobError):
    """The requested version does not exist or was never committed."""


class SchemaMismatchError(JobError):
    """A batch does not match the table schema."""


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Jobs use ``progress`` to track which batches it includes."""

    number: int
    committed_at: datetime
    operation: str
    schema: StructType
    layout: PartitionLayout
    folders: list[str]
    row_count: int
    rows_added: int
    rows_updated: int
    rows_removed: int
    progress: dict[str, Any]

    def __str__(self) -> str:
        return (
            f"version {self.number} ({self.operation}): {self.row_count} rows,"
            f" {self.rows_added} added, {self.rows_updated} updated, {self.rows_removed} removed"
        )

    def folders_of(self, column: str, values: Iterable[object]) -> list[str]:
        """Return the folders whose partition value is in ``values`` (numbers, dates or strings)."""
        depth = 1 + self.layout.folder_columns.index(column)
        target_values = set(map(str, values))
        value_by_folder = {
            name: unquote(name.split("/")[depth].partition("=")[2])
            for name in self.folders
        }
        return [
            name for name, value in value_by_folder.items() if value in target_values
        ]

    def to_json(self) -> str:
        json_fields = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(asdict(self) | json_fields)

    @classmethod
    def from_json(cls, text: str) -> Self:
        manifest = json.loads(text)
        manifest["committed_at"] = datetime.fromisoformat(manifest["committed_at"])
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        manifest["layout"] = PartitionLayout(**manifest["layout"])
        return cls(**manifest)


class TableContents(NamedTuple):
    """Staged or committed data folders, with their schema, layout and row counts."""

    schema: StructType
    layout: PartitionLayout = PartitionLayout()
    folders: Sequence[str] = ()
    row_count: int = 0
    rows_added: int = 0
    rows_updated: int = 0

    def beside(self, folders: Sequence[str], row_count: int) -> Self:
        """Return a copy that also includes the given unchanged folders and their row count."""
        return self._replace(
            folders=[*folders, *self.folders], row_count=row_count + self.row_count
        )


class TableSlice(NamedTuple):
    """The rows to rewrite, their target layout, and the table's unaffected folders."""

    rows: DataFrame
    layout: PartitionLayout
    other_folders: Sequence[str] = ()
    other_rows: int = 0


class VersionedTable:
    """A table with numbered versions under ``root``.

    ``view`` names a catalog view that tracks the latest version. ``rows_per_range`` applies if the
    table is created with a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view: str | None = None,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        self.spark = spark
        self.root = root
        self.data_folder = f"{root}/data"
        self._view = view
        self._rows_per_range = rows_per_range
        self._known_versions = 0
        self._last_read: Version | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Return a new table in scratch storage, with no versions yet."""
        return cls(spark, scratch_folder(spark, label))

    def version_count(self) -> int:
        """Return the number of committed versions, or 0 if the table does not exist yet."""

        def is_missing(version_number: int) -> bool:
            return not exists(self.spark, self._note_path(version_number))

        low = high = self._known_versions
        while not is_missing(high):
            low = high + 1
            high = 2 * high + 1 - self._known_versions
        self._known_versions = bisect_left(range(high), True, lo=low, key=is_missing)
        return self._known_versions

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of a version, by default the latest."""
        count = self.version_count()
        version_number = max(count - 1, 0) if version_number is None else version_number
        if not 0 <= version_number < count:
            raise UnknownVersionError(
                f"{self.root} has no finished version {version_number}"
            )
        if self._last_read is None or self._last_read.number != version_number:
            self._last_read = Version.from_json(
                read_text_file(self.spark, self._note_path(version_number))
            )
        return self._last_read

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version, by default the latest, using that version's schema."""
        version = self.version(version_number)
        return self.scan(version, version.folders)

    def read_rewritten(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Read the folders that a version removed and the folders it added, in that order."""
        new = self.version(version_number)
        if not version_number:
            return self.scan(new, []), self.scan(new, new.folders)
        old = self.version(version_number - 1)
        removed = set(old.folders) - set(new.folders)
        added = set(new.folders) - set(old.folders)
        return self.scan(old, sorted(removed)), self.scan(new, sorted(added))

    def scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Read the given folders using the schema of ``version``."""
        if not folders:
            return literal_table(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self.data_folder
        )
        return reader.parquet(*self.locations(folders)).select(
            *map(quoted, version.schema.names)
        )

    def locations(self, folders: Iterable[str]) -> list[str]:
        """Return the full, glob-escaped paths of the given folders for Spark readers."""
        return [f"{self.data_folder}/{_escape_glob(folder)}" for folder in folders]

    def notes(self) -> DataFrame:
        """Read all version manifests as a DataFrame."""
        if not self.version_count():
            return literal_table(self.spark, [], _MANIFEST_SCHEMA)
        return self.spark.read.json(
            f"{self.root}/versions", _MANIFEST_SCHEMA, pathGlobFilter="*.json"
        )

    def history(self) -> DataFrame:
        """Return each version's commit time, operation and row metrics, newest first."""
        history_df = self.notes().select(
            F.col("number").alias("version"),
            F.col("committed_at").cast("timestamp"),
            "operation",
            "row_count",
            F.size("schema.fields").alias("column_count"),
            "rows_added",
            "rows_updated",
            "rows_removed",
        )
        return history_df.orderBy(F.desc("version"))

    def ensure(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        key: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.version_count():
            self.commit(
                "create",
                TableContents(schema, self._new_layout(schema, partition_by, key)),
            )

    def create(
        self, df: DataFrame, partition_by: Sequence[str] = (), key: str | None = None
    ) -> Version:
        """Create or replace the table from ``df``. Earlier versions stay readable.

        Pass the merge key of future batches as ``key`` to range-partition the table by it.
        """
        layout = self._new_layout(df.schema, partition_by, key)
        contents = self.stage(
            _mark_as_inserted(df), layout.split_for(df) if key else layout
        )
        return self.commit("create", contents, progress={})

    def overwrite(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
        committed_at: datetime | None = None,
    ) -> Version:
        """Overwrite the table's data and schema. ``df`` may be derived from the table itself."""
        layout = self.version().layout if self.version_count() else PartitionLayout()
        contents = self.stage(
            df if CHANGE in df.columns else _mark_as_inserted(df), layout
        )
        return self.commit("overwrite", contents, progress, committed_at)

    def append(
        self,
        df: DataFrame,
        widen: bool = False,
        progress: Mapping[str, Any] | None = None,
    ) -> Version:
        """Append rows, matching columns by name, without rewriting existing files.

        Extra columns are rejected unless ``widen`` enables schema evolution, in which case they
        are added last and read as null for existing rows. Type mismatches are always rejected.
        """
        current = self.version()
        extra_columns = {name.lower() for name in df.columns} - set(
            map(str.lower, current.schema.names)
        )
        if extra_columns and not widen:
            raise SchemaMismatchError(
                f"the table has no column {min(extra_columns)}; widen it to add one"
            )
        _validate_column_types(current, df)
        aligned_df = self.scan(current, []).unionByName(df, allowMissingColumns=True)
        return self.rewrite(
            self.slice([]), _mark_as_inserted(aligned_df), "append", progress
        )

    def slice(self, folders: Sequence[str] | None = None) -> TableSlice:
        """Select folders of the latest version to rewrite, by default all of them."""
        current = self.version()
        folders = current.folders if folders is None else folders
        df = self.scan(current, folders)
        other_folders = sorted(set(current.folders) - set(folders))
        if not other_folders:
            return TableSlice(df, current.layout)
        other_row_count = current.row_count - (df.count() if folders else 0)
        return TableSlice(df, current.layout, other_folders, other_row_count)

    def rewrite(
        self,
        table_slice: TableSlice,
        df: DataFrame,
        operation: str,
        progress: Mapping[str, Any] | None = None,
    ) -> Version:
        """Replace a slice with ``df``. Column types can change only in a full table rewrite."""
        if table_slice.other_folders:
            _validate_column_types(self.version(), df)
        contents = self.stage(df, table_slice.layout).beside(
            table_slice.other_folders, table_slice.other_rows
        )
        return self.commit(operation, contents, progress)

    def restore(self, version_number: int) -> Version:
        """Restore an earlier version by committing it as a new one. No data is copied."""
        target = self.version(version_number)
        contents = TableContents(
            target.schema, target.layout, target.folders, target.row_count
        )
        return self.commit("restore", contents, target.progress)

    def stage(
        self,
        df: DataFrame,
        layout: PartitionLayout = PartitionLayout(),
        max_tasks: int | None = None,
    ) -> TableContents:
        """Write ``df`` to a new folder and collect row metrics. Readers see nothing until commit.

        If ``max_tasks`` is set, at most that many tasks write the rows in their existing order.
        """
        partitioned_df = (
            layout.placed(df).coalesce(max_tasks) if max_tasks else layout.gathered(df)
        )
        change_type = F.col(CHANGE) if CHANGE in df.columns else F.lit("")
        metrics = Observation()
        observed_df = partitioned_df.observe(
            metrics,
            F.count("*").alias("row_count"),
            F.count_if(change_type == INSERTED).alias("rows_added"),
            F.count_if(change_type == UPDATED).alias("rows_updated"),
        )
        write_folder = f"{_WRITE_PREFIX}w{uuid4().hex}"
        partition_columns = layout.folder_columns
        write_parquet(
            observed_df.drop(CHANGE),
            f"{self.data_folder}/{write_folder}",
            partition_by=partition_columns,
        )
        folders = list_partition_folders(
            self.spark, self.data_folder, write_folder, len(partition_columns)
        )
        return TableContents(df.drop(CHANGE).schema, layout, folders, **metrics.get)

    def commit(
        self,
        operation: str,
        contents: TableContents,
        progress: Mapping[str, Any] | None = None,
        committed_at: datetime | None = None,
    ) -> Version:
        """Commit staged contents as the next version. ``progress`` defaults to its previous value."""
        version_number = self.version_count()
        committed_at = (committed_at or datetime.now(UTC)).astimezone(UTC)
        rows_before = 0
        if version_number:
            previous = self.version(version_number - 1)
            committed_at = max(committed_at, previous.committed_at)
            rows_before = previous.row_count
            progress = previous.progress if progress is None else progress
        rows_added = max(contents.rows_added, contents.row_count - rows_before)
        version = Version(
            number=version_number,
            committed_at=committed_at,
            operation=operation,
            schema=contents.schema.toNullable(),
            layout=contents.layout,
            folders=list(contents.folders),
            row_count=contents.row_count,
            rows_added=rows_added,
            rows_updated=contents.rows_updated,
            rows_removed=rows_before + rows_added - contents.row_count,
            progress=dict(progress or {}),
        )
        write_text_atomically(
            self.spark, self._note_path(version_number), version.to_json()
        )
        if self._view:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._view} AS {self._select(version)}"
            )
        return version

    def _new_layout(
        self, schema: StructType, partition_by: Sequence[str], key: str | None
    ) -> PartitionLayout:
        if key and not (
            key in schema.names and isinstance(schema[key].dataType, IntegralType)
        ):
            raise SchemaMismatchError(
                f"key ranges need a column of whole numbers, not {key}"
            )
        return PartitionLayout(partition_by, key, self._rows_per_range)

    def _select(self, version: Version) -> str:
        if not version.row_count:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in version.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        path_glob = quoted(
            f"{self.data_folder}/{{{','.join(map(_escape_glob, version.folders))}}}"
        )
        options = f"'mergeSchema' = 'true', 'basePath' = {sql_text(self.data_folder)}"
        columns = ", ".join(map(quoted, version.schema.names))
        return f"SELECT {columns} FROM parquet.{path_glob} WITH ({options})"

    def _note_path(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010d}.json"


def data_file_folder(path: Column | str) -> Column:
    """Extract a data file's folder from its path, in the relative form used by manifests."""
    return F.regexp_extract(path, f".*/({_WRITE_PREFIX}.*)/", 1)


def _mark_as_inserted(df: DataFrame) -> DataFrame:
    return df.withColumn(CHANGE, F.lit(INSERTED))


def _validate_column_types(version: Version, df: DataFrame) -> None:
    expected_types = {
        field.name.lower(): field.dataType.simpleString() for field in version.schema
    }
    for name, actual_type in df.dtypes:
        if actual_type != expected_types.get(name.lower(), actual_type):
            raise SchemaMismatchError(
                f"{name} is {expected_types[name.lower()]}, not {actual_type}"
            )


def _escape_glob(folder: str) -> str:
    return re.sub(r"[,}]", r"\\\g<0>", folder)
