"""Named tables and views in the session catalog."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.session import enable_concurrent_writers
from starkiln.sources.files import (
    list_data_files,
    list_entry_names,
    qualify_path,
    make_folder,
)
from starkiln.sources.schema import TableSpec, column_list, quoted, sql_text
from starkiln.sources.scratch import scratch_folder
from starkiln.sources.swaps import complete_pending_swaps, replaced_files, swap_in
from starkiln.sources.versioned import VersionedTable

# A replacement table is staged under the target's name plus this suffix, then renamed.
_REPLACEMENT_SUFFIX = "__next"


@dataclass(frozen=True)
class Database:
    """A database whose tables are Parquet directories under ``location``.

    All tables are external, so dropping or replacing a definition never deletes data.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> Self:
        """Return the named database, creating it if it does not exist."""
        location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {sql_text(location)}"
        )
        return cls(spark, name, location)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Create a uniquely named database in scratch storage."""
        return cls.open(
            spark, f"{prefix}_{uuid4().hex[:12]}", scratch_folder(spark, prefix)
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def table(self, name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        self._finish_replacement(name)
        return self.spark.table(self.qualified(name))

    def versioned_table(self, name: str) -> VersionedTable:
        """Return a versioned table whose latest version is exposed as a view with this name."""
        return VersionedTable(
            self.spark, f"{self.location}/{name}", view=self.qualified(name)
        )

    def ensure_table(self, spec: TableSpec) -> None:
        """Create the table if it does not exist, and add any missing columns from ``spec``."""
        path = f"{self.location}/{spec.name}"
        complete_pending_swaps(self.spark, self.location)
        make_folder(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({column_list(spec.columns)})"
            f" USING parquet LOCATION {sql_text(path)}"
        )
        existing = {col.lower() for col in self.table(spec.name).columns}
        missing = {
            col: dtype
            for col, dtype in spec.columns.items()
            if col.lower() not in existing
        }
        if missing:
            self.add_columns(spec.name, missing)

    def add_columns(self, table: str, columns: Mapping[str, str]) -> None:
        """Add columns without rewriting any files. They are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({column_list(columns)})"
        )

    def reload(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite a table's data, keeping its definition, and return the loaded row count."""
        self.ensure_table(spec)
        declared = {name.lower() for name in spec.columns}
        observation = Observation()
        projection = [
            F.col(name) if name.lower() in declared else F.lit(None)
            for name in self.table(spec.name).columns
        ]
        conformed_df = spec.fit(df).observe(observation, F.count("*").alias("rows"))
        conformed_df.select(projection).write.insertInto(
            self.qualified(spec.name), overwrite=True
        )
        return observation.get["rows"]

    def adopt(self, spec: TableSpec, staging_dir: str) -> None:
        """Replace a table's data with a fully written staging directory that matches its schema."""
        self.ensure_table(spec)
        expected_path = f"{self.location}/{spec.name}"
        actual_path = self._folder(spec.name)
        if qualify_path(self.spark, actual_path) != qualify_path(
            self.spark, expected_path
        ):
            raise JobError(
                f"{spec.name} is defined on {actual_path}, not on {expected_path}"
            )
        swap_in(self.spark, staging_dir, self.location, spec.name)
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def save(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Save ``df`` as a table, replacing any existing table only after the write completes.

        The data is written to a new directory, so ``df`` may read from the table it replaces.
        """
        self._finish_replacement(table)
        replacement = self.qualified(table + _REPLACEMENT_SUFFIX)
        self.spark.sql(f"DROP TABLE IF EXISTS {replacement}")
        path = f"{self.location}/{table}-{uuid4().hex[:12]}"
        if partition_by:
            enable_concurrent_writers(df.sparkSession)
        df.write.partitionBy(*partition_by).saveAsTable(
            replacement, format="parquet", path=path
        )
        self._retire(table)
        self._finish_replacement(table)

    def insert_by_position(self, table: str, df: DataFrame) -> None:
        """Append rows, resolving columns by position rather than by name."""
        self._finish_replacement(table)
        df.write.insertInto(self.qualified(table))

    def rename_columns(self, table: str, renames: Mapping[str, str]) -> None:
        """Rename table columns, preserving their data, types and order.

        Parquet resolves columns by name, so the table is rewritten.
        """
        df = self.table(table)
        existing = [name.lower() for name in df.columns]
        if missing := [old for old in renames if old.lower() not in existing]:
            raise JobError(f"{table} has no column {', '.join(missing)}")
        all_names = existing + [new.lower() for new in renames.values()]
        if duplicates := [
            new for new in renames.values() if all_names.count(new.lower()) > 1
        ]:
            raise JobError(
                f"{table} would have two columns named {', '.join(duplicates)}"
            )
        renamed_df = df.withColumnsRenamed(dict(renames))
        catalog_cols = self.spark.catalog.listColumns(self.qualified(table))
        partition_by = [
            new for new, old in zip(renamed_df.columns, catalog_cols) if old.isPartition
        ]
        self.save(table, renamed_df, partition_by)

    def replace_view(self, view: str, path: str, columns: Sequence[str] = ()) -> None:
        """Create or replace a pass-through view over a Parquet directory without copying data."""
        select_list = ", ".join(map(quoted, columns)) or "*"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)}"
            f" AS SELECT {select_list} FROM parquet.{quoted(qualify_path(self.spark, path))}"
        )

    def replaced_files(self) -> DataFrame:
        """List files superseded by ``save`` and ``adopt``. They are not deleted automatically."""
        old_dirs = []
        for entry in list_entry_names(self.spark, self.location):
            match = re.fullmatch(r"(.+)-[0-9a-f]{12}", entry)
            if (
                match
                and self._has(match[1])
                and not self._folder(match[1]).endswith(entry[-12:])
            ):
                old_dirs.append(f"{self.location}/{entry}")
        return list_data_files(self.spark, *old_dirs).union(
            replaced_files(self.spark, self.location)
        )

    def _folder(self, table: str) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)}"
        ).collect()
        return {row["col_name"]: row["data_type"] for row in metadata}["Location"]

    def _has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _retire(self, table: str) -> None:
        """Drop an external table. Rename a managed one, as dropping it would delete its files."""
        if not self._has(table):
            return
        if self.spark.catalog.getTable(self.qualified(table)).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        else:
            self._rename(table, f"{table}__before_{uuid4().hex[:12]}")

    def _finish_replacement(self, table: str) -> None:
        """Promote a staged replacement table. Also recovers from a crash after ``_retire``."""
        if not self._has(table) and self._has(table + _REPLACEMENT_SUFFIX):
            self._rename(table + _REPLACEMENT_SUFFIX, table)

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}"
        )
