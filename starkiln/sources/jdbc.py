"""Load typed tables and their key constraints into a relational database over JDBC."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.functions.predicates import all_of
from starkiln.sources.schema import TableSpec
from starkiln.sources.scratch import is_local, scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.starkiln.jdbc."

_WRITE_DEFAULTS = {"batchsize": 10_000, "numPartitions": 32}
_LOAD_ATTEMPTS = 3


class IncompleteLoadError(JobError):
    """The target table's row count does not match the source after a load."""


class KeyConstraint(NamedTuple):
    """A database-enforced key: 'primary', or 'foreign' with its referenced table."""

    column_name: str
    key_type: str
    referenced_table: str | None


@dataclass(frozen=True)
class SqlDatabase:
    """A database accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``numPartitions``
    limits the number of connections per load and defaults to 32. Tables belong to ``schema`` if
    it is set, and otherwise to the connection's default schema.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the database configured by ``spark.starkiln.jdbc.*``, or None if no URL is set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create an embedded Derby database for test runs. Requires Spark in local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        db_dir = scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        database = cls(
            spark, f"jdbc:derby:{db_dir}/warehouse;create=true", {"numPartitions": "1"}
        )
        # Derby creates the database on the first connection, which must not race with another.
        database.query("SELECT 1 AS ready FROM SYSIBM.SYSDUMMY1")
        return database

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self.options
        )

    def in_schema(self, name: str) -> Self:
        """Return an instance scoped to the named schema, creating the schema if needed."""
        with closing(self._connect()) as connection:
            existing_schemas = _fetch_records(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            )
        if (name.lower(),) not in existing_schemas:
            self._execute(
                f"CREATE SCHEMA {'' if self._is_derby else 'IF NOT EXISTS '}{name}"
            )
        return replace(self, schema=name)

    def identifier(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def qualified(self, table: str) -> str:
        """Return the table name, qualified with the schema if one is set."""
        return f"{self.schema}.{table}" if self.schema else table

    def ensure_table(
        self, spec: TableSpec, parent_specs: Mapping[str, TableSpec]
    ) -> None:
        """Create a table with its primary and foreign keys if it does not exist.

        ``parent_specs`` maps referenced table names to their specs. These tables must exist.
        """
        if self._describe(spec.name, "getTables", None, columns=["TABLE_NAME"]):
            return
        # Derby measures varchar length in UTF-16 code units, and one code point can take two.
        units = 2 if self._is_derby else 1
        quote = self.identifier
        varchars = {col: f"varchar({n * units})" for col, n in spec.text_widths.items()}
        clauses = [
            f"{quote(col)} {dtype}"
            for col, dtype in {**spec.columns, **varchars}.items()
        ]
        clauses.append(f"PRIMARY KEY ({quote(spec.primary_key)})")
        for col, parent in spec.foreign_keys.items():
            target = (
                f"{self.qualified(parent)} ({quote(parent_specs[parent].primary_key)})"
            )
            clauses.append(f"FOREIGN KEY ({quote(col)}) REFERENCES {target}")
        self._execute(
            f"CREATE TABLE {self.qualified(spec.name)} ({', '.join(clauses)})"
        )

    def declared_keys(self, table: str) -> list[KeyConstraint]:
        """Return a table's key constraints from the database metadata, with lowercase names."""
        pks = self._describe(table, "getPrimaryKeys", columns=["COLUMN_NAME"])
        fks = self._describe(
            table, "getImportedKeys", columns=["FKCOLUMN_NAME", "PKTABLE_NAME"]
        )
        keys = [KeyConstraint(column, "primary", None) for (column,) in pks]
        return keys + [
            KeyConstraint(column, "foreign", parent) for column, parent in fks
        ]

    def clear(self, spec: TableSpec) -> None:
        """Remove all rows. Only fact tables are truncated, as referenced tables reject TRUNCATE."""
        command = "TRUNCATE TABLE" if spec.foreign_keys else "DELETE FROM"
        self._execute(f"{command} {self.qualified(spec.name)}")

    def reload(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite an existing table whose rows are unreferenced, and return the loaded row count.

        A task retried after it has committed violates the primary key or, in a table without one,
        inserts duplicates. The row count is therefore validated and the load retried on a mismatch.
        """
        df = spec.fit(df)
        table = self.qualified(spec.name)
        expected_count = df.count()
        options = {**_WRITE_DEFAULTS, **self.options}
        for attempts_left in reversed(range(_LOAD_ATTEMPTS)):
            self.clear(spec)
            try:
                for batch_df in self._insertable_parts(spec, df):
                    writer = batch_df.write.format("jdbc").options(
                        url=self.url, **options
                    )
                    writer.save(mode="append", dbtable=table)
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning("Loading %s failed, and starts over", table, exc_info=True)
                continue
            actual_count = self.query(
                f"SELECT COUNT(*) AS stored_rows FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return expected_count
        raise IncompleteLoadError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _connect(self):
        """Open a raw JDBC connection as Spark's tasks do, for operations Spark does not support."""
        jvm = self.spark._jvm
        settings = {**self.options, "url": self.url, "dbtable": "none"}
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap(settings))
        driver = jdbc.DriverRegistry.get(options.driverClass())
        return driver.connect(self.url, options.asConnectionProperties())

    def _execute(self, sql: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(sql)

    def _describe(
        self, table: str, method: str, *args: object, columns: list[str]
    ) -> list:
        with closing(self._connect()) as connection:
            meta = connection.getMetaData()
            fold_case = str.upper if meta.storesUpperCaseIdentifiers() else str
            schema = fold_case(self.schema) if self.schema else connection.getSchema()
            # For databases without schemas, JDBC exposes the equivalent namespace as a catalog.
            has_schemas = meta.supportsSchemasInTableDefinitions()
            scope = (
                (None, schema)
                if has_schemas
                else (schema or connection.getCatalog(), None)
            )
            return _fetch_records(
                getattr(meta, method)(*scope, fold_case(table), *args), *columns
            )

    def _insertable_parts(self, spec: TableSpec, df: DataFrame) -> Iterator[DataFrame]:
        """For Derby, yield batches that omit null varchar columns; it rejects Spark's nulls."""
        varchar_cols = list(spec.text_widths)
        if not (self._is_derby and varchar_cols):
            yield df
            return
        for null_mask in df.select(*map(F.isnull, varchar_cols)).distinct().collect():
            is_null = dict(zip(varchar_cols, null_mask, strict=True))
            batch_df = df.filter(
                all_of(F.isnull(name) == is_null[name] for name in varchar_cols)
            )
            yield batch_df.drop(*(name for name in varchar_cols if is_null[name]))


def _fetch_records(result_set, *columns: str) -> list[tuple[str, ...]]:
    records = []
    while result_set.next():
        records.append(
            tuple(result_set.getString(column).lower() for column in columns)
        )
    return records
