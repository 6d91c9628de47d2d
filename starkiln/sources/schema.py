"""Table schema definitions and SQL quoting helpers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.numbers import to_decimal


def quoted(identifier: str) -> str:
    """Quote a name or path as a Spark SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_list(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for ``CREATE TABLE`` or a reader schema."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key constraints. The first column is the primary key.

    ``foreign_keys`` maps a column to the name of the table whose primary key it references.
    """

    name: str
    columns: Mapping[str, str]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def text_widths(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in code points."""
        return {
            name: int(match[1])
            for name, sql_type in self.columns.items()
            if (match := re.fullmatch(r"varchar\((\d+)\)", sql_type))
        }

    def fit(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select the declared columns by name, cast to their types, plus any ``passthrough_cols``.

        Strings are truncated to their ``varchar`` length. Doubles are rounded to their declared
        decimal type and become null if it cannot represent them.
        """
        source_types = dict(df.dtypes)
        conformed_cols = (
            self._fit(name, source_types[name]).alias(name) for name in self.columns
        )
        return df.select(*conformed_cols, *passthrough_cols)

    def _fit(self, name: str, source_type: str) -> Column:
        if name in self.text_widths:
            return F.substring(name, 1, self.text_widths[name])
        decimal_match = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", self.columns[name])
        if decimal_match and source_type == "double":
            return to_decimal(name, int(decimal_match[1]), int(decimal_match[2]))
        return F.col(name).cast(self.columns[name])
