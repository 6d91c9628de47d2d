"""Build small DataFrames from literal values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """A schema given either as an object or as a column list such as ``"id int, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows.

    Passing the rows through Arrow embeds them in the query plan, so their size is known and
    reading them needs no Python worker.
    """
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
