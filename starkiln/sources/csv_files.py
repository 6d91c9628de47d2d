"""CSV I/O in the standard dialect: quotes are escaped by doubling, and backslashes are literal."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkiln.functions.columns import ColumnOrName
from starkiln.sources.literal import as_schema

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches one field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file whose header and records must match ``schema``. Empty fields are null."""
    reader = spark.read.options(**_DIALECT)
    return reader.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` losslessly to a new directory, as one CSV file with a header per partition.

    Null is written as an empty field and an empty string as two quotes.
    """
    df.write.options(**_DIALECT).csv(path, header=True, lineSep="\n")


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back exactly what ``export_csv`` wrote."""
    # The default nullValue is the empty string, which would also read quoted empty strings as null.
    return spark.read.options(**_DIALECT).csv(
        path,
        schema=schema,
        header=True,
        lineSep="\n",
        multiLine=True,
        nullValue=uuid4().hex,
        mode="FAILFAST",
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each line of UTF-8 files as ``line_text``, with a ``place`` sort key for file order.

    By default a line ends at LF, CR or CRLF.
    """
    sort_key = F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines_df = spark.read.text(path, lineSep=line_sep)
    return lines_df.select(F.col("value").alias("line_text"), sort_key.alias("place"))


def parse_line(line: ColumnOrName, schema: StructType | str) -> Column:
    """Parse a CSV line into a struct, or null if it has malformed quoting or too few fields.

    Spark's parser silently repairs such lines, so they are validated with a regex first. Extra
    fields are dropped, and empty fields are null.
    """
    schema = as_schema(schema)
    required = rf"{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}"
    record = F.nullif(
        F.regexp_extract(line, rf"\A({required})(?:,{_FIELD})*+\z", 1), F.lit("")
    )
    return F.from_csv(record, F.lit(schema.toDDL()), _DIALECT)
