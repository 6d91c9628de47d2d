"""Read files with schema drift (column case, order, type and presence) as one table."""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType, StructField, StructType

from starkiln.errors import JobError
from starkiln.session import run_concurrently
from starkiln.sources.inputs import DELIVERY
from starkiln.sources.literal import as_schema, literal_table
from starkiln.sources.monthly import Month
from starkiln.sources.schema import column_list, quoted

_DELIVERY_SCHEMA = column_list(dict.fromkeys(DELIVERY, "int"))
_DEVIATION_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, column_name string, deviation string, found string"
)


class ConformResult(NamedTuple):
    """The union of all deliveries, and each delivery's deviations from the target schema.

    A ``deviation`` is 'missing', 'unlisted', 'respelled' or 'retyped'. ``found`` is the column
    name or type in the source files.
    """

    rows: DataFrame
    deviations: DataFrame


def conform_deliveries(
    spark: SparkSession, paths: Mapping[Month, str], columns: Mapping[str, str]
) -> ConformResult:
    """Conform Parquet deliveries to the target schema, adding ``file_year`` and ``file_month``.

    Columns are matched by case-insensitive name, never by position. Missing columns are filled
    with null and extra columns are dropped. Numbers that cannot be cast losslessly become null.
    Nothing is written or shuffled, and detecting deviations reads one file footer per delivery.
    """
    target = as_schema(column_list(columns))
    scans = run_concurrently(
        spark, (partial(spark.read.parquet, path) for path in paths.values())
    )
    df = literal_table(spark, [], f"{column_list(columns)}, {_DELIVERY_SCHEMA}")
    deviations = []
    for month, scan in zip(paths, scans, strict=True):
        source = {field.name.lower(): field for field in scan.schema}
        if len(source) < len(scan.schema):
            raise JobError(
                f"delivery {month} has columns whose names differ only in case"
            )
        projection = (
            _conform_column(source.get(f.name.lower()), f.dataType) for f in target
        )
        df = df.union(scan.select(*projection, *map(F.lit, month)))
        deviations += [
            (*month, *deviation)
            for deviation in _find_schema_deviations(source, target)
        ]
    return ConformResult(df, literal_table(spark, deviations, _DEVIATION_SCHEMA))


def _conform_column(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return F.lit(None).cast(target_type)
    value = F.col(quoted(source_field.name))
    types = {source_field.dataType, target_type}
    converted = value.try_cast(target_type)
    if len(types) == 1 or not all(isinstance(dtype, NumericType) for dtype in types):
        return converted
    is_lossless = converted.try_cast(source_field.dataType) == value
    if LongType() in types and any(
        dtype.typeName() in ("float", "double") for dtype in types
    ):
        # A round-trip cast cannot distinguish 2**63 from the maximum bigint, 2**63 - 1.
        is_lossless &= value.cast("double") < 2.0**63
    return F.when(is_lossless, converted)


def _find_schema_deviations(
    source: Mapping[str, StructField], target: StructType
) -> Iterator[tuple]:
    unmatched = dict(source)
    for target_field in target:
        source_field = unmatched.pop(target_field.name.lower(), None)
        if source_field is None:
            yield target_field.name, "missing", None
            continue
        if source_field.name != target_field.name:
            yield target_field.name, "respelled", source_field.name
        if source_field.dataType != target_field.dataType:
            yield target_field.name, "retyped", source_field.dataType.simpleString()
    for source_field in unmatched.values():
        yield source_field.name, "unlisted", source_field.dataType.simpleString()
