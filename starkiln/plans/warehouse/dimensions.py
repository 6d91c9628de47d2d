"""Refresh the warehouse's location, date and time dimensions."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.calendars import (
    CALENDAR_END,
    CALENDAR_START,
    dim_date,
    dim_time,
)
from starkiln.operators.joins import union_by_name
from starkiln.plans.lake.zones import loaded_zones, parse_zone_lines
from starkiln.plans.warehouse.schemas import DIM_DATE, DIM_LOCATION, DIM_TIME
from starkiln.session import run_concurrently
from starkiln.sources.catalog import Database
from starkiln.sources.scratch import materialize

log = logging.getLogger(__name__)

# (table spec, label column, category column) for each dimension in ``list_dimension_rows``.
_DIMENSION_LISTING_SPECS = (
    (DIM_LOCATION, "zone_name", "borough"),
    (DIM_DATE, "full_date", "day_of_week"),
    (DIM_TIME, "full_time", "time_of_day"),
)


class DimensionRefresh(NamedTuple):
    """Counts of rows loaded per table and of zone file lines rejected per reason."""

    rows_loaded: dict[str, int]
    lines_refused: dict[str, int]


def refresh_dimensions(
    database: Database,
    zone_lines: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DimensionRefresh:
    """Fully reload the three dimension tables, creating them or widening their schemas as needed.

    ``zone_lines`` is the output of ``zones.read_zone_file``.
    """
    spark = database.spark
    parsed = materialize(parse_zone_lines(zone_lines))
    tables = (
        (
            DIM_LOCATION,
            loaded_zones(parsed).withColumnRenamed("location_id", "location_key"),
        ),
        (DIM_DATE, dim_date(spark, start, end)),
        (DIM_TIME, dim_time(spark)),
    )
    rejections = parsed.filter(F.col("status") != "loaded").groupBy("status").count()
    rejection_counts, *row_counts = run_concurrently(
        spark,
        [rejections.collect, *(partial(database.reload, *table) for table in tables)],
    )
    rows_loaded = {
        spec.name: count for (spec, _), count in zip(tables, row_counts, strict=True)
    }
    result = DimensionRefresh(rows_loaded, dict(rejection_counts))
    log.info("Refreshed %s: %s", database.name, result)
    return result


def list_dimension_rows(database: Database) -> DataFrame:
    """Return the key, label and category of every row in the three dimension tables."""
    return union_by_name(
        database.table(spec.name).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.primary_key).cast("long").alias("dim_key"),
            F.col(label_col).cast("string").alias("label"),
            F.col(category_col).cast("string").alias("category"),
        )
        for spec, label_col, category_col in _DIMENSION_LISTING_SPECS
    )
