"""Small helpers for building column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal of numbers, strings or nested arrays of either.

    ``lit`` costs one JVM call and one plan node per element. This passes a single JSON literal.
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
