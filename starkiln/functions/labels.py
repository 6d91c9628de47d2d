"""Column expressions that map numbers, codes and free text to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkiln.functions.columns import ColumnOrName, as_column


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    candidates = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*candidates, F.lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first bucket with ``value <= bound``. Null or unmatched values get ``default``."""
    value = as_column(value)
    return first_matching_label(
        {bucket: value <= bound for bucket, bound in upper_bounds.items()}, default
    )


def decode(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Look up a code in a small static mapping, without a join. Unknown codes return null."""
    code = as_column(code)
    return F.coalesce(*(F.when(code == key, label) for key, label in labels.items()))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
