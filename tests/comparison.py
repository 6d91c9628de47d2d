"""Helpers for comparing job output with a DuckDB reference query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

_RELATIVE_TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each feed in the data directory registered as a view."""
    with duckdb.connect() as conn:
        for feed_path in Path(data_dir).glob("*.parquet"):
            files = feed_path / "*.parquet" if feed_path.is_dir() else feed_path
            conn.execute(
                f"CREATE VIEW {feed_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by all columns, floats last so that rounding error does not affect the order."""
    sort_columns = [
        f.name for f in sorted(table.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=_RELATIVE_TOLERANCE, abs_tol=1e-12
        )
    return left == right
