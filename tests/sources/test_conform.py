import math

import pyarrow as pa
import pyarrow.parquet as pq

from starkiln.sources.conform import conform_deliveries
from starkiln.sources.monthly import Month
from tests.helpers import row_multiset, get_physical_plan

TARGET_SCHEMA = {"code": "int", "riders": "bigint", "fee": "double"}


def conform(spark, folder, *file_contents):
    paths_by_month = {
        Month(2024, n + 1): str(folder / f"{n}.parquet")
        for n in range(len(file_contents))
    }
    for path, columns in zip(paths_by_month.values(), file_contents):
        pq.write_table(pa.table(columns), path)
    return conform_deliveries(spark, paths_by_month, TARGET_SCHEMA)


def test_columns_match_by_name_and_schema_drift_is_reported(spark, tmp_path):
    conforming_data = {"fee": [1.5], "riders": [2], "code": pa.array([3], pa.int32())}
    df, drift_df = conform(
        spark, tmp_path, conforming_data, {"a.note": ["x"], "CODE": [4], "fee": [0.0]}
    )

    assert df.dtypes == [
        *TARGET_SCHEMA.items(),
        ("file_year", "int"),
        ("file_month", "int"),
    ]
    assert row_multiset(df) == row_multiset(
        [(3, 2, 1.5, 2024, 1), (4, None, 0.0, 2024, 2)]
    )
    assert "Exchange" not in get_physical_plan(df)
    assert [row[1:] for row in drift_df.collect()] == [
        (2, "code", "respelled", "CODE"),
        (2, "code", "retyped", "bigint"),
        (2, "riders", "missing", None),
        (2, "a.note", "unlisted", "string"),
    ]


def test_lossy_numeric_casts_return_null(spark, tmp_path):
    lossless_rows = [(2**31 - 1, 3.0, 2**53), (-(2**31), -(2.0**63), -(2**63))]
    lossy_rows = [
        (2**31, 2.5, 2**53 + 1),
        (-(2**40), 2.0**63, 2**63 - 1),
        (None, math.nan, None),
    ]
    df, _ = conform(
        spark, tmp_path, dict(zip(TARGET_SCHEMA, zip(*lossless_rows, *lossy_rows)))
    )
    assert row_multiset(df.select(*TARGET_SCHEMA)) == row_multiset(
        [*lossless_rows, *[(None, None, None)] * 3]
    )


def test_no_input_files_returns_empty_dataframes(spark, tmp_path):
    assert [df.count() for df in conform(spark, tmp_path)] == [0, 0]
