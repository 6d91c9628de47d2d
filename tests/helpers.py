"""Helpers for building and inspecting small DataFrames."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from pathlib import Path

from pyspark.sql import functions as F

from starkiln.sources.literal import literal_table
from starkiln.sources.schema import column_list
from tests.feeds import COLUMNS, make_arrow_table


def feed(spark, name, rows):
    """Build a DataFrame for a raw feed from dicts or sequences in column order."""
    records = make_arrow_table(name, rows).to_pylist()
    return literal_table(
        spark, [list(r.values()) for r in records], column_list(COLUMNS[name])
    )


def row_multiset(rows):
    """Return a Counter of row tuples from a DataFrame or list, for order-insensitive comparison."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def get_physical_plan(df, mode="simple"):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans executed in the block."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while executions.hasNext():
            yield executions.next()

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans.extend(execution.physicalPlanDescription() for execution in new_executions)


def list_parquet_files(directory):
    """Return the Parquet part files under a local directory, searching recursively."""
    return set(Path(str(directory).removeprefix("file:")).rglob("part-*.parquet"))


def inject_task_failure(df):
    """Wrap a DataFrame so that any task evaluating it fails."""
    error_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error("stopped for the test")
    )
    return df.repartition(1).filter(error_expr.isNull())


@contextmanager
def unreadable(table, test):
    """Temporarily corrupt files with rows matching the ``test`` predicate so reading them fails."""
    paths = table.read().filter(test).select("_metadata.file_path").distinct().collect()
    files = [Path(path.removeprefix("file:")) for (path,) in paths]
    original_contents = {file: file.read_bytes() for file in files}
    assert files
    for file in files:
        file.write_bytes(b"damaged for the test")
    yield
    for file in files:
        file.write_bytes(original_contents[file])
