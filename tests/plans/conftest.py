"""Ground-truth fixtures for validating estimates, models and data layouts."""

from functools import cache

import pytest

from starkiln.statements import load_statement
from tests.comparison import run_sql


@cache
def _load_gold(data_dir):
    return run_sql(data_dir, load_statement("labelled_trips")).to_pandas()


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def gold(data_dir):
    """Return the gold trips as a pandas DataFrame, computed without Spark."""
    return _load_gold(data_dir)


@pytest.fixture
def zone_ids(data_dir):
    return run_sql(data_dir, "SELECT location_id FROM taxi_zones ORDER BY 1")[
        0
    ].to_pylist()
