from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from starkiln.sources.jdbc import SqlDatabase
from starkiln.sources.schema import TableSpec
from tests.helpers import feed


def test_database_enforces_key_constraints_on_exported_tables(spark):
    shops = TableSpec("shops", {"id": "bigint"})
    sales = TableSpec("sales", {"id": "bigint", "shop": "bigint"}, {"shop": "shops"})
    target_db = SqlDatabase.embedded(spark).in_schema("retail")
    df = spark.range(2)
    for spec in (shops, sales):
        target_db.ensure_table(spec, {"shops": shops})
        target_db.reload(spec, df.withColumn("shop", df.id))

    assert target_db.declared_keys("sales") == [
        ("id", "primary", None),
        ("shop", "foreign", "shops"),
    ]
    with pytest.raises(Py4JJavaError, match="foreign key"):
        target_db.clear(shops)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        target_db.reload(sales, df.withColumn("shop", df.id + 1))
