import math
from decimal import Decimal

import pytest

from starkiln.errors import JobError
from starkiln.sources.catalog import Database
from starkiln.sources.jdbc import SETTINGS_PREFIX, SqlDatabase
from starkiln.sources.literal import literal_table
from starkiln.sources.schema import TableSpec
from tests.helpers import row_multiset, inject_task_failure

PRICES = TableSpec(
    "prices", {"id": "bigint", "name": "varchar(3)", "price": "decimal(4,2)"}
)
INPUT_ROWS = [(1, "𝒳é  z", 1.005), (2, None, 100.0), (3, "", math.nan)]
COERCED_ROWS = [(1, "𝒳é ", Decimal("1.01")), (2, None, None), (3, "", None)]


@pytest.fixture
def offered(spark):
    return literal_table(spark, INPUT_ROWS, "id int, name string, price double")


@pytest.fixture
def shops(spark, database):
    database.save("shops", literal_table(spark, [(1, "a")], "id int, old string"))
    return database


def test_reload_coerces_types_and_is_idempotent(database, offered):
    assert [database.reload(PRICES, offered) for _ in range(2)] == [3, 3]
    assert row_multiset(database.table("prices")) == row_multiset(COERCED_ROWS)


def test_reload_adds_missing_columns_and_preserves_extra_columns(database, offered):
    database.ensure_table(TableSpec("prices", {"id": "bigint", "note": "string"}))
    database.reload(PRICES, offered)

    assert database.table("prices").columns == ["id", "note", "name", "price"]
    assert row_multiset(database.table("prices").drop("note")) == row_multiset(
        COERCED_ROWS
    )


def test_renamed_column_preserves_data_and_accepts_positional_inserts(spark, shops):
    shops.rename_columns("shops", {"old": "new"})
    shops.insert_by_position(
        "shops", literal_table(spark, [(2, "b")], "id int, old string")
    )

    assert shops.table("shops").columns == ["id", "new"]
    assert row_multiset(shops.table("shops")) == row_multiset([(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "renames", [{"absent": "x"}, {"old": "ID"}, {"id": "x", "old": "x"}]
)
def test_invalid_column_renames_are_rejected(shops, renames):
    with pytest.raises(JobError):
        shops.rename_columns("shops", renames)


def test_replaced_table_files_are_listed(shops):
    old_files = shops.table("shops").inputFiles()
    assert shops.replaced_files().count() == 0
    shops.rename_columns("shops", {"old": "new"})
    actual = shops.replaced_files().collect()
    assert [row.path.split("/")[-2:] for row in actual] == [
        file.split("/")[-2:] for file in old_files
    ]


def test_adopt_requires_matching_table_location(spark, tmp_path, offered):
    original_db, relocated_db = (
        Database.open(spark, "moved", f"{tmp_path}/{name}") for name in ("a b", "c")
    )
    PRICES.fit(offered).write.parquet(f"{tmp_path}/staged")
    original_db.ensure_table(PRICES)

    with pytest.raises(JobError, match="is defined on"):
        relocated_db.adopt(PRICES, f"{tmp_path}/staged")
    original_db.adopt(PRICES, f"{tmp_path}/staged")

    assert row_multiset(original_db.table("prices")) == row_multiset(COERCED_ROWS)


def test_failed_replacement_preserves_existing_table(shops):
    with pytest.raises(Exception, match="stopped for the test"):
        shops.save("shops", inject_task_failure(shops.table("shops")))
    assert row_multiset(shops.table("shops")) == row_multiset([(1, "a")])


def test_replacement_interrupted_before_rename_recovers_on_next_read(
    shops, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "_rename", raise_interrupted)
        shops.rename_columns("shops", {"old": "new"})
    assert row_multiset(shops.table("shops").select("new")) == row_multiset([("a",)])


def test_jdbc_reload_round_trips_rows_and_is_idempotent(spark, offered):
    target_db = SqlDatabase.embedded(spark)
    target_db.ensure_table(PRICES, {})
    assert [target_db.reload(PRICES, offered) for _ in range(2)] == [3, 3]
    assert row_multiset(target_db.query("SELECT * FROM prices")) == row_multiset(
        COERCED_ROWS
    )


def test_jdbc_connection_loads_from_config_and_hides_password(spark, configure):
    assert SqlDatabase.configured(spark) is None
    # The URL and password are dummy test values.
    configure(f"{SETTINGS_PREFIX}url", "jdbc:postgresql://reports.example/warehouse")
    configure(f"{SETTINGS_PREFIX}password", "not-a-real-password")

    target_db = SqlDatabase.configured(spark)

    assert target_db.options == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(target_db)
