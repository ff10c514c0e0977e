"""Tests for Parquet, catalog and JDBC reporting tables. JDBC tests use Spark's embedded Derby."""

import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.plans.dimensions import dim_brand_load
from tallyhouse.plans.gates import always
from tallyhouse.plans.jobs import LoadJob, run_job
from tallyhouse.plans.run import Run
from tallyhouse.sources import jdbc
from tallyhouse.sources.jdbc import (
    Database,
    JdbcTable,
    StagingMismatchError,
    Transaction,
)
from tallyhouse.sources.metastore import CatalogDatabase
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import ParquetTable, WriteMode, WriteRejectedError
from tests.support import assert_rows, list_data_files, fail_once


def make_in_memory_jdbc_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark) -> Database:
    return Database(spark, {"url": make_in_memory_jdbc_url()})


@pytest.fixture(params=["parquet", "catalog", "jdbc"])
def target(request, spark, folder, database):
    return {
        "parquet": ParquetTable(folder / "table"),
        "catalog": CatalogDatabase(spark, "default").table(f"rows_{uuid.uuid4().hex}"),
        "jdbc": database.table("bi.my_rows"),
    }[request.param]


@pytest.fixture
def rows(spark):
    return lambda *row_ids: spark.createDataFrame(
        [(n, f"0{n}") for n in row_ids], "id int, date string"
    )


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("mode", ["fail", "replace", "append"])
def test_every_write_mode_creates_missing_table(target, rows, mode):
    assert not target.exists()
    target.write(rows(1), mode)
    assert target.exists()
    assert_rows(target.read(), [(1, "01")])


def test_append_matches_columns_by_name_and_replace_overwrites_all_rows(target, rows):
    target.write(rows(1))
    target.write(rows(1, 2).select("date", "id"), "append")
    assert ids(target) == [1, 1, 2]
    target.write(rows(3), "replace")
    assert ids(target) == [3]


def test_replace_allows_empty_input_and_schema_changes(target, rows):
    target.write(rows(1))
    target.write(rows())
    assert target.exists() and ids(target) == []
    target.write(rows(2).drop("date"))
    assert_rows(target.read(), [(2,)])


def test_rejected_and_failed_writes_leave_table_unchanged(target, rows):
    target.write(rows(1))
    with pytest.raises(WriteRejectedError, match="exists"):
        target.write(rows(2), "fail")
    with pytest.raises(WriteRejectedError, match="extra"):
        target.write(rows(2).selectExpr("*", "1 AS extra"), "append")
    with pytest.raises(ValueError, match="upsert"):
        target.write(rows(2), "upsert")
    with pytest.raises(ValueError, match="partition"):
        target.write(rows(2), "append", load_id="it's")
    with pytest.raises(Exception, match="broken"):
        target.write(
            rows(2, 3).selectExpr("if(id = 3, raise_error('broken'), id) AS id", "date")
        )
    assert ids(target) == [1]


def test_append_is_idempotent_per_load_id(target, rows):
    for load_id in ("monday", "monday", "tuesday"):
        target.write(rows(1), "append", load_id)
    assert ids(target) == [1, 1]


@pytest.mark.parametrize("named", [True, False], ids=["by identity", "by rows"])
def test_same_day_appends_are_idempotent_per_job(run, target, rows, monkeypatch, named):
    monkeypatch.setattr(Run, "target", lambda _run, _name: target)
    for row_ids in ((1, 2), (3,), (1, 2)):
        identity = str(row_ids) if named else None
        run_job(
            run,
            LoadJob("log", partial(rows, *row_ids), always, WriteMode.APPEND, identity),
        )
    assert ids(target) == [1, 2, 3]


def test_failed_replace_with_schema_change_rolls_back(database, rows, monkeypatch):
    target = JdbcTable(database, "bi.my_rows")
    target.write(rows(1))
    fail_once(monkeypatch, Transaction, "swap_in", ConnectionError(), after=True)
    with pytest.raises(ConnectionError):
        target.write(rows(2).drop("date"))
    assert_rows(target.read(), [(1, "01")])


def test_large_jdbc_table_uses_partitioned_read(database, rows, monkeypatch):
    monkeypatch.setattr(jdbc, "MIN_ROWS_PER_CONNECTION", 10)
    target = JdbcTable(database, "my_rows")
    target.write(rows(*range(30)).selectExpr("1 AS level", "*"))
    assert target.read().rdd.getNumPartitions() == 3 and ids(target) == list(range(30))


def test_staged_duplicates_from_task_retry_are_rejected(database, rows, monkeypatch):
    target = JdbcTable(database, "my_rows")
    original_write = Database.write_table
    target.write(rows(1))
    monkeypatch.setattr(
        Database,
        "write_table",
        lambda self, name, df: original_write(self, name, df.union(df)),
    )
    with pytest.raises(StagingMismatchError):
        target.write(rows(2))
    assert ids(target) == [1]


def test_failed_initial_load_does_not_create_jdbc_table(database, rows, monkeypatch):
    target = JdbcTable(database, "my_rows")
    fail_once(monkeypatch, JdbcTable, "_fill", ConnectionError(), after=True)
    with pytest.raises(ConnectionError):
        target.write(rows(1))
    assert not target.exists()
    target.write(rows(1), "fail")
    assert ids(target) == [1]


def test_loads_with_readiness_checks_support_jdbc_targets(run, database):
    for day in (13, 15, 14):
        loaded_df = dim_brand_load(
            run.spark, run.source, run_day=date(2021, 4, day), database=database
        )
    assert_rows(loaded_df, run.snapshot("brand_dim").collect())


def test_connection_settings_are_required_and_repr_hides_password(spark):
    with pytest.raises(LookupError, match="spark.tallyhouse.jdbc.nowhere.url"):
        Database.from_settings(spark, "nowhere")
    # This is a dummy password used only for testing.
    assert "sesame" not in repr(
        Database(spark, {"url": make_in_memory_jdbc_url(), "password": "sesame"})
    )


@pytest.fixture
def by_month(spark, folder) -> PartitionedTable:
    table = PartitionedTable(folder, "month")
    monthly_rows = [("01", 1), ("02", 2), ("03", 3)]
    table.overwrite(spark.createDataFrame(monthly_rows, "month string, id int"))
    return table


def test_rewrite_can_empty_partition_and_preserves_other_partitions(by_month):
    unchanged_files = list_data_files(f"{by_month.folder.path}/month=03")
    by_month.rewrite_partitions(
        by_month.read(["01"]).selectExpr("month", "-id id"), ["01", "02"]
    )
    assert_rows(by_month.read(), [("01", -1), ("03", 3)])
    assert list_data_files(f"{by_month.folder.path}/month=03") == unchanged_files


def test_interrupted_rewrite_recovers_from_staged_rows(by_month, monkeypatch):
    fail_once(monkeypatch, PartitionedTable, "replace_partitions", SystemExit())
    with pytest.raises(SystemExit):
        by_month.rewrite_partitions(
            by_month.read(["01"]).selectExpr("month", "-id id"), ["01"]
        )
    # Simulate the worst case: a crash after deleting the old files but before committing new ones.
    for file in list_data_files(f"{by_month.folder.path}/month=01"):
        file.unlink()
    by_month.recover()
    assert_rows(by_month.read(), [("01", -1), ("02", 2), ("03", 3)])


def test_append_does_not_commit_temporary_files_from_interrupted_write(by_month):
    stale_task_path = Path(
        by_month.folder.path, "_temporary/0/task_1_0001_m_000000/month=09"
    )
    by_month.read(["01"]).drop("month").write.parquet(str(stale_task_path))
    by_month.append(by_month.read(["03"]))
    assert ids(by_month) == [1, 2, 3, 3]
