"""Helpers for building small test warehouses and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from inspect import getfile
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
MONEY_COLUMNS = ("gmv", "order_goods_amount", "share_income")
DEFAULT_SALE = {
    "order_goods_id": 1,
    "dt": "2021-04-14",
    "order_id": 1,
    "user_id": 1,
    "id_code": 1,
    "bar_code": "012",
    "brand_id": 1,
    "brand_type": 1,
    "gmv": Decimal(10),
    "order_goods_amount": Decimal(10),
    "count_coll": 1,
    "is_free_goods": "N",
    "is_zero_amount": "N",
}


def get_sample_warehouse_path(scale_factor: str) -> str:
    """Return the path of the sample warehouse for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_schema_columns(schema: str) -> list[tuple[str, str]]:
    """The names and types in a schema such as ``id bigint, gmv decimal(18,2)``."""
    return re.findall(r"(\w+)\s+(\w+(?:\(.*?\))?)", schema)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named warehouse table's schema; omitted columns are null."""
    columns = (
        (column, ARROW_TYPES[dtype])
        for column, dtype in parse_schema_columns(SCHEMAS[name])
    )
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def write_warehouse(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet warehouse with the given rows; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def get_sql_path(job: Callable, name: str | None = None) -> Path:
    """Return the path of the SQL file next to the job's module."""
    return Path(getfile(job)).with_name(f"{name or job.__name__}.sql")


def run_sql(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a warehouse directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_sql(source, sql)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows, ignoring order and floating-point error."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def make_sale(**overrides: object) -> dict:
    """Build an order line that defaults to a valid own-brand sale in yesterday's snapshot."""
    created_at = datetime.fromisoformat(overrides.pop("at", "2021-01-15"))
    amounts = {
        name: Decimal(overrides[name])
        for name in MONEY_COLUMNS
        if overrides.get(name) is not None
    }
    return {
        **DEFAULT_SALE,
        "created_at": created_at,
        "paid_at": created_at,
        **overrides,
        **amounts,
    }


def fail_once(
    monkeypatch, owner: type, method: str, error: BaseException, *, after=False, call=1
):
    """Patch a method to raise ``error`` on invocation number ``call`` (1-based).

    If ``after`` is true, the original method runs before the error is raised.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise error

    monkeypatch.setattr(owner, method, wrapper)


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the Parquet and CSV part files under ``folder``. File names are unique per write."""
    return set(Path(folder).rglob("part-*"))


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, f"{value:.8e}" if isinstance(value, float) else value)
        for value in row
    )
