"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.queries.definitions import get_definition_sql, build_sql_statement
from basketflow.sources.store import Store


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as a list of tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual, expected = (
        sorted(collect_rows(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def query_duckdb(folder: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB over the tables in a folder. The query may reference the named SQL definitions."""
    return _run(folder, build_sql_statement(query))


def run_sql_definition(folder: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB over the tables in a folder."""
    return _run(folder, get_definition_sql(name))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_write_failure(monkeypatch, table: str, occurrence: int = 1) -> None:
    """Make the nth write to a stored table fail before it starts. All other writes proceed normally."""
    original_write = Store._write
    attempted_writes = []

    def failing_write(store, name, *args):
        attempted_writes.append(name)
        if name == table and attempted_writes.count(name) == occurrence:
            raise Stopped(name)
        original_write(store, name, *args)

    monkeypatch.setattr(Store, "_write", failing_write)


def _run(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
