"""Test helpers for building input tables, simulating job failures and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from weighbridge.sources.schemas import SCHEMAS, ddl
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Location, locate

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

Rows = Iterable[Sequence | Mapping]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow source table from tuples in column order, or from dicts (missing columns become null)."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_source_dfs(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Create source DataFrames from the given rows, keyed by table name."""
    return {
        name: spark.createDataFrame(make_arrow_table(name, rows), ddl(name))
        for name, rows in tables.items()
    }


def append_parquet_files(source_dir: Path, **tables: Rows | pa.Table) -> str:
    """Append one Parquet file to each named table in a source directory and return the directory path."""
    for name, rows in tables.items():
        (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        # Write to a temporary path and rename, so a running stream never reads a partial file.
        temp_path = source_dir / f"{uuid4().hex}.parquet"
        pq.write_table(table, temp_path)
        temp_path.rename(source_dir / f"{name}.parquet" / temp_path.name)
    return str(source_dir)


def override_sources(source_dir: str, **overrides: Location) -> dict[str, Location]:
    """Return the table locations for a source directory with the given overrides applied."""
    return {name: locate(source_dir, name) for name in SCHEMAS} | overrides


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the given commit (1-based) and assert that the block raises it."""
    original_commit = Store._record
    call_counter = count(1)

    def failing_commit(store: Store, *args) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(store, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(Store, "_record", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting a subset of columns."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=_sort_key,
    )


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_cols = sorted(
        actual.schema.names, key=lambda name: actual[name].type == pa.float64()
    )
    for row, expected_row in zip(
        rows_of(actual, *sort_cols), rows_of(expected, *sort_cols), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{sort_cols}: {row} != {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [() if value is None else (value,) for value in row]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(
    result: DataFrame | pa.Table, columns: str, *expected_rows: tuple
) -> None:
    """Assert that the space-separated columns match the expected rows in any order, within floating-point tolerance."""
    actual = rows_of(result, *columns.split())
    expected = sorted(expected_rows, key=_sort_key)
    assert [len(row) for row in actual] == [
        len(row) for row in expected
    ], f"{actual} != {expected}"
    assert all(
        all(map(_is_close, *pair)) for pair in zip(actual, expected, strict=True)
    ), f"{actual} != {expected}"
