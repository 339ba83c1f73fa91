"""Helpers to query Parquet tables with DuckDB and compare the results with a DataFrame."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    order = [(field.name, "ascending") for field in fields]
    for got, want in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        for name, value in want.items():
            if isinstance(value, float) and got[name] is not None:
                assert math.isclose(got[name], value, rel_tol=1e-10, abs_tol=1e-12), (
                    got,
                    want,
                )
            else:
                assert got[name] == value, (got, want)


def approx_or_none(expected: float | None, rel_tol: float):
    """Return ``pytest.approx`` with a relative tolerance, or None if ``expected`` is None."""
    return None if expected is None else pytest.approx(expected, rel=rel_tol, abs=0)
