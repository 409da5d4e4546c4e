"""Compare a Spark result with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's, ignoring row order and float rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_arrow_rows(actual)
    expected_rows = _sorted_arrow_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_values_equal, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=_row_sort_key)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_arrow_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b
