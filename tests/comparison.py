"""Helpers for running reference SQL in DuckDB and comparing the results with Spark's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("container_logs", "log_files", "worker_nodes", "taxi_trips", "trip_reissues")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            table_path = Path(data_dir) / f"{table}.parquet"
            if table_path.exists():
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.sql(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with naive UTC timestamps."""
    table = _normalize_types(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_same_result(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_types(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    timestamp_ntz = pa.timestamp("us")
    types = [
        timestamp_ntz if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> tuple:
    """Sort on floats last, so that rounding error cannot reorder rows that differ elsewhere."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
