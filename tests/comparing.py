"""Compare DataFrame results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN; without can_have_nan, DuckDB relies on them and skips range filters.
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-floating-point columns, so rounding errors don't affect the order."""
    exact_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value, is_exact in zip(row, exact_mask) if is_exact]
        ),
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return repr(actual) == repr(expected) or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=1e-11
        )
    return repr(actual) == repr(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, and return the row count. Only scalar doubles get a tolerance."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows
