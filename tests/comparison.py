"""Compare a DataFrame with the result of a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
}


def run_sql(
    statement: str, folder: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL statement in DuckDB over the tables in ``folder`` and return its schema and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(statement)
        spark_types = (
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), _to_tuples(
            result.to_arrow_table()
        )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str | Path) -> int:
    """Assert that the schema and rows match, ignoring row order, and return the row count."""
    expected_dtypes, expected = run_sql(statement, folder)
    assert result_df.dtypes == expected_dtypes
    actual = sorted(_to_tuples(result_df.toArrow()), key=_row_sort_key)
    expected.sort(key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)
