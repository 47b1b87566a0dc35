"""Helpers for comparing Spark results with expected rows and with the library's reference SQL."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()), key=repr
    )


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB, with the tables in ``data_dir`` as views, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_equals_sql(result: pa.Table, sql: str, data_dir: Path) -> None:
    """Assert that ``result`` has the same columns and rows as the output of ``sql``, ignoring row order."""
    columns, expected_rows = run_sql(sql, data_dir)
    assert result.column_names == columns, f"{result.column_names} instead of {columns}"
    actual = _to_row_multiset(zip(*result.to_pydict().values()))
    expected = _to_row_multiset(expected_rows)
    assert (
        actual == expected
    ), f"missing: {list(expected - actual)[:5]}, unexpected: {list(actual - expected)[:5]}"


def _to_row_multiset(table: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in table
    )
