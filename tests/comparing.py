"""Compare a job's result with its reference SQL query, run by DuckDB over the same files."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from lapsewise.plans.sql import render_sql

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return its (column name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Assert that the rows are equal, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    if not ordered:
        actual, expected = (
            sorted(rows, key=lambda row: repr(_sort_key(row)))
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the named reference query."""
    dtypes, rows = run_sql(render_sql(query_name), data_dir)
    assert result_df.dtypes == dtypes
    assert_same_rows(result_df.collect(), rows, ordered)


def run_sql_as_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    """Return the named reference query's result as a pandas DataFrame, with decimals and dates as Python objects."""
    dtypes, rows = run_sql(render_sql(query_name), data_dir)
    return pd.DataFrame(rows, columns=[column for column, _ in dtypes])
