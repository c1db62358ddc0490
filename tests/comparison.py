"""Compare a job's output with the result of its reference SQL statement in DuckDB."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from runlens.plans.sql import build_statement


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against the Parquet tables in a directory and return the column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def get_expected_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named library statement and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(build_statement(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_statement(result_df: DataFrame, name: str, data_dir: str) -> None:
    columns, rows = run_sql(build_statement(name), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. JSON is compared by value and floats to nine digits."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        ]
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, str) and value.startswith(("{", "[")):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
