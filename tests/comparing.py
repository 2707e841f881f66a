"""Helpers for comparing job output with DuckDB results computed from the same tables."""

import datetime
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelmill.plans.definitions import SQL_FOLDER, expand_sql
from reelmill.schemas import TABLES


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference the library's SQL files as subqueries."""
    return run_sql(data_dir, expand_sql(query, SQL_FOLDER))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps from the local time zone to UTC."""

    def normalize_timestamp(value):
        is_timestamp = isinstance(value, datetime.datetime)
        return (
            value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            if is_timestamp
            else value
        )

    return [tuple(map(normalize_timestamp, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    assert_same_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df: DataFrame) -> set[str]:
    """Return the columns read by the file scans in the DataFrame's physical plan."""
    scans = re.findall(r"FileScan \w+ \[(.*?)\]", get_physical_plan(df))
    assert scans, "the plan reads no file"
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        (value is None, round(value, 7) if isinstance(value, float) else 0)
        for value in row
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
