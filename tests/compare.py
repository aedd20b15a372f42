"""Helpers for collecting results and comparing them regardless of row order."""

import math
from datetime import datetime

import duckdb
import pyarrow.parquet as pq

from genofeat import schemas
from genofeat.plans.sql_views import with_view_ctes


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def query_views(data_dir: str, query: str) -> list[dict]:
    return run_sql(data_dir, with_view_ctes(query))


def get_executed_plan(df) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order and float rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, dict) and isinstance(wanted, dict):
        return actual.keys() == wanted.keys() and all(
            _is_close(actual[key], wanted[key]) for key in actual
        )
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return actual == wanted


def _sort_key(row: dict) -> str:
    def normalize(value):
        if isinstance(value, list):
            return [normalize(element) for element in value]
        if isinstance(value, datetime):
            return value.timestamp()
        return (
            f"{value + 1e-7:.5f}"
            if isinstance(value, float)
            else (value is None, str(value))
        )

    return repr([normalize(value) for value in row.values()])
