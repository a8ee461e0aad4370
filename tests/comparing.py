"""Test helpers for comparing results and reading job output."""

import csv
import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb

from hearthstat.schema import INPUT_SCHEMAS
from hearthstat.statements import with_shared_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        # Use a table rather than a view to prevent predicate pushdown to Parquet statistics, which ignore NaN.
        connection.execute(
            f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def fetch_pandas(data_dir, query):
    """Run a query with the shared CTEs and return the result as a pandas DataFrame."""
    return run_sql(data_dir, with_shared_ctes(query)).df()


def fetch_rows(data_dir, query):
    return run_sql(data_dir, with_shared_ctes(query)).fetchall()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def _to_naive_utc(value):
    return (
        (value - value.utcoffset()).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} is not {right}"


def assert_matches_sql(df, data_dir, sql):
    result = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), result.fetchall())


def read_csv_report(output_dir, name):
    with open(
        output_dir / "reports" / f"{name}.csv", newline="", encoding="utf-8"
    ) as file:
        return list(csv.DictReader(file))


def read_json_report(output_dir, name):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text("utf-8"))


def registry(output_dir, kind=None):
    files = sorted((output_dir / "registry").glob("*.jsonl"))
    entries = [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]
    return [entry for entry in entries if kind in (None, entry["kind"])]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
