"""Helpers for building small test tables and comparing results."""

import math
import shutil
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlens import schemas


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


@cache
def records(data_dir, table):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def simulate_retention_cleanup(directories):
    """Delete directories written by the test itself, simulating a retention job."""
    for directory in directories:
        shutil.rmtree(str(directory).removeprefix("file:"))


def run_sql(data_dir, sql):
    """Run a query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in schemas.SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates, comparing floats within the tolerance."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _collect_rows(rows):
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
