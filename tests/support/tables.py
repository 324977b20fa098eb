"""Helpers for reading, writing and comparing small tables represented as lists of dicts."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.schemas import TABLES
from postlens.sources.small import create_local_df


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_rows(data_dir, name, rows, file_name=None):
    """Write rows to Parquet with the schema ``TABLES[name]``, filling missing columns with null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
    pq.write_table(table, Path(data_dir, f"{file_name or name}.parquet"))


def create_df(spark, name, rows):
    """Create a DataFrame with the schema ``TABLES[name]``, filling missing columns with null."""
    return create_local_df(
        spark,
        [[row.get(column) for column in TABLES[name].names] for row in rows],
        TABLES[name],
    )


def to_rows(table):
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else list(table)


def select_fields(row, names):
    return {name: row.get(name) for name in names}


def index_by_key(table, key):
    rows = to_rows(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def query_rows(connection, sql):
    result = connection.execute(sql)
    names = [column[0] for column in result.description]
    return [dict(zip(names, row)) for row in result.fetchall()]


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression(column)`` on a column of ``values`` and collect the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(df["value"])).collect()]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and column order match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = to_rows(actual), to_rows(expected)
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value)
            for name, value in row.items()
            if name not in float_columns and not isinstance(value, list)
        ]
        return exact_values, [
            f"{row[name]:.6g}"
            for name in sorted(float_columns)
            if row.get(name) is not None
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{str(mismatches)[:600]} in {str(actual_row)[:600]}"
