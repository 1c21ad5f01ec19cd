"""Helpers for reading and writing test tables and comparing rows."""

import math
import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tomegraph.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}


class Tables:
    """Read and query a folder of Parquet input tables without Spark."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, name):
        return pq.read_table(self.path(name)).to_pylist()

    def path(self, name):
        return table_path(self.folder, name)

    def sql(self, statement):
        """Run a SQL statement in DuckDB and return its column names and rows."""
        with duckdb.connect(config={"threads": 2}) as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{self.path(name)}')"
                )
            relation = connection.sql(statement)
            return relation.columns, relation.fetchall()


def data_folder(scale_factor):
    """Return the test data folder for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def parametrize_queries(*queries):
    """Parametrize a test over the queries that the ``result`` fixture runs."""
    return pytest.mark.parametrize("query", queries)


def write_tables(folder, **rows_by_table):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def read_part_files(folder):
    """Return the text of each Spark part file in ``folder``, sorted by filename."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def assert_same_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(plain_value, rows), key=_sort_key)
        for rows in (df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def plain_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain_value, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_equal(actual, expected):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
