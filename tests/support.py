"""Helpers for comparing results with expected rows and with the SQL specifications."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from matwarden.sql_specs import build_sql_spec, sql_spec_files
from tests import brute_force
from tests.made_up_data import build_arrow_table

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(input_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def query(input_dir, sql):
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def query_spec_rows(input_dir, name):
    """Run the SQL specification ``name`` and return its rows as dictionaries."""
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(build_sql_spec(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def create_isolated_session(spark, settings):
    """Create a separate Spark session so that ``settings`` do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_in_memory_source(spark, **tables):
    """Create an in-memory DataFrame for each input table from its rows."""
    return {
        name: spark.createDataFrame(build_arrow_table(name, rows), _schema(name))
        for name, rows in tables.items()
    }


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a small tolerance."""
    actual = Counter(map(_to_hashable_row, actual))
    expected = Counter(map(_to_hashable_row, expected))
    extra = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    if len(extra) != len(missing) or not all(map(_rows_are_close, extra, missing)):
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:4]}\n"
            f"{len(missing)} missing rows, such as {missing[:4]}"
        )


def assert_matches_spec(df, input_dir, name):
    """Assert that the column names, types and rows of ``df`` match the SQL specification ``name``."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(build_sql_spec(name))
        actual_schema = [(column, DUCKDB_TYPES[dtype]) for column, dtype in df.dtypes]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_matches_reference(df, input_dir, name):
    """Check ``df`` against job ``name``'s SQL specification, or its brute-force reference if none."""
    if name in sql_spec_files():
        assert_matches_spec(df, input_dir, name)
    else:
        expected = getattr(brute_force, name)(brute_force.load_workbooks(input_dir))
        assert_same_rows(collect_rows(df), expected)


def _schema(name):
    return from_arrow_schema(
        build_arrow_table(name, []).schema, prefer_timestamp_ntz=True
    )


def _to_hashable_row(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row):
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _rows_are_close(left, right):
    return all(
        math.isclose(a, b, rel_tol=1e-12) if type(a) is type(b) is float else a == b
        for a, b in zip(left, right, strict=True)
    )
