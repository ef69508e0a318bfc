"""Helpers for writing test tables and comparing results."""

import math
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwatch import catalog
from tierwatch.sources.schemas import INPUT_TABLES

TABLES = {table.name: table for table in INPUT_TABLES}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedStop(Exception):
    """Raised to simulate a job being killed mid-run."""


def write_tables(data_dir, **tables):
    """Append rows (dicts) to each named table as one Parquet file. Missing keys become nulls."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / name
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLES[name].schema)
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def create_df(spark, schema, data):
    """Create a DataFrame from local tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).iterdir():
        if path.stem in TABLES:
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def expected(job_name, data_dir):
    """Run a job's reference SQL in DuckDB and return its (column, Spark type) pairs and rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(catalog.render_sql(job_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df, key, *columns):
    """Collect a dict mapping `key` to one column's value, or to a tuple for multiple columns."""
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in rows(df, key, *columns)
    }


def largest_task_share(df):
    """Return the fraction of rows in a DataFrame's largest partition."""
    counts = [count for _, count in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(counts) / sum(counts)


def read_stored_rows(base_dir, *path_parts):
    """Read a Parquet table's rows as dicts, without using tierwatch or Spark."""
    return sorted(pq.read_table(Path(base_dir, *path_parts)).to_pylist(), key=repr)


def read_stored_tables(output_dir):
    """Read all tables in an output directory, keyed by table name."""
    tables = (
        path.name
        for path in Path(output_dir).iterdir()
        if not path.name.startswith("_")
    )
    return {name: read_stored_rows(output_dir, name) for name in tables}


def data_files(base_dir):
    return set(Path(base_dir).rglob("part-*"))


def assert_same_rows(actual, expected_rows):
    """Assert that rows match, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected_rows)
    actual = sorted(actual, key=_row_sort_key)
    expected_rows = sorted(expected_rows, key=_row_sort_key)
    for got, want in zip(actual, expected_rows, strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"


def assert_matches_sql(df, job_name, data_dir):
    expected_dtypes, expected_rows = expected(job_name, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(rows(df), expected_rows)


def fail_on_call(monkeypatch, target, method_name, call_number):
    """Patch a method to raise `SimulatedStop` instead of running on the given call (1-based)."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedStop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def record_results(monkeypatch, target, function_name):
    """Spy on a function and return a list that accumulates its return values."""
    original = getattr(target, function_name)
    results = []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, function_name, wrapper)
    return results


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, int | float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-7)
    return got == want


def _row_sort_key(row):
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    exact = [
        (0, "") if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    doubles = [
        float(f"{value:.7g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
    return exact, doubles
