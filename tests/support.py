"""Helpers for comparing job output with reference SQL and for building small test tables."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meeplemill.sources.tables import SCHEMAS, table_path


def run_sql(sql, data_dir):
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def approx_rows(rows, tolerance=1e-9):
    """Sort and wrap expected rows for approximate comparison with ``collect_sorted_rows``."""
    return [pytest.approx(row, abs=tolerance) for row in sorted(rows, key=_sort_key)]


def create_arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_input_df(spark, table_name, rows):
    return create_df(spark, SCHEMAS[table_name], rows)


def write_csv(path, header, rows, lineterminator="\n", **dialect):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=lineterminator, **dialect).writerows(
            [header, *rows]
        )


def append_input_file(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(SCHEMAS[table_name], rows)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_type(data_type):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return str(data_type)


def _sorted_rows(table):
    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(column.to_pylist() for column in floats_last)), key=_sort_key)


def _sort_key(row):
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
