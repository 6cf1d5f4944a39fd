"""Test helpers for building small sales tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.plans.cleaning import prepare_rows
from tillroll.sources import schemas
from tillroll.sources.files import Location

DEFAULT_SALE = {
    "customer_id": 1,
    "transaction_date": "2024-03-09 14:05:00",
    "transaction_amount": 100,
    "payment_method": "Card",
    "quantity": 1,
    "discount_percent": 0,
    "city": "Avon",
    "store_type": "Online",
    "customer_age": 30,
    "customer_gender": "Female",
    "loyalty_points": 10,
    "product_name": "Mug",
    "region": "North",
    "returned": "No",
    "feedback_score": 4,
    "shipping_cost": 5,
    "delivery_time_days": 2,
    "is_promotional": False,
    "sent_at": "2025-01-01 00:00:00",
    "issued_at": "2025-01-01 00:00:00",
}


def _cast_value(value, data_type):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return str(value) if pa.types.is_string(data_type) else value


def make_sales_table(rows, schema=schemas.RAW_SALE_SCHEMA):
    """Build an Arrow table from per-row overrides of DEFAULT_SALE. Omitted IDs default to the 1-based row number."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            field.name: _cast_value(
                {**DEFAULT_SALE, **row}.get(field.name, row_number), field.type
            )
            for field in arrow_schema
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def raw_sales(spark, rows, schema=schemas.RAW_SALE_SCHEMA):
    return spark.createDataFrame(make_sales_table(rows, schema), schema)


def make_cleaned_sales_df(spark, rows):
    """Build a sales DataFrame with the cleaned schema, without dropping any rows."""
    return prepare_rows(raw_sales(spark, rows))


def write_parquet(path, rows, schema=schemas.RAW_SALE_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_sales_table(rows, schema), path)
    return str(path)


def rows_from_columns(**columns):
    """Transpose columns into row dicts: a=[1, 2], b=[3, 4] becomes [{'a': 1, 'b': 3}, {'a': 2, 'b': 4}]."""
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def collect_column(rows, column_name):
    """Collect one DataFrame column, ordered by transaction_id."""
    return [
        row[column_name]
        for row in sorted(rows.collect(), key=lambda row: row["transaction_id"])
    ]


def collect_tuples(rows):
    return [tuple(row) for row in rows.collect()]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, wanted {expected_row}"


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query).arrow())


def arrow_rows(table):
    return list(zip(*(values.to_pylist() for values in table.columns)))


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert getattr(field.type, "value_type", field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), field
    if not ordered:
        sort_keys = [
            (field.name, "ascending")
            for field in actual.schema
            if not pa.types.is_nested(field.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(
        actual_col.equals(expected_col)
        for actual_col, expected_col in zip(actual.columns, expected.columns)
    ):
        assert_same_rows(arrow_rows(actual), arrow_rows(expected), ordered)


def assert_matches_sql(actual, data_dir, query):
    """Assert that an Arrow table matches the query result, in order if the query ends with ORDER BY or LIMIT."""
    ordered = query.strip().splitlines()[-1].startswith(("ORDER BY", "LIMIT"))
    assert_same_table(actual, run_sql(data_dir, query), ordered)


def parquet_row_counts(directory):
    """Return the row count of each Parquet part file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def physical_plan(rows):
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(monkeypatch, table_suffix):
    """Fail writes to a table after the data files are written but before the manifest is committed."""
    original_write_text = Location.write_text

    def write_or_fail(location, text):
        if str(Path(location.path).parent.parent).endswith(table_suffix):
            raise SimulatedJobFailure(location.path)
        original_write_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(Exception, match=table_suffix):
        patch.setattr(Location, "write_text", write_or_fail)
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
