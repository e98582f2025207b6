"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from farelane.session import create_local_dataframe
from farelane.sources.tables import SCHEMAS, table_path


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_dataframe(spark, enumerate(values), f"at int, value {data_type}")
    return df.orderBy("at").select(function(F.col("value"))).toArrow()[0].to_pylist()


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_tuples(result: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Return the result's rows as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return sorted(result, key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and actual.schema.types == expected.schema.types
    ):
        actual, expected = _drop_common_rows(actual, expected)
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _drop_common_rows(left: pa.Table, right: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each table's unmatched rows, using DuckDB's EXCEPT ALL because matching rows in Python is slow."""
    with duckdb.connect() as connection:
        connection.register("one", left).register("other", right)
        diff_statements = (
            "FROM one EXCEPT ALL FROM other",
            "FROM other EXCEPT ALL FROM one",
        )
        return tuple(
            pa.table(connection.sql(statement)) for statement in diff_statements
        )


def _sort_key(row: tuple) -> tuple:
    # Round floats and compare them last so that floating-point error cannot change the row order.
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        float(f"{value:.6g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
