"""Shared test helpers, including comparison of query results against reference SQL."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def clock(seconds: float) -> str:
    """Return ``at(seconds)`` in the timestamp format that event producers use."""
    return at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for every Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles may differ by summation rounding error."""
    left = _to_normalized_arrow(actual)
    right = _to_normalized_arrow(expected)
    assert list(zip(left.schema.names, left.schema.types)) == list(
        zip(right.schema.names, right.schema.types)
    )
    assert len(left) == len(right)
    left = _sort_table(left)
    right = _sort_table(right)
    for name, dtype in zip(left.schema.names, left.schema.types):
        assert left[name].is_null().equals(right[name].is_null()), name
        if pa.types.is_floating(dtype):
            tolerance = 1e-9 if dtype == pa.float64() else 0
            np.testing.assert_allclose(
                left[name].to_numpy(),
                right[name].to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                left[name].drop_null().to_numpy(),
                right[name].drop_null().to_numpy(),
                name,
            )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps as seconds since ``START_TIME``."""

    def normalize_value(value):
        return (
            (value - START_TIME).total_seconds()
            if isinstance(value, datetime)
            else value
        )

    table = df.toArrow()
    rows = [
        tuple(map(normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return _to_normalized_arrow(df).to_pandas()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: field.type == pa.float64()
    )
    return table.sort_by([(field.name, "ascending") for field in fields_doubles_last])
