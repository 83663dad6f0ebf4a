"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match. Floats are compared with a tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def iter_executed_plans(spark: SparkSession, tag: str) -> Iterator[str]:
    """Yield the plan of every execution so far with a job tag, including checkpoints and writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    for log_path in Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"):
        with log_path.open() as events:
            for event in events:
                if (
                    "SQLExecutionStart" in event[:99]
                    and tag in event
                    and event.endswith("\n")
                ):
                    yield json.loads(event)["physicalPlanDescription"]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    return sorted(
        rows, key=lambda row: _sort_key([row[i] for i in indices_floats_last])
    )


def _sort_key(row) -> list:
    return [(False, 0) if value is None else (True, value) for value in row]


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
