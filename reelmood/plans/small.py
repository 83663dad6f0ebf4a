"""Bounded collects and literals for moving small amounts of data between Python and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Records = Sequence[Mapping[str, Any]]


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising ``ValueError`` rather than truncating any excess."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return rows


def literal_structs(records: Records, schema: str) -> Column:
    """Return a literal array of structs with the fields of the DDL string ``schema``."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def literal_dataframe(spark: SparkSession, records: Records, schema: str) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_structs(records, schema))
    )


def sql_double(value: float | None) -> str:
    """Return a SQL expression for the exact double ``value``, or a null double for ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array_sql(elements: Iterable[str]) -> str:
    """Return a SQL expression for an array of doubles, which may be empty."""
    return f"CAST(array({', '.join(elements)}) AS array<double>)"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
