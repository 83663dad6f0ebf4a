"""Staging tables in the shared scratch directory, and keys for joining them back to input rows.

Results are materialized between steps for three reasons. Losing an executor requires recomputing at
most one step. A finished step's shuffle files can be deleted immediately. And a join of two staged
tables has a plain shuffle on both sides, which lets AQE split skewed keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.plans.lineage import new_scratch_path
from reelmood.session import temporary_settings
from reelmood.sources.folders import Folder

ROW_KEY_TYPE = "struct<no_id: boolean, id: bigint, content: bigint>"

_STAGING_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_stored_by_step: ContextVar[list[tuple[DataFrame, Folder]]] = ContextVar(
    "stored_by_step"
)


def store(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory as Parquet and read it back."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "rows"))
    with temporary_settings(spark, _STAGING_SPARK_CONF):
        df.write.parquet(folder.path, compression="zstd")
    staged_df = spark.read.schema(df.schema).parquet(folder.path)
    _stored_by_step.get([]).append((staged_df, folder))
    return staged_df


def publish(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Like ``store``, but atomically write a permanent table to ``folder``."""
    with temporary_settings(df.sparkSession, _STAGING_SPARK_CONF):
        return folder.write_table(name, df)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its other staging tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        staged_tables: list[tuple[DataFrame, Folder]] = []
        context_token = _stored_by_step.set(staged_tables)
        try:
            result = step(*args, **kwargs)
            if not any(table is result for table, _ in staged_tables):
                result = store(result)
        finally:
            _stored_by_step.reset(context_token)
        for table, folder in staged_tables:
            if table is result:
                _stored_by_step.get([]).append((table, folder))
            else:
                folder.remove("")
        return result

    return wrapper


def store_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id, which also distinguishes duplicate rows, and ``store`` the result."""
    return store(df.withColumn(id_column, F.monotonically_increasing_id()))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that two rows share only if they have the same id and text.

    The key is never null, and sorts by id with null ids last.
    """
    doc_id = F.col(id_column).cast("bigint")
    # Cast to the exact type of a stored key so that joins can reuse a shuffle on this key.
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("content"),
    ).cast(ROW_KEY_TYPE)


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``key`` and ``text`` to avoid name collisions with other input columns."""
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with working columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``new_columns``, replacing any of the same name."""
    names = [*df.schema["row"].dataType.names, *new_columns]
    n_original = len(names) - len(new_columns)
    overrides = {name.lower(): i for i, name in enumerate(new_columns, n_original)}
    positions = list(
        dict.fromkeys(overrides.get(name.lower(), i) for i, name in enumerate(names))
    )
    # Select by position, since input column names may be duplicated or contain dots.
    positional_df = df.select("row.*", *new_columns.values()).toDF(
        *map(str, range(len(names)))
    )
    return positional_df.select(*(F.col(str(i)).alias(names[i]) for i in positions))
