"""Helpers for persisting intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelmood-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelmood-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the context, preserving the partitioning.

    Lineage is retained, so Spark can recompute the partitions of a lost executor.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def materialize_to_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table under the checkpoint directory and read it back.

    Unlike a checkpoint, the table has a known size and supports column and partition pruning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return SQL aggregates computed in the same pass."""
    aggregates = [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in totals.items()]
    # Observe by name: an Observation object would leave the session unable to serialize ML models.
    observed = rows.observe("totals", *aggregates)
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().get("totals")
    if metrics.isEmpty():
        return checkpointed, checkpointed.agg(*aggregates).first().asDict()
    row = metrics.get()
    return checkpointed, {name: row.get(index) for index, name in enumerate(totals)}
