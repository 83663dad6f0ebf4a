"""Key salting and repartitioning to bound the number of rows per task.

With the session's settings, a shuffle has a fixed number of tasks, so the data each one sorts or
aggregates grows with the input. This module scales the task count instead and salts hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.plans.lineage import materialize_with
from reelmood.session import SHUFFLE_PARTITIONS_KEY

ROWS_PER_TASK_KEY = "spark.reelmood.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Salt buckets are assigned to tasks by hash, so each task needs many to balance the load.
_SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for salting and partitioning rows. It affects data distribution, never results.

    ``hot_keys`` holds the hash (``_key``) and salt bucket count (``_n_salts``) of each salted key.
    ``n_tasks`` is ``None`` if the input is small enough for the session's default partitioning.
    """

    on: Sequence[str]
    hot_keys: DataFrame
    n_tasks: int | None

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's ``_n_salts`` buckets, stored in ``_salt``."""
        # Include the partition id in the hash so that duplicate rows also spread across buckets.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_n_salts")
        )
        return self._salted(df, salt)

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's ``_n_salts`` buckets, stored in ``_salt``."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1)))

    def in_tasks(self, df: DataFrame, *cols: str) -> DataFrame:
        """Repartition by ``cols`` ahead of a join, aggregation or ranking, if ``n_tasks`` is set."""
        return df.repartition(self.n_tasks, *cols) if self.n_tasks else df

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        is_hot_key = F.xxhash64(*self.on) == F.col("_key")
        salted_df = (
            df.join(F.broadcast(self.hot_keys), is_hot_key, "left")
            .select(*df.columns, F.expr("coalesce(_n_salts, 1L) AS _n_salts"))
            .withColumn("_salt", salt)
        )
        return self.in_tasks(salted_df, *self.on, "_salt")


def plan_salting(
    df: DataFrame,
    on: Sequence[str],
    row_weight: Column,
    fraction: float = 1.0,
    besides: int = 0,
) -> SaltingPlan:
    """Build a salting plan for the key columns ``on`` from a sampled ``fraction`` of the rows.

    Each input row counts as ``row_weight`` rows of load, and ``besides`` is the number of additional
    rows to process. Each hot key exceeds one bucket's share of the load, so there are fewer hot
    keys than buckets.
    """
    spark = df.sparkSession
    grouped_sample = df.sample(fraction, seed=0).groupBy(F.xxhash64(*on).alias("_key"))
    key_loads, metrics = materialize_with(
        grouped_sample.agg(F.sum(row_weight).alias("_load")),
        n_rows="coalesce(sum(_load), 0)",
    )
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
    required_tasks = math.ceil((metrics["n_rows"] / fraction + besides) / rows_per_task)
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    n_buckets = _SALT_BUCKETS_PER_TASK * max(required_tasks, n_partitions)
    bucket_size = max(1.0, metrics["n_rows"] / n_buckets)
    salt_counts = key_loads.select(
        "_key", F.ceil(F.col("_load") / bucket_size).alias("_n_salts")
    )
    # Adaptive query execution coalesces the session's shuffle partitions to about one per core.
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = (
        max(required_tasks, n_cores)
        if required_tasks > min(n_cores, n_partitions)
        else None
    )
    return SaltingPlan(on, salt_counts.filter("_n_salts > 1"), n_tasks)
