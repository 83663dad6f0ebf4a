"""Consecutive ids, running totals and top-N ranking, without sorting a large group in one task.

Rows are range-partitioned into partitions of about equal size. Each partition is numbered
independently and then offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmood.plans.lineage import materialize, materialize_with
from reelmood.plans.lookup import (
    SizedDataFrame,
    skew_safe_join,
    checkpoint_with_size,
    estimated_bytes_sql,
)
from reelmood.plans.small import collect_at_most

# monotonically_increasing_id stores the row index in these low bits and the partition id above them.
_ROW_INDEX_BITS = 33
_MAX_SLICES = 1_000_000

MAX_GROUP_ROWS_PER_TASK = 1_000_000


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> SizedDataFrame:
    """Add a zero-based row number as column ``name``, sorted by ``order``, which must be unique."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(`{name}`, {_ROW_INDEX_BITS}))"
    partition_stats = collect_at_most(
        indexed_df.groupBy(F.expr(partition_id)).agg(
            F.count("*"), F.expr(estimated_bytes_sql(indexed_df))
        ),
        _MAX_SLICES,
        "slices",
    )
    row_counts = {partition: n_rows for partition, n_rows, _ in partition_stats}
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = F.expr(f"{offset_sql} + (`{name}` & {(1 << _ROW_INDEX_BITS) - 1}L)")
    return SizedDataFrame(
        indexed_df.withColumn(name, row_number),
        n_rows=sum(row_counts.values()),
        n_bytes=sum(n_bytes for _, _, n_bytes in partition_stats),
    )


def add_exclusive_prefix_sum(
    rows: DataFrame,
    order: Sequence[str],
    value: Column,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name`` with the sum of ``value`` over the preceding rows of each group.

    Rows are grouped by ``within``, and ``order`` must be unique within a group. A constant value
    of 1 gives a zero-based row number per group.
    """
    partitioned_df, metrics = materialize_with(
        rows.repartitionByRange(*within, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        n_slices="coalesce(max(_slice), 0) + 1",
    )
    window_keys = ["_slice", *within]
    local_sum = _sum_preceding_rows(
        value, Window.partitionBy(*window_keys).orderBy(*order)
    )
    summed_df = partitioned_df.repartitionById(
        metrics["n_slices"], "_slice"
    ).withColumn(name, local_sum)
    if metrics["n_slices"] == 1:
        return summed_df.drop("_slice")
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        partitioned_df.groupBy(*window_keys)
        .agg(F.sum(value).alias("_amount"))
        .select(
            F.struct(*window_keys).alias("_piece"),
            _sum_preceding_rows(F.col("_amount"), offset_window).alias("_carried"),
        )
        .filter("_carried != 0")
    )
    joined_df = summed_df.join(
        F.broadcast(offsets_df), F.struct(*window_keys) == F.col("_piece"), "left"
    )
    return joined_df.select(
        *rows.columns, (F.col(name) + F.zeroifnull("_carried")).alias(name)
    )


def add_group_row_number(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    name: str,
    largest_in_a_task: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Number each group's rows from 0, counting first so only large groups are range-partitioned."""
    group_sizes = rows.groupBy(*within).count()
    large_groups = checkpoint_with_size(
        group_sizes.filter(F.col("count") > largest_in_a_task).drop("count")
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
        - 1
    )
    if not large_groups.n_rows:
        return rows.withColumn(name, row_number)
    numbered_large_df = add_exclusive_prefix_sum(
        skew_safe_join(rows, large_groups, within, "semi"),
        order,
        F.lit(1),
        name,
        within,
    )
    return (
        skew_safe_join(rows, large_groups, within, "anti")
        .withColumn(name, row_number)
        .unionByName(numbered_large_df)
    )


def quantize_for_ranking(value: str) -> Column:
    """Quantize a column to six decimals so floating-point error in logarithms cannot affect ranks."""
    return F.rint(F.col(value) * 1e6)


def top_places(
    rows: DataFrame, within: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a one-based rank in the column ``place``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``top_n`` rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("place", rank).filter(f"place <= {top_n}")


def _sum_preceding_rows(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
