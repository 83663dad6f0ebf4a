"""Tests for the plan utilities that distribute large and skewed tables across partitions."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmood.plans.lineage import (
    materialize,
    materialize_with,
    new_scratch_path,
    get_checkpoint_dir,
)
from reelmood.plans.lookup import (
    BROADCAST_LIMIT_KEY,
    skew_safe_join,
    checkpoint_with_size,
)
from reelmood.plans.numbering import (
    number_rows,
    add_group_row_number,
    top_places,
    add_exclusive_prefix_sum,
)
from reelmood.plans.overlap import run_concurrently
from reelmood.plans.pieces import ROWS_PER_TASK_KEY
from reelmood.plans.small import collect_at_most
from reelmood.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Prevent AQE from coalescing these small shuffles into a single partition."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half of its rows on one hot key, plus some null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 99 != 0 THEN id % 1000 END AS key"
    return spark.range(40_000).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    return checkpoint_with_size(
        spark.range(900).selectExpr("id % 800 AS key", "string(id) AS name")
    )


def get_max_partition_fraction(df):
    counts = [
        n for _, n in materialize(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, names, no_broadcasts, how):
    assert_same_rows(
        skew_safe_join(skewed, names, ["key"], how), skewed.join(names.rows, "key", how)
    )


def test_hot_key_is_spread_across_partitions(skewed, names, no_broadcasts):
    assert get_max_partition_fraction(skewed.join(names.rows, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(skew_safe_join(skewed, names, ["key"], "left"))
        < 0.25
    )


def test_duplicate_rows_are_spread_across_partitions(spark, names, no_broadcasts):
    duplicates_df = spark.range(40_000, numPartitions=64).selectExpr("7L AS key")
    assert (
        get_max_partition_fraction(skew_safe_join(duplicates_df, names, ["key"])) < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_partition_count_scales_with_input_size(
    spark, skewed, names, no_broadcasts, how
):
    with temporary_settings(
        spark, {ROWS_PER_TASK_KEY: "2000", SHUFFLE_PARTITIONS_KEY: "2"}
    ):
        joined_df = skew_safe_join(skewed, names, ["key"], how)
        assert get_max_partition_fraction(joined_df) < 0.2
        assert_same_rows(joined_df, skewed.join(names.rows, "key", how))


def test_broadcasts_only_tables_within_size_limit(spark, skewed, names):
    for limit, strategy in (
        (names.n_bytes, "BroadcastHashJoin"),
        (names.n_bytes - 1, "SortMergeJoin"),
    ):
        with temporary_settings(spark, {BROADCAST_LIMIT_KEY: str(limit)}):
            assert strategy in get_physical_plan(skew_safe_join(skewed, names, ["key"]))


def test_size_estimate_counts_string_bytes(spark):
    table = checkpoint_with_size(
        spark.range(10).selectExpr("repeat('é', 1000) AS text")
    )
    assert table.n_rows == 10
    assert 20_000 < table.n_bytes < 21_000


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered = number_rows(skewed, ["key", "id"], "number")
    expected = F.row_number().over(Window.orderBy("key", "id")).cast("bigint") - 1
    assert numbered.n_rows == 40_000
    assert get_max_partition_fraction(numbered.rows) < 0.25
    assert_same_rows(numbered.rows, skewed.withColumn("number", expected))


@pytest.mark.parametrize("within", [[], ["key"]])
def test_prefix_sum_accumulates_across_partitions(skewed, within):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    amount = F.col("id") % 7
    totals_df = add_exclusive_prefix_sum(df, ["id"], amount, "total", within)
    expected = F.sum(amount).over(Window.partitionBy(*within).orderBy("id")) - amount
    assert get_max_partition_fraction(totals_df) < 0.3
    assert_same_rows(totals_df, df.withColumn("total", expected))


def test_group_row_numbering_splits_only_large_groups(skewed):
    numbered_df = add_group_row_number(
        skewed, ["key"], ["id"], "number", largest_in_a_task=100
    )
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert_same_rows(
        numbered_df, add_group_row_number(skewed, ["key"], ["id"], "number")
    )


def test_top_n_limit_is_applied_before_shuffle(skewed):
    plan = get_physical_plan(top_places(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


@pytest.mark.parametrize(
    "condition, total", [("id < 4", 6), ("id < 0", None), ("false", None)]
)
def test_materialize_with_returns_aggregates(spark, condition, total):
    df = spark.range(10).repartition(3).distinct().filter(condition)
    assert materialize_with(df, total="sum(id)")[1] == {"total": total}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_concurrent_steps_inherit_job_tags_and_propagate_errors(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def is_tagged():
        barrier.wait()
        return "overlap" in sc.getJobTags()

    sc.addJobTag("overlap")
    assert run_concurrently(spark, is_tagged, is_tagged) == [True, True]
    sc.removeJobTag("overlap")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
