"""Tests for key term extraction on inputs too large for the session's shuffle partition count."""

from math import log10

import pytest
from pyspark.sql import functions as F

from reelmood.operators import terms
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import BROADCAST_LIMIT_KEY
from reelmood.plans.pieces import ROWS_PER_TASK_KEY
from reelmood.queries.terms import movie_key_terms
from reelmood.queries.terms_sql import MOVIE_KEY_TERMS
from reelmood.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

SMALL_TASK_CONF = {ROWS_PER_TASK_KEY: "300", SHUFFLE_PARTITIONS_KEY: "2"}


@pytest.fixture
def task_sizes(monkeypatch):
    """Record per-partition row counts of the inputs to `materialize` and `top_places`."""
    sizes = []

    def make_spy(func):
        def wrapper(df, *args):
            partition_counts_df = (
                materialize(df).groupBy(F.spark_partition_id()).count()
            )
            sizes.extend(n for _, n in partition_counts_df.collect())
            return func(df, *args)

        return wrapper

    for name in ("materialize", "top_places"):
        monkeypatch.setattr(terms, name, make_spy(getattr(terms, name)))
    return sizes


@pytest.mark.parametrize("broadcast_limit", ["0", "10000000"])
def test_skewed_movie_terms_span_multiple_partitions(
    spark, tmp_path, task_sizes, broadcast_limit
):
    # Synthetic reviews. One movie has half of the rows and over 3,000 distinct terms.
    spark.range(6000).selectExpr(
        "id AS review_id",
        "concat('m', if(id % 2 = 0, 0, id % 20)) AS movie_id",
        "format_string('the a%d b%d c%d', id, id % 35, id % 601) AS body",
    ).write.parquet(f"{tmp_path}/reviews.parquet")
    with temporary_settings(
        spark, {**SMALL_TASK_CONF, BROADCAST_LIMIT_KEY: broadcast_limit}
    ):
        assert_same_rows(
            movie_key_terms(spark, tmp_path), run_sql(MOVIE_KEY_TERMS, tmp_path)
        )
    assert max(task_sizes) < 3000


def test_null_group_term_counts_are_summed_across_partitions(spark):
    docs_df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id < 10, id, NULL) AS shelf", "if(id < 10, NULL, 'one two two') AS text"
    )
    with temporary_settings(spark, SMALL_TASK_CONF):
        actual = collect_sorted_rows(
            terms.extract_key_terms(docs_df, "shelf", "text"),
            "shelf",
            "place",
            "term",
            "tf",
        )
    assert actual == [(None, 1, "two", 7980), (None, 2, "one", 3990)]


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


@pytest.mark.parametrize("broadcast_limit", ["120000", "10000000"])
def test_only_top_ranked_common_terms_are_shuffled(spark, tmp_path, broadcast_limit):
    # Synthetic reviews. Each of 100 movies has 400 common terms and about 60 rare ones.
    spark.range(40_000).selectExpr(
        "id AS review_id",
        "concat('m', id % 100) AS movie_id",
        "concat('the c', id % 499, if(id < 6000, concat(' r', id % 3499), '')) AS body",
    ).write.parquet(f"{tmp_path}/reviews.parquet")
    settings = {
        **SMALL_TASK_CONF,
        ROWS_PER_TASK_KEY: "6000",
        BROADCAST_LIMIT_KEY: broadcast_limit,
    }
    with temporary_settings(spark, settings):
        result_df = movie_key_terms(spark, tmp_path)
        assert_same_rows(result_df, run_sql(MOVIE_KEY_TERMS, tmp_path))
    assert (
        0 < count_shuffled_rows(result_df._jdf.queryExecution().executedPlan()) < 20_000
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "200", "10000000"])
def test_handles_null_duplicate_and_empty_texts_at_any_broadcast_limit(
    spark, broadcast_limit
):
    # Synthetic texts. Group "d" has no terms but still counts as one of the five groups for IDF.
    rows = [
        *[("a", "Most pair own")] * 2,
        ("b", "most  PAIR"),
        ("c", "most"),
        (None, "most alone"),
        *[("d", text) for text in (None, "", " ?! ")],
    ]
    docs_df = spark.createDataFrame(rows, "shelf string, text string")
    with temporary_settings(spark, {BROADCAST_LIMIT_KEY: broadcast_limit}):
        assert collect_sorted_rows(
            terms.extract_key_terms(docs_df, "shelf", "text", places=2)
        ) == [
            (None, 1, "alone", 1, pytest.approx(log10(5))),
            (None, 2, "most", 1, pytest.approx(log10(5 / 4))),
            ("a", 1, "own", 2, pytest.approx(2 * log10(5))),
            ("a", 2, "pair", 2, pytest.approx(2 * log10(5 / 2))),
            ("b", 1, "pair", 1, pytest.approx(log10(5 / 2))),
            ("b", 2, "most", 1, pytest.approx(log10(5 / 4))),
            ("c", 1, "most", 1, pytest.approx(log10(5 / 4))),
        ]
        for no_key_terms_filter in ("shelf = 'a'", "false"):
            assert (
                collect_sorted_rows(
                    terms.extract_key_terms(
                        docs_df.filter(no_key_terms_filter), "shelf", "text"
                    )
                )
                == []
            )
