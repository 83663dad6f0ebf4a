"""Compare every built-in query expressible in SQL against its reference SQL run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelmood.queries import all_queries
from reelmood.session import temporary_settings
from tests.compare import assert_same_rows, iter_executed_plans, run_sql
from tests.made_up import write_tables

JOB_TAG = "ready-made-query"
QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def test_only_approximate_and_regression_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "approx_frequent_terms",
        "approx_movie_audience",
        "approx_polarity_quantiles",
        "approx_vocabulary_size",
        "classify_hashed_terms",
        "good_bad_logistic",
        "predict_star_rating",
    }


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "awkward_dir"])
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each uses few cores on small tables.

    The `odd_dir` dataset runs with whole-stage code generation enabled, as in production.
    """
    data_dir = request.getfixturevalue(request.param)
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    codegen_enabled = str(request.param == "odd_dir")
    with temporary_settings(spark, {"spark.sql.codegen.wholeStage": codegen_enabled}):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            name: pool.submit(compare, spark, name, data_dir)
            for name in sorted(selected)
        }
        pool.shutdown(cancel_futures=True)


def compare(spark, name, data_dir):
    spark.sparkContext.addJobTag(JOB_TAG)
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows
    assert_same_rows(result_df, expected)
    spark.sparkContext.removeJobTag(JOB_TAG)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_query_plans_avoid_cross_joins_and_row_wise_python_udfs(spark, awkward_dir):
    compare(spark, "build_review_corpus", awkward_dir)
    plans = list(iter_executed_plans(spark, JOB_TAG))
    assert any("ArrowEvalPython" in plan for plan in plans)
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "compare_term_weightings",
        "cross_validated_confusion",
        "explain_predictions",
        "leave_movie_out_accuracy",
        "merge_corpus_runs",
        "reception_with_hashtag_edits",
        "vectorize_phrases",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, no_broadcasts, name
):
    compare(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "corpus_stats",
        "cross_validated_confusion",
        "good_bad_auc",
        "pages_to_predictions",
        "tune_smoothing",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {})
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )


def test_experiment_with_empty_training_set_evaluates_each_review_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"reviews": [(5, "m", "u", 9, 3, "held out", "body")]}
    )
    compare(spark, "compare_training_inputs", data_dir)
