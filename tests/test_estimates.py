"""Test approximate queries and regression models against exact brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from reelmood.model.logistic import predict_good_probability
from reelmood.model.stars import predict_stars
from reelmood.operators import sketches
from reelmood.queries import evaluation, reception, terms
from reelmood.queries.shared_sql import CLASSIFIED_MENTIONS, MENTIONS, utc_day_sql
from reelmood.sources.tables import read_table
from tests.brute_force import tokenize
from tests.compare import collect_sorted_rows, run_sql
from tests.made_up import frame


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reviews(data_dir):
    return run_sql("SELECT * FROM reviews ORDER BY review_id", data_dir).to_pylist()


def about(count):
    return approx(count, rel=0.05, abs=2)


def test_approx_vocabulary_size(spark, data_dir, reviews):
    docs_by_class = defaultdict(list)
    for review in reviews:
        for class_name in (str(review["label"]), "all"):
            docs_by_class[class_name].append(tokenize(review["body"]))
    assert collect_sorted_rows(terms.approx_vocabulary_size(spark, data_dir)) == [
        (name, len(docs), sum(map(len, docs)), about(len(set().union(*docs))))
        for name, docs in sorted(docs_by_class.items())
    ]


def assert_frequent_terms(actual, texts):
    n = len(texts)
    doc_freq = Counter(term for text in texts for term in set(tokenize(text)))
    reported_terms = {term for term, *_ in actual}
    assert (
        {t for t in doc_freq if doc_freq[t] > 0.05 * n}
        <= reported_terms
        <= {t for t in doc_freq if doc_freq[t] >= 0.04 * n}
    )
    for term, n_docs, estimate, idf in actual:
        assert n_docs == n
        assert doc_freq[term] - 0.01 * n <= estimate <= doc_freq[term]
        assert idf == approx(math.log10(n / estimate))


def test_approx_frequent_terms(spark, data_dir, reviews):
    actual = collect_sorted_rows(terms.approx_frequent_terms(spark, data_dir))
    assert_frequent_terms(actual, [review["body"] for review in reviews])


def test_detects_frequent_term_skewed_across_partitions(spark):
    text_expr = "concat('w', id, if(id < 900 OR id % 150 = 0, ' patchy', '')) AS text"
    docs = spark.range(20_000, numPartitions=5).selectExpr(text_expr)
    actual = collect_sorted_rows(sketches.frequent_terms(docs, "text", error=0.01))
    assert [term for term, *_ in actual] == ["patchy"]
    assert_frequent_terms(actual, [text for (text,) in docs.collect()])


def test_approx_movie_audience(spark, data_dir):
    reference_sql = f"""
        WITH {MENTIONS} SELECT movie_id, {utc_day_sql("created_at")} AS day, list(author_id) AS authors
        FROM mentions WHERE created_at NOT NULL AND author_id NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    expected = []
    cumulative_authors = defaultdict(set)
    for movie_id, day, authors in map(
        dict.values, run_sql(reference_sql, data_dir).to_pylist()
    ):
        cumulative_authors[movie_id].update(authors)
        distinct_counts = about(len(set(authors))), about(
            len(cumulative_authors[movie_id])
        )
        expected.append((movie_id, day, len(authors), *distinct_counts))
    assert (
        collect_sorted_rows(reception.approx_movie_audience(spark, data_dir))
        == expected
    )


def test_audience_estimate_at_high_cardinality(spark):
    mentions = spark.range(600_000).selectExpr(
        "'m' AS movie_id",
        "timestamp_seconds(id div 300000 * 86400) AS created_at",
        "id % 400000 AS author_id",
    )
    actual = collect_sorted_rows(sketches.estimate_daily_audience(mentions))
    assert [row[3:] for row in actual] == [
        about((300_000, 300_000)),
        about((300_000, 400_000)),
    ]


def test_approx_polarity_quantiles(spark, data_dir):
    reference_sql = f"""
        WITH {CLASSIFIED_MENTIONS}
        SELECT movie_id, list_sort(list(good.score - bad.score)) AS polarities FROM mentions
        JOIN scores good ON good.id = post_id AND good.label = 3
        JOIN scores bad ON bad.id = post_id AND bad.label = 1 GROUP BY movie_id"""
    polarities = dict(map(dict.values, run_sql(reference_sql, data_dir).to_pylist()))
    actual = collect_sorted_rows(reception.approx_polarity_quantiles(spark, data_dir))
    assert {movie_id: n for movie_id, n, *_ in actual} == {
        m: len(p) for m, p in polarities.items()
    }
    for movie_id, n, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((probability - 0.01) * n)
            max_rank = math.ceil((probability + 0.01) * n)
            assert (
                approx(value) in polarities[movie_id][max(min_rank - 1, 0) : max_rank]
            )


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def test_logistic_regression_converges_to_optimum(spark, data_dir, reviews):
    good_bad_reviews = [review for review in reviews if review["label"] in (1, 3)]
    train_mask = np.array([review["review_id"] % 5 != 0 for review in good_bad_reviews])
    term_counts = [Counter(tokenize(review["title"])) for review in good_bad_reviews]
    vocabulary = sorted(set().union(*term_counts))
    x = np.array(
        [[1, *(counts[term] for term in vocabulary)] for counts in term_counts],
        dtype=float,
    )
    y = np.array([review["label"] == 3 for review in good_bad_reviews])[train_mask]
    penalty, weights = np.diag([0, *[0.001] * len(vocabulary)]), np.zeros(x.shape[1])
    for _ in range(12):
        p = sigmoid(x[train_mask] @ weights)
        hessian = (x[train_mask].T * (p * (1 - p))) @ x[train_mask] / len(y) + penalty
        weights -= np.linalg.solve(
            hessian, x[train_mask].T @ (p - y) / len(y) + penalty @ weights
        )

    assert collect_sorted_rows(evaluation.good_bad_logistic(spark, data_dir)) == [
        (review["review_id"], review["label"], approx(p_good, abs=0.002))
        for review, p_good, is_train in zip(
            good_bad_reviews, sigmoid(x @ weights), train_mask
        )
        if not is_train
    ]


def test_rare_repeated_token_retains_weight_in_large_training_set(spark, no_broadcasts):
    common_titles = spark.range(1_010_000).selectExpr(
        "int(1 + id % 2 * 2) AS label", "'film' AS title"
    )
    rare_title = frame(spark, [(3, "wow " * 50)], "label int, title string")
    # At the optimum the margin m solves m = 50^2 * (1 - sigmoid(m)) / (0.001 * 1,010,001).
    assert collect_sorted_rows(
        predict_good_probability(common_titles.union(rare_title), rare_title)
    ) == [(3, approx(0.685, abs=0.002))]


@pytest.mark.parametrize(
    "rows, p_good",
    [([], None), ([(3, "a"), (2, "b")], None), ([(3, " "), (1, " ")], 0.5)],
    ids=["no rows", "one class", "no tokens"],
)
def test_logistic_regression_handles_degenerate_training_data(spark, rows, p_good):
    train = frame(spark, rows, "label int, title string")
    docs = spark.range(1).withColumn("title", F.lit("a"))
    assert collect_sorted_rows(predict_good_probability(train, docs)) == [(0, p_good)]


def test_star_predictions_beat_mean_baseline_on_held_out_reviews(spark, sample_dir):
    rating_pairs = collect_sorted_rows(
        evaluation.predict_star_rating(spark, sample_dir), "rating", "predicted_stars"
    )
    actual, predicted = np.array(
        [pair for pair in rating_pairs if 1 <= pair[0] <= 10]
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.85 * actual.std()


def test_star_predictions_cover_all_non_training_reviews(spark, data_dir, reviews):
    predictions = dict(
        collect_sorted_rows(
            evaluation.predict_star_rating(spark, data_dir).drop("rating")
        )
    )
    train_ids = {
        r["review_id"] for r in reviews if r["review_id"] % 5 and 1 <= r["rating"] <= 10
    }
    assert predictions.keys() == {review["review_id"] for review in reviews} - train_ids
    assert all(1 <= stars <= 10 for stars in predictions.values())


def test_star_predictions_depend_only_on_text(spark, awkward_dir, no_broadcasts):
    reviews = read_table(spark, awkward_dir, "reviews")
    copies = reviews.selectExpr("*", "explode(array(0, 1, 2)) AS copy").selectExpr(
        "review_id * 3 + copy AS review_id",
        "if(copy = 2, 10, rating) AS rating",
        "title",
        "body",
    )
    predictions = collect_sorted_rows(
        predict_stars(copies, F.expr("review_id % 3 = 0")).drop("rating")
    )
    original_predictions, relabelled_predictions = (
        [stars for review_id, stars in predictions if review_id % 3 == copy]
        for copy in (1, 2)
    )
    assert original_predictions == relabelled_predictions
    assert len(set(original_predictions)) > 1


@pytest.mark.parametrize("trains, stars", [("false", 5.5), ("rating = 7", 7.0)])
def test_star_predictions_are_constant_for_degenerate_training_data(
    spark, awkward_dir, trains, stars
):
    predictions = predict_stars(
        read_table(spark, awkward_dir, "reviews"), F.expr(trains)
    )
    assert set(collect_sorted_rows(predictions, "predicted_stars")) == {(stars,)}
