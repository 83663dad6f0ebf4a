"""Test naive Bayes training and scoring against a hand-computed example and Spark ML."""

import math
import random
from functools import partial

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pytest import approx

from reelmood.functions.text import tokenize
from reelmood.model import bayes, inspection
from reelmood.model.bayes import fit, fit_weighted, fit_with_idf, refit
from reelmood.model.rules import TokenRules
from reelmood.model.sparse import SparseBayesModel
from reelmood.model.weighting import Weighting
from reelmood.operators import terms, vectors
from reelmood.plans.lookup import BROADCAST_LIMIT_KEY
from reelmood.queries import classifier
from reelmood.session import temporary_settings
from reelmood.sources.model_store import load_model, save_model
from reelmood.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    iter_executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.made_up import frame


@pytest.fixture(scope="module")
def textbook(spark):
    """Example 13.1 from Manning et al., "Introduction to Information Retrieval"."""
    rows = [
        (1, "Chinese Beijing Chinese"),
        (1, "Chinese Chinese Shanghai"),
        (1, "Chinese Macao"),
        (2, "Tokyo Japan Chinese"),
    ]
    return examples(spark, *rows)


@pytest.fixture(scope="module")
def model(textbook):
    return fit(textbook, "text")


def examples(spark, *rows):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return frame(spark, rows_with_ids, "id int, label int, text string")


def texts(spark, *values):
    return frame(spark, list(enumerate(values)), "id int, text string")


def test_class_priors_are_smoothed(model):
    assert collect_sorted_rows(inspection.summarize_classes(model)) == [
        (1.0, 3, 8, 6, approx(math.log(2 / 3))),
        (2.0, 1, 3, 6, approx(math.log(1 / 3))),
    ]


def test_likelihoods(model):
    rows = collect_sorted_rows(
        inspection.term_likelihoods(model), "label", "term", "log_likelihood"
    )
    likelihoods = [math.exp(value) for _, _, value in rows]
    assert likelihoods[:6] == approx([1 / 7, 3 / 7, 1 / 14, 1 / 7, 1 / 7, 1 / 14])
    assert likelihoods[6:] == approx([1 / 9, 2 / 9, 2 / 9, 1 / 9, 1 / 9, 2 / 9])


def test_predictions(spark, model):
    docs = texts(
        spark, "Chinese Chinese Chinese Tokyo Japan", "TOKYO, Japan unheard", "new", " "
    )
    assert collect_sorted_rows(
        model.classify(docs, "text"), "id", "prediction", "scores"
    ) == [
        (0, 1.0, approx([-8.2255, -8.6190], abs=1e-4)),
        (1, 2.0, approx([-5.6836, -4.1068], abs=1e-4)),
        (2, 1.0, approx([-0.4055, -1.0986], abs=1e-4)),
        (3, 1.0, approx([-0.4055, -1.0986], abs=1e-4)),
    ]


def test_report_lines_preserve_original_text(spark, model):
    report = inspection.prediction_report(
        model, texts(spark, "Tokyo, Japan!", None), "text"
    )
    assert collect_sorted_rows(report, "id", "report_line") == [
        (0, "Result for 'Tokyo, Japan!': 2.0"),
        (1, "Result for '': 1.0"),
    ]


def test_vectorize_builds_sparse_term_counts(textbook):
    vectorized = vectors.vectorize(
        textbook, "text", vectors.vocabulary(textbook, "text")
    )
    assert collect_sorted_rows(vectorized)[0] == (
        0,
        1,
        6,
        ["beijing", "chinese"],
        [1.0, 2.0],
        [0, 1],
    )


def test_spark_ml_learns_same_likelihoods_from_vectors(textbook):
    vectorized = vectors.vectorize(
        textbook, "text", vectors.vocabulary(textbook, "text")
    )
    spark_ml_model = NaiveBayes().fit(
        vectorized.withColumn("features", vectors.to_ml_vector())
    )
    assert math.exp(spark_ml_model.theta[0, 1]) == approx(3 / 7)


def test_idf_excludes_term_in_exactly_five_percent_of_documents(spark):
    docs = texts(spark, "all once twice", "all twice twice", *["all"] * 18)
    assert collect_sorted_rows(terms.build_idf_table(docs, "text")) == [
        ("all", 20, 0.0),
        ("twice", 2, 1.0),
    ]


def test_term_frequency_of_large_document_avoids_shuffle(spark):
    counts = terms.compute_term_frequency(
        texts(spark, " ".join(map(str, [*range(50_000)] * 2))), "text"
    )
    assert "Exchange" not in get_physical_plan(counts)
    assert collect_sorted_rows(counts.groupBy("tf").count()) == [(2, 50_000)]


def test_ties_resolve_to_lowest_label(spark):
    tied_model = fit(examples(spark, (3, "b"), (1, "a"), (None, "c")), "text")
    assert (
        collect_sorted_rows(
            tied_model.classify(texts(spark, "c", "a b"), "text"), "prediction"
        )
        == [(1.0,)] * 2
    )


def test_probabilities_are_numerically_stable_for_long_documents(spark, model):
    (row,) = model.classify(texts(spark, "tokyo " * 100_000), "text").collect()
    assert row["score"] == approx(math.log(1 / 3) + 100_000 * math.log(2 / 9))
    assert row["probabilities"] == [0.0, 1.0]


def test_empty_training_set_yields_no_predictions(spark):
    empty_model = fit(examples(spark), "text")
    docs = texts(spark, "a")
    assert collect_sorted_rows(empty_model.classify(docs, "text")) == []
    assert collect_sorted_rows(empty_model.annotate(docs, "text")) == [(0, None)]


def test_empty_vocabulary_falls_back_to_priors(spark):
    prior_only_model = fit(examples(spark, (1, " "), (2, " "), (2, "! !")), "text")
    assert collect_sorted_rows(
        prior_only_model.annotate(texts(spark, "a"), "text")
    ) == [(0, 2.0)]


def test_single_class_model_has_no_top_terms_or_explanations(spark):
    single_class_model = fit(examples(spark, (1, "a")), "text")
    assert collect_sorted_rows(inspection.top_terms(single_class_model)) == []
    assert (
        collect_sorted_rows(
            inspection.explain(single_class_model, texts(spark, "a"), "text")
        )
        == []
    )


def test_rejects_invalid_hyperparameters(textbook):
    with pytest.raises(ValueError, match="Smoothing"):
        fit(textbook, "text", smoothing=0)
    with pytest.raises(ValueError, match="TF"):
        Weighting("squared")


@pytest.mark.parametrize("broadcast_limit", [10**8, 0])
def test_sparse_and_dense_models_produce_same_scores(
    spark, monkeypatch, broadcast_limit
):
    rng = random.Random(0)
    titles = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(40)]
    train = examples(
        spark, (9, " "), *((i % 7, title) for i, title in enumerate(titles[:20]))
    )
    docs = texts(spark, None, " ", "z y z", *(f"{title} new" for title in titles))
    with temporary_settings(spark, {BROADCAST_LIMIT_KEY: str(broadcast_limit)}):
        dense_model = fit(train, "text", smoothing=0.5)
        monkeypatch.setattr(bayes, "CLASSES_AS_COLUMNS", 2)
        sparse_model = fit(train, "text", smoothing=0.5)
        actual = sparse_model.classify(docs, "text", carry_text=True)
        expected = dense_model.classify(docs, "text", carry_text=True)
    assert isinstance(sparse_model, SparseBayesModel)
    assert_same_rows(actual, expected.select(actual.columns))
    assert collect_sorted_rows(actual.filter("id = 2"), "unknown_terms") == [
        (["y", "z"],)
    ]
    assert_same_rows(
        inspection.summarize_classes(sparse_model),
        inspection.summarize_classes(dense_model),
    )


def test_weighted_models_match_hand_computed_scores(spark, textbook, tmp_path):
    rules = TokenRules(stemming=True)
    weightings = [Weighting("binary"), Weighting("augmented")]
    binary_model, augmented_model = fit_weighted(
        textbook, "text", weightings=weightings, rules=rules
    )
    save_model(augmented_model, tmp_path)
    docs = texts(spark, "Tokyos tokyo new new new new")
    # Binary TF: "tokyo" is 1 of the 3 terms in class 2, and the vocabulary size is 6.
    (row,) = inspection.prediction_report(binary_model, docs, "text").collect()
    assert (row.score, row.unknown_terms) == (approx(math.log(1 / 3 * 2 / 9)), ["new"])
    # Augmented TF: 0.5 + 0.5 * 2 / 4 = 0.75, where the unknown term sets the maximum count of 4.
    (row,) = load_model(spark, tmp_path).classify(docs, "text").collect()
    assert row.scores[1] == approx(math.log(1 / 3) + 0.75 * math.log(2 / 9))


def test_rejects_missing_id_column_and_idf_refit(textbook, model):
    with pytest.raises(ValueError, match="id column"):
        model.classify(textbook.select("text"), "text")
    with pytest.raises(ValueError, match="IDF"):
        refit(fit_with_idf(textbook, "text"), textbook, "text")


def test_incremental_refit_matches_full_training(textbook, model):
    new_examples = textbook.filter("id >= 2")
    updated_model = refit(fit(textbook.filter("id < 2"), "text"), new_examples, "text")
    assert updated_model.summary == model.summary
    assert_same_rows(updated_model.terms, model.terms)


@pytest.mark.parametrize(
    "train",
    [fit_with_idf, partial(fit, rules=TokenRules(hash_slots=64))],
    ids=["idf", "hashed"],
)
def test_save_load_round_trip_preserves_scores(spark, textbook, tmp_path, train):
    trained_model = train(textbook, "text")
    save_model(trained_model, tmp_path)
    loaded_model = load_model(spark, tmp_path)
    assert_same_rows(
        loaded_model.classify(textbook, "text"),
        trained_model.classify(textbook, "text"),
    )


def test_scoring_uses_training_token_rules(spark):
    rules = TokenRules(drop_empty=True, negation=True, stemming=True)
    trained_model = fit(
        examples(spark, (1, "wasn't  liked"), (3, "likes")), "text", rules=rules
    )
    assert collect_sorted_rows(trained_model.vocabulary().rows) == [
        ("like",),
        ("not_like",),
    ]
    docs = texts(spark, "not liking", "liking")
    assert collect_sorted_rows(trained_model.annotate(docs, "text")) == [
        (0, 1.0),
        (1, 3.0),
    ]


@pytest.mark.parametrize("broadcast_limit", [10**8, 20_000, 0])
def test_scores_match_spark_ml_across_broadcast_limits(
    spark, sample_dir, broadcast_limit
):
    reviews, phrases = (
        read_table(spark, sample_dir, name) for name in ("reviews", "phrases")
    )
    titles = reviews.withColumn("tokens", tokenize("title"))
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features").fit(titles)
    expected = (
        NaiveBayes()
        .fit(vectorizer.transform(titles))
        .transform(vectorizer.transform(phrases.withColumn("tokens", tokenize("text"))))
        .select(
            "phrase_id", "prediction", vector_to_array("rawPrediction")[3].alias("good")
        )
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_KEY: str(broadcast_limit)}):
        actual = fit(reviews, "title").classify(phrases, "text")
    assert_same_rows(
        actual.selectExpr("phrase_id", "prediction", "scores[3] AS good"), expected
    )


def test_scoring_small_batch_does_not_shuffle_large_model(spark, sample_dir):
    large_model = fit(read_table(spark, sample_dir, "reviews"), "title")
    rare_term = large_model.terms.filter("array_max(counts) = 1").first()["term"]
    docs = texts(spark, f"the {rare_term} {rare_term}", "unheard")
    with temporary_settings(spark, {BROADCAST_LIMIT_KEY: "20000"}):
        predictions = large_model.classify(docs, "text").select("id", "score")
    assert "SortMergeJoin" not in get_physical_plan(predictions)
    assert_same_rows(
        predictions, large_model.classify(docs, "text").select("id", "score")
    )


def test_hashed_vocabulary_contains_only_slot_indices(spark, sample_dir):
    hashed_model = fit(
        read_table(spark, sample_dir, "reviews"),
        "title",
        rules=TokenRules(hash_slots=16),
    )
    assert collect_sorted_rows(hashed_model.vocabulary().rows) == [
        (slot,) for slot in range(16)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_hashed_predictions_closely_match_exact_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = collect_sorted_rows(
        classifier.classify_phrases(spark, data_dir), "phrase_id", "prediction"
    )
    hashed = collect_sorted_rows(classifier.classify_hashed_terms(spark, data_dir))
    assert len(hashed) == len(exact)
    assert len(set(exact) & set(hashed)) >= 0.99 * len(exact)


def test_training_scans_input_once(spark, awkward_dir):
    tag = "training-once"
    spark.sparkContext.addJobTag(tag)
    try:
        fit(read_table(spark, awkward_dir, "reviews"), "title")
    finally:
        spark.sparkContext.removeJobTag(tag)
    assert sum("Scan parquet" in plan for plan in iter_executed_plans(spark, tag)) == 1


@pytest.mark.parametrize(
    "rules", [TokenRules(), TokenRules(True, True, True, hash_slots=8)]
)
def test_fit_keeps_classes_without_tokens_and_drops_null_labels(spark, rules):
    # Synthetic training examples.
    rows = [
        (1, None),
        (2, "  "),
        (3, "fine"),
        (3, "fine"),
        (4, ""),
        (None, "unlabelled"),
    ]
    train = frame(spark, rows, "label int, text string")
    classes = fit(train, "text", rules=rules).summary.classes
    assert [(stats.label, stats.n_docs) for stats in classes] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert fit(train.filter("label IS NULL"), "text", rules=rules).labels == []
