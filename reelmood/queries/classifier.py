"""Queries that train, inspect and apply the sentiment model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.ratings import UNRATED
from reelmood.jobs import training
from reelmood.model import inspection
from reelmood.model.adaptation import adapt
from reelmood.model.bayes import fit, fit_with_idf, build_model_from_counts
from reelmood.model.rules import TokenRules
from reelmood.model.tally import tally
from reelmood.model.weighting import ALL_WEIGHTINGS
from reelmood.operators.corpus import summarize_movie_reviews
from reelmood.plans.lineage import new_scratch_path
from reelmood.queries.inputs import (
    read_raw_posts,
    read_reviews_with_bodies,
    read_crawled_pages,
    train_title_model,
)
from reelmood.sources.tables import read_repartitioned, read_table

NUM_HASH_BUCKETS = 2**22
# One example each of negative, mixed and positive sentiment.
EXAMPLE_TEXTS = (
    "the worst movie ever",
    "terrible boring but great on the other hand",
    "pure awesome",
)


def classify_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on the review titles and classify every phrase."""
    predictions = train_title_model(spark, data_dir).classify(
        _read_phrases(spark, data_dir), "text"
    )
    return predictions.select("phrase_id", "prediction", "score")


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report line per phrase, with its original text and the title model's prediction."""
    model = train_title_model(spark, data_dir)
    report = inspection.prediction_report(model, _read_phrases(spark, data_dir), "text")
    return report.select("phrase_id", "prediction", "report_line")


def classify_given_texts(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = EXAMPLE_TEXTS
) -> DataFrame:
    """Train and save the title model, then report the saved model's predictions for ``texts``."""
    model_dir = new_scratch_path(spark, "model")
    training.train_model(read_table(spark, data_dir, "reviews"), model_dir)
    return training.classify_texts(spark, texts, model_dir)


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stored label with the class and probability predicted from its title."""
    titles = read_table(spark, data_dir, "reviews").select(
        "review_id", "label", "title"
    )
    predictions = train_title_model(spark, data_dir).classify(titles, "title")
    return predictions.select("review_id", "label", "prediction", "probability")


def classify_phrases_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the phrases using IDF-weighted counts to down-weight common words."""
    model = fit_with_idf(read_table(spark, data_dir, "reviews"), "title")
    predictions = model.classify(_read_phrases(spark, data_dir), "text")
    return predictions.select("phrase_id", "prediction", "score")


def classify_hashed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the phrases using feature hashing to bound the model size."""
    rules = TokenRules(hash_slots=NUM_HASH_BUCKETS)
    model = fit(read_table(spark, data_dir, "reviews"), "title", rules=rules)
    return model.classify(_read_phrases(spark, data_dir), "text").select(
        "phrase_id", "prediction"
    )


def classify_posts_stemmed_negated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every social post with a title model that uses negation marking and stemming."""
    rules = TokenRules(negation=True, stemming=True)
    model = fit(read_table(spark, data_dir, "reviews"), "title", rules=rules)
    predictions = model.classify(_read_post_texts(spark, data_dir), "text")
    return predictions.select("post_id", "prediction", "score")


def classify_unrated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unrated reviews with a model trained on the titles and bodies of rated reviews."""
    reviews = read_reviews_with_bodies(spark, data_dir)
    is_unrated = F.col("label") == UNRATED
    unrated_df = reviews.filter(is_unrated).select(
        "review_id", "movie_id", "title", "body"
    )
    predictions = fit(reviews.filter(~is_unrated), "title", "body").classify(
        unrated_df, "title", "body"
    )
    return predictions.select("review_id", "movie_id", "prediction", "score")


def classify_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply the classifier on a different dataset: long documents labelled by quality."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    model = build_model_from_counts(
        tally(documents.join(labels, "doc_id"), "text"), labels
    )
    return model.classify(documents, "text").select("doc_id", "prediction", "score")


def adapt_model_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rated review titles, adapt to the posts by self-training, then classify the posts."""
    rated_df = read_table(spark, data_dir, "reviews").filter(F.col("label") != UNRATED)
    posts = _read_post_texts(spark, data_dir)
    model = adapt(fit(rated_df, "title"), posts, "post_id", "text")
    return model.classify(posts, "text").select("post_id", "prediction", "probability")


def movie_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each movie's star ratings and predicted sentiment, with its catalogue rating."""
    reviews = read_table(spark, data_dir, "reviews")
    titles = reviews.select("review_id", "movie_id", "rating", "title")
    predictions = train_title_model(spark, data_dir).annotate(titles, "title")
    return summarize_movie_reviews(
        predictions, read_table(spark, data_dir, "title_catalog")
    )


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's smoothed log likelihood of every term in every class."""
    return inspection.term_likelihoods(train_title_model(spark, data_dir))


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most discriminative terms for each class."""
    return inspection.top_terms(train_title_model(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phrase's top three terms by contribution to the margin over the runner-up class."""
    return inspection.explain(
        train_title_model(spark, data_dir), _read_phrases(spark, data_dir), "text"
    )


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, and return the saved model's class summary."""
    reviews = read_table(spark, data_dir, "reviews")
    return inspection.summarize_classes(
        training.train_model(reviews, new_scratch_path(spark, "model"))
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then score every phrase per class using only the saved model."""
    output_dir = new_scratch_path(spark, "scoring")
    training.train_model(read_table(spark, data_dir, "reviews"), f"{output_dir}/model")
    return training.score_phrases(
        _read_phrases(spark, data_dir), f"{output_dir}/model", output_dir
    )


def score_with_weighted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per TF-IDF weighting scheme, and classify the phrases with each."""
    output_dir = new_scratch_path(spark, "weighted")
    reviews = read_table(spark, data_dir, "reviews")
    models = training.train_weighted_models(
        reviews, f"{output_dir}/models", ALL_WEIGHTINGS
    )
    return training.classify_with_models(
        _read_phrases(spark, data_dir), models, output_dir
    )


def update_model_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved model with the corpus files in two batches, and return its term counts."""
    lines = read_table(spark, data_dir, "corpus_lines")
    model = training.update_model(
        lines, new_scratch_path(spark, "model"), n_deliveries=2
    )
    return inspection.observed_term_likelihoods(model)


def pages_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: build a corpus file from stored pages, train on it and classify the phrases."""
    return training.pages_to_predictions(
        *read_crawled_pages(spark, data_dir),
        _read_phrases(spark, data_dir),
        new_scratch_path(spark, "end-to-end"),
        datetime.now(timezone.utc),
    )


def _read_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "phrases")


def _read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_raw_posts(spark, data_dir)
        .select("post_id", "text")
        .dropDuplicates(["post_id"])
    )
