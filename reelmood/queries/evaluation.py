"""Queries that evaluate the model and compare training configurations.

Unless stated otherwise, reviews whose id is divisible by five are held out as the test set
and the rest form the training set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.ratings import BAD, GOOD
from reelmood.model import evaluation, experiments
from reelmood.model.bayes import fit
from reelmood.model.evaluation import TrainTestSplit, split_train_test, is_held_out
from reelmood.model.leave_out import accuracy_by_movie
from reelmood.model.logistic import predict_good_probability
from reelmood.model.stars import predict_stars
from reelmood.queries.inputs import read_reviews_with_bodies
from reelmood.sources.tables import read_table


def cross_validated_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation confusion matrix, with precision and recall."""
    return evaluation.confusion_matrix(
        evaluation.cross_validate(read_table(spark, data_dir, "reviews"))
    )


def leave_movie_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy on each movie of a model trained on all other movies."""
    return accuracy_by_movie(read_table(spark, data_dir, "reviews"))


def good_bad_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC for separating good reviews from bad ones, the model's primary objective."""
    train, test = _reviews(spark, data_dir)
    return evaluation.good_bad_auc(fit(train, "title"), test)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibration curve of predicted probability against observed accuracy."""
    train, test = _reviews(spark, data_dir)
    titles = test.select("review_id", "label", "title")
    return evaluation.calibration_curve(fit(train, "title").classify(titles, "title"))


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy across six smoothing values and identify the best."""
    return experiments.tune_smoothing(_reviews(spark, data_dir))


def tune_df_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and accuracy across minimum document frequencies of up to 5%."""
    return experiments.tune_min_df(_reviews(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by training set size, to check whether the corpus is large enough."""
    return experiments.learning_curve(_reviews(spark, data_dir))


def compare_term_weightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of raw, binary and augmented term frequency, with and without IDF."""
    return experiments.compare_term_weightings(_reviews(spark, data_dir))


def compare_token_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stemming, negation marking and dropping empty tokens each affect accuracy."""
    return experiments.compare_token_rules(_reviews(spark, data_dir))


def compare_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training on titles, bodies or both, with and without an unrated class."""
    return experiments.compare_training_inputs(
        split_train_test(read_reviews_with_bodies(spark, data_dir))
    )


def post_transfer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy on posts for models trained on reviews, hand-labelled posts or both."""
    posts = read_table(spark, data_dir, "labelled_posts").filter("label IS NOT NULL")
    reviews = read_table(spark, data_dir, "reviews")
    return experiments.post_transfer_accuracy(
        reviews, split_train_test(posts, "example_id")
    )


def good_bad_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict P(good) for each held-out good or bad review using logistic regression."""
    train, test = _reviews(spark, data_dir)
    binary_test = test.filter(F.col("label").isin(BAD, GOOD))
    return predict_good_probability(
        train, binary_test.selectExpr("review_id", "double(label) label", "title")
    )


def predict_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings for held-out reviews and all reviews without a rating from 1 to 10."""
    return predict_stars(
        read_reviews_with_bodies(spark, data_dir), trains=~is_held_out("review_id")
    )


def _reviews(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return split_train_test(read_table(spark, data_dir, "reviews"))
