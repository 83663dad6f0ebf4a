"""Evaluate the title model: confusion matrix, AUC, calibration and held-out performance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.ratings import BAD, GOOD, count_class
from reelmood.model.bayes import to_dense_model
from reelmood.model.classifier import Classifier
from reelmood.model.counts import ModelSpec
from reelmood.model.family import ModelFamily
from reelmood.model.rules import DEFAULT_TOKEN_RULES
from reelmood.model.tally import class_labels, tally
from reelmood.plans.numbering import add_exclusive_prefix_sum

N_FOLDS = 5


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def assign_fold(id_column: str, n_folds: int = N_FOLDS) -> Column:
    """Assign each row a fold based only on its id, so every experiment uses the same split."""
    return F.pmod(id_column, F.lit(n_folds)).cast("int")


def is_held_out(id_column: str) -> Column:
    """Check whether a row is in the first fold, the 20% of rows held out for testing."""
    return assign_fold(id_column) == 0


def split_train_test(
    examples: DataFrame, id_column: str = "review_id"
) -> TrainTestSplit:
    """Split all rows into training and test sets."""
    held_out = is_held_out(id_column)
    return TrainTestSplit(
        train=examples.filter(~held_out), test=examples.filter(held_out)
    )


def n_correct() -> Column:
    """Return an aggregate that counts rows whose ``prediction`` equals their ``label``."""
    return F.expr("count_if(prediction = label) AS n_correct")


def accuracy(total_column: str) -> Column:
    return F.try_divide("n_correct", total_column).alias("accuracy")


def cross_validate(
    reviews: DataFrame, text_column: str = "title", n_folds: int = N_FOLDS
) -> DataFrame:
    """Return an out-of-fold prediction for every review. Term counts are computed only once."""
    with_folds = reviews.select(
        "review_id",
        "label",
        text_column,
        assign_fold("review_id", n_folds).alias("fold"),
    )
    specs = [ModelSpec(count=f"if(fold = {fold}, NULL, n)") for fold in range(n_folds)]
    models = ModelFamily(
        tally(with_folds, text_column, by=["fold"]), class_labels(reviews), specs
    )
    predictions = models.predict_with_one(
        DEFAULT_TOKEN_RULES.features(with_folds, text_column), "fold"
    )
    return predictions.select("review_id", "label", "prediction")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count reviews by label and prediction. The shares on the diagonal are recall and precision."""
    cells = predictions.groupBy(F.expr("double(label) AS label"), "prediction").agg(
        F.count("*").alias("n_reviews")
    )
    n = F.col("n_reviews")
    return cells.withColumns(
        {
            f"share_of_{column}": n / F.sum(n).over(Window.partitionBy(column))
            for column in ("label", "prediction")
        }
    )


def calibration_curve(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence in ten bins of the predicted class's probability."""
    probability_bin = F.expr(
        "int(least(floor(CAST(probability AS decimal(10, 9)) * 10), 9)) AS band"
    )
    return (
        predictions.groupBy(probability_bin)
        .agg(
            F.count("*").alias("n_reviews"),
            n_correct(),
            F.avg("probability").alias("mean_confidence"),
        )
        .select("*", accuracy("n_reviews"))
    )


def good_bad_auc(
    model: Classifier, test: DataFrame, text_column: str = "title"
) -> DataFrame:
    """Return one row with the ROC AUC and accuracy of the good-versus-bad score margin.

    The AUC is exact, with ties counting as half. It uses a cumulative count of bad reviews
    ordered by margin, which avoids a pairwise join.
    """
    model = to_dense_model(model)
    docs = test.filter(F.col("label").isin(BAD, GOOD)).select(
        "review_id", "label", text_column
    )
    by_margin = (
        model.predict(model.rules.features(docs, text_column))
        .groupBy(F.round(model.margin(GOOD, over=BAD), 6).alias("margin"))
        .agg(
            count_class("label", BAD).alias("bad"),
            count_class("label", GOOD).alias("good"),
        )
    )
    totals = add_exclusive_prefix_sum(
        by_margin, ["margin"], F.col("bad"), "bad_below"
    ).selectExpr(
        "coalesce(sum(bad), 0) AS n_bad",
        "coalesce(sum(good), 0) AS n_good",
        "sum(good * (bad_below + bad / 2)) AS n_won",
        "sum(if(margin > 0, good, bad)) AS n_right",
        "count(margin) > 0 AND sum(bad) > 0 AND sum(good) > 0 AS is_defined",
    )
    return totals.selectExpr(
        "n_bad",
        "n_good",
        "if(is_defined, n_won / n_bad / n_good, NULL) AS auc",
        "if(is_defined, n_right / (n_bad + n_good), NULL) AS accuracy",
    )
