"""Predict a review's star rating from its text, on a finer scale than the three classes.

Each term is target-encoded as an *effect*: the average deviation from the mean rating among reviews
that contain it, shrunk towards zero for rare terms. A small linear regression then maps a review's
summed effects to a rating. This takes two passes over the text regardless of its size, and the
vocabulary stays in a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.text import tokenize
from reelmood.model.evidence import TermValues, measure_term_table
from reelmood.plans.lineage import materialize, materialize_with
from reelmood.plans.small import sql_double, double_array_sql

FEWEST_STARS, MOST_STARS = 1, 10

_FIELDS = ("title", "body")
# Pseudo-count: each term's effect is smoothed with this many reviews at the mean rating.
_SHRINKAGE = 40
_RIDGE_PENALTY = 0.01
# Quantization step. Its multiples sum exactly, so identical texts get identical sums in any order.
_STEP = 2.0**-24


def predict_stars(reviews: DataFrame, trains: Column) -> DataFrame:
    """Fit on the rated reviews matching ``trains`` and return ``predicted_stars`` for the rest."""
    rating = F.col("rating")
    reviews = reviews.withColumn(
        "known", F.when(trains & rating.between(FEWEST_STARS, MOST_STARS), rating)
    )
    mean_rating, has_variance = reviews.selectExpr(
        "avg(known)", "max(known) > min(known)"
    ).first()
    if has_variance:
        features = materialize(_build_text_features(reviews, mean_rating))
        regression = LinearRegression(
            labelCol="known", solver="normal", regParam=_RIDGE_PENALTY
        )
        predictions = regression.fit(features.filter("known IS NOT NULL")).transform(
            features
        )
    else:
        predictions = reviews.withColumn(
            "prediction", F.lit(mean_rating or (FEWEST_STARS + MOST_STARS) / 2)
        )
    clamped_stars_sql = (
        f"least(greatest(prediction, {FEWEST_STARS}), {MOST_STARS}) AS predicted_stars"
    )
    return predictions.filter("known IS NULL").selectExpr(
        "review_id", "rating", clamped_stars_sql
    )


def _build_text_features(reviews: DataFrame, mean_rating: float) -> DataFrame:
    """Build ``features`` from summed title and body effects, each length-normalized in two ways."""
    postings = (
        reviews.withColumns(
            {field: F.array_distinct(tokenize(field)) for field in _FIELDS}
        )
        .selectExpr("*", "size(title) AS n_title", "size(body) AS n_body")
        .selectExpr("*", "posexplode_outer(concat(title, body)) AS (pos, term)")
        .selectExpr("review_id", "rating", "known", "n_title", "n_body", "term", "pos")
        .selectExpr(
            "* EXCEPT (pos)",
            "int(pos < n_title) AS in_title",
            "1 - in_title AS in_body",
        )
    )
    effect_sums = _compute_term_effects(
        postings.filter("known IS NOT NULL"), mean_rating
    ).sum_by_document(postings)
    # Use leave-one-out effects for training reviews to avoid target leakage.
    feature_exprs = [
        f"coalesce({field}_others - known * {field}_per_star, {field}_all, 0) "
        f"/ pow(1 + n_{field}, {power})"
        for field in _FIELDS
        for power in (0.5, 1)
    ]
    vector = array_to_vector(F.expr(double_array_sql(feature_exprs)))
    return effect_sums.select("review_id", "rating", "known", vector.alias("features"))


def _compute_term_effects(postings: DataFrame, mean_rating: float) -> TermValues:
    """Compute each term's effect per field.

    ``all`` is the effect over all training reviews. The leave-one-out effect for a review with k
    stars is ``others - k * per_star``.
    """
    effects = {}
    for field in _FIELDS:
        smoothed_count = f"(sum(in_{field}) + {_SHRINKAGE})"
        residual_sum = (
            f"(sum(in_{field} * known) - sum(in_{field}) * {sql_double(mean_rating)})"
        )
        effects[f"{field}_all"] = f"{residual_sum} / {smoothed_count}"
        effects[f"{field}_others"] = (
            f"({residual_sum} + {sql_double(mean_rating)}) / ({smoothed_count} - 1)"
        )
        effects[f"{field}_per_star"] = f"1 / ({smoothed_count} - 1)"
    step = sql_double(_STEP)
    terms, totals = materialize_with(
        postings.groupBy("term").agg(
            F.expr("double(count(*)) AS occurrences"),
            *(
                F.expr(f"rint({sql} / {step}) * {step} AS {name}")
                for name, sql in effects.items()
            ),
        ),
        n_terms="count(*)",
        term_bytes="coalesce(sum(octet_length(term)), 0)",
        n_occurrences="sum(occurrences)",
    )
    table = measure_term_table(
        terms, totals["n_terms"], totals["term_bytes"], len(effects)
    )
    weights = {name: f"in_{name.partition('_')[0]}" for name in effects}
    return TermValues(table, list(effects), totals["n_occurrences"], weights)
