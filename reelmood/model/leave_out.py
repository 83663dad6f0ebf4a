"""Leave-one-group-out evaluation: classify each movie's reviews with that movie held out.

This needs one model per movie, so the models are not trained individually. Each is derived by
subtracting one movie's counts from the full model, which changes only that movie's terms and the
class totals. Smoothing is add-one, and all arrays have one element per class of the full model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.model.bayes import NaiveBayesModel
from reelmood.model.decision import add_predictions
from reelmood.model.evaluation import accuracy, n_correct
from reelmood.model.rules import DEFAULT_TOKEN_RULES
from reelmood.model.tally import class_labels, tally
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.plans.small import sql_double, double_array_sql


def leave_group_out(
    examples: DataFrame, id_column: str, group_column: str, text_column: str
) -> DataFrame:
    """Classify each example using a model trained on all examples outside its group."""
    counts = materialize(tally(examples, text_column, by=[group_column]))
    full_model = NaiveBayesModel.from_tally(counts, class_labels(examples))
    class_indices = range(len(full_model.labels))
    split_counts = checkpoint_with_size(_split_counts(counts, full_model, group_column))
    totals = checkpoint_with_size(
        _out_of_group_totals(split_counts.rows, full_model, group_column)
    )

    known_terms = split_counts.rows.filter(
        "term IS NOT NULL AND array_max(outside) > 0"
    ).drop("inside")
    features = DEFAULT_TOKEN_RULES.features(
        examples.select(id_column, group_column, "label", text_column), text_column
    )
    log_counts_sql = double_array_sql(
        f"sum(ln(outside[{i}] + 1))" for i in class_indices
    )
    doc_sums = (
        skew_safe_join(
            features, split_counts.derive(known_terms), [group_column, "term"], "left"
        )
        .groupBy(id_column, group_column, "label")
        .agg(
            F.count("outside").alias("n_known"),
            F.expr(f"{log_counts_sql} AS log_counts"),
        )
    )
    scores_sql = double_array_sql(
        f"log_priors[{i}] + coalesce(log_counts[{i}] - n_known * log_totals[{i}], 0)"
        for i in class_indices
    )
    scored = skew_safe_join(doc_sums, totals, [group_column]).withColumn(
        "scores", F.expr(scores_sql)
    )
    return add_predictions(
        scored.select(id_column, group_column, "label", "scores"), full_model.labels
    )


def accuracy_by_movie(reviews: DataFrame, text_column: str = "title") -> DataFrame:
    """Compute the accuracy on each movie's reviews of a model trained on all other movies."""
    return (
        leave_group_out(reviews, "review_id", "movie_id", text_column)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_reviews"), n_correct())
        .select("*", accuracy("n_reviews"))
    )


def _split_counts(
    counts: DataFrame, full_model: NaiveBayesModel, group_column: str
) -> DataFrame:
    """Return the counts ``inside`` and ``outside`` each group for every term in that group.

    As in ``tally``, the row with a null term holds document counts.
    """
    inside_sql = double_array_sql(
        f"sum(if(label = {sql_double(label)}, n, 0))" for label in full_model.labels
    )
    by_group = counts.groupBy(group_column, "term").agg(
        F.expr(f"{inside_sql} AS inside")
    )
    outside_sql = double_array_sql(
        f"if(term IS NULL, {sql_double(class_stats.n_docs)}, counts[{i}]) - inside[{i}]"
        for i, class_stats in enumerate(full_model.summary.classes)
    )
    joined = skew_safe_join(by_group, full_model.counts_by_term(), ["term"], "left")
    return joined.select(
        group_column, "term", "inside", F.expr(f"{outside_sql} AS outside")
    )


def _out_of_group_totals(
    split_counts: DataFrame, full_model: NaiveBayesModel, group_column: str
) -> DataFrame:
    """Compute ``log_priors`` and ``log_totals`` (likelihood denominators) per held-out group.

    The prior is null for a class that appears in no other group.
    """
    classes = list(enumerate(full_model.summary.classes))
    doc_counts_sql = double_array_sql(
        f"nullif(sum(if(term IS NULL, outside[{i}], 0)), 0)" for i, _ in classes
    )
    token_counts_sql = double_array_sql(
        f"{sql_double(class_stats.n_tokens)} - sum(if(term IS NULL, 0, inside[{i}]))"
        for i, class_stats in classes
    )
    n_exclusive_terms_sql = "count_if(term IS NOT NULL AND array_max(outside) = 0)"
    totals = split_counts.groupBy(group_column).agg(
        F.expr(f"{doc_counts_sql} AS docs"),
        F.expr(f"{token_counts_sql} AS tokens"),
        F.expr(
            f"{full_model.summary.vocab_size} - {n_exclusive_terms_sql} AS vocab_size"
        ),
    )
    prior_denominator_sql = (
        "aggregate(array_compact(docs), 0D, (total, n) -> total + n + 1)"
    )
    return totals.select(
        group_column,
        F.expr(
            f"transform(docs, n -> ln((n + 1) / {prior_denominator_sql})) AS log_priors"
        ),
        F.expr("transform(tokens, n -> ln(n + vocab_size)) AS log_totals"),
    )
