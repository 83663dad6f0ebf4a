"""Binary (good vs. bad) logistic regression on term counts, as an alternative to naive Bayes.

The vocabulary is not pruned, and the weights are stored in a DataFrame. Margins and gradients are
computed with joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.ratings import BAD, GOOD
from reelmood.model.evidence import TermValues, measure_term_table
from reelmood.model.lbfgs import minimize
from reelmood.operators.terms import text_to_bag_of_words
from reelmood.plans.lineage import cached, materialize_with

# The intercept is the weight of a sentinel term added once to every document. Tokens never
# contain spaces, so it cannot collide with a real term.
_INTERCEPT = " "
# Training converges when no per-term Newton step would change any margin by more than this.
_TOLERANCE = 2e-3


def predict_good_probability(
    train: DataFrame,
    docs: DataFrame,
    text_column: str = "title",
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Fit on the good and bad rows of ``train`` and replace the text in ``docs`` with ``p_good``.

    The model minimizes the mean log loss plus ``l2_penalty`` times the sum of squared weights, on
    unscaled counts and with an unregularized intercept. ``p_good`` is null if either class is
    missing from ``train``. The other columns of ``docs`` must uniquely identify each row.
    """
    binary_examples = train.filter(F.col("label").isin(BAD, GOOD))
    counts_by_text = binary_examples.groupBy(text_column).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == GOOD).alias("n_good")
    )
    examples, stats = materialize_with(
        _with_terms(counts_by_text, text_column).withColumn(
            "doc", F.monotonically_increasing_id()
        ),
        n_docs="coalesce(sum(n), 0)",
        n_good="coalesce(sum(n_good), 0)",
    )
    if stats["n_good"] in (0, stats["n_docs"]):
        return docs.withColumn("p_good", F.lit(None).cast("double")).drop(text_column)

    # Partition by document once, so scoring and joining back need no further shuffle.
    with cached(examples.repartition("doc").sortWithinPartitions("doc")) as bags:
        weights = _train(bags, stats["n_docs"], l2_penalty)
    features = _with_terms(docs, text_column).selectExpr("*", "inline(bag)").drop("bag")
    margins = weights.sum_by_document(features)
    return margins.withColumn("p_good", _sigmoid(F.round("weight", 10))).drop("weight")


def _with_terms(docs: DataFrame, text_column: str) -> DataFrame:
    intercept = F.struct(
        F.lit(_INTERCEPT).alias("term"), F.lit(1).cast("bigint").alias("tf")
    )
    return (
        text_to_bag_of_words(docs, text_column)
        .withColumn("bag", F.array_append("bag", intercept))
        .drop("max_tf")
    )


def _sigmoid(margin: Column) -> Column:
    return (1 + F.tanh(margin / 2)) / 2


def _train(bags: DataFrame, n_docs: int, l2_penalty: float) -> TermValues:
    features = bags.selectExpr("doc", "inline(bag)")
    initial_weights, stats = materialize_with(
        features.groupBy("term").agg(
            F.count("*").alias("occurrences"),
            F.max("tf").alias("scale"),
            F.expr("0D AS weight"),
        ),
        n_terms="count(*)",
        term_bytes="sum(octet_length(term))",
        n_occurrences="sum(occurrences)",
    )

    def to_term_values(weights: DataFrame) -> TermValues:
        term_weights = weights.select("term", "occurrences", "weight")
        table = measure_term_table(
            term_weights, stats["n_terms"], stats["term_bytes"], n_values=2
        )
        return TermValues(table, ["weight"], stats["n_occurrences"], {"weight": "tf"})

    def compute_loss_and_derivatives(weights: DataFrame) -> DataFrame:
        margins = to_term_values(weights).sum_by_document(features)
        margin = F.col("weight")
        sample_weight = F.col("n") / n_docs
        good_weight = F.col("n_good") / n_docs
        p_good = _sigmoid(margin)
        softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
        by_document = bags.join(margins.hint("merge"), "doc").select(
            "bag",
            (sample_weight * softplus - good_weight * margin).alias("loss"),
            (sample_weight * p_good - good_weight).alias("slope"),
            (sample_weight * p_good * (1 - p_good)).alias("bend"),
        )
        by_term = (
            by_document.selectExpr("*", "inline(bag)")
            .groupBy("term")
            .agg(
                F.sum(F.when(F.col("term") == _INTERCEPT, F.col("loss"))).alias("loss"),
                F.expr("sum(tf * slope) AS gradient"),
                F.expr("sum(tf * tf * bend) AS curvature"),
            )
        )
        term_penalty = F.when(F.col("term") == _INTERCEPT, 0.0).otherwise(l2_penalty)
        return weights.join(by_term.hint("merge"), "term").withColumns(
            {
                "loss": F.zeroifnull("loss") + term_penalty * F.col("weight") ** 2,
                "gradient": F.col("gradient") + 2 * term_penalty * F.col("weight"),
                "curvature": F.col("curvature") + 2 * term_penalty,
            }
        )

    return to_term_values(
        minimize(initial_weights, compute_loss_and_derivatives, _TOLERANCE)
    )
