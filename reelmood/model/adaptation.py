"""Adapt a model to unlabelled texts using expectation-maximization (EM).

See Nigam, McCallum, Thrun and Mitchell, "Text classification from labeled and unlabeled documents
using EM" (2000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.model.bayes import NaiveBayesModel, to_dense_model
from reelmood.model.classifier import Classifier
from reelmood.model.counts import ModelSpec
from reelmood.plans.lineage import cached
from reelmood.plans.small import sql_double, double_array_sql


def adapt(
    model: Classifier,
    docs: DataFrame,
    id_column: str,
    text_column: str,
    iterations: int = 3,
) -> NaiveBayesModel:
    """Adapt the model to ``docs``, using its own predictions as soft labels.

    Each iteration retrains on the original examples plus every document, weighted in each class by
    its probability under the previous model. All iterations use the combined vocabulary.
    """
    model = to_dense_model(model)
    if not model.labels:
        return model
    # Partition by id once so that scoring and joining back need no further shuffle.
    partitioned_df = docs.repartition(id_column).sortWithinPartitions(id_column)
    with cached(
        partitioned_df.select(
            id_column, model.rules.tokens(text_column).alias("tokens")
        )
    ) as tokens:
        features = model.rules.to_terms(
            tokens.selectExpr(id_column, "explode_outer(tokens) term")
        )
        # Zero probabilities add the documents' terms to the vocabulary without changing any counts.
        zero_probabilities = F.array_repeat(F.lit(0.0), len(model.labels))
        adapted_model = _retrain(
            model, tokens.withColumn("probabilities", zero_probabilities)
        )
        for _ in range(iterations):
            soft_labels = adapted_model.predict(features).select(
                id_column, "probabilities"
            )
            adapted_model = _retrain(
                model, tokens.join(soft_labels.hint("merge"), id_column)
            )
    return adapted_model


def _retrain(model: NaiveBayesModel, docs: DataFrame) -> NaiveBayesModel:
    """Retrain on the model's counts plus expected counts from ``tokens`` and ``probabilities``."""
    labels_sql = double_array_sql(map(sql_double, model.labels))
    sums_sql = double_array_sql(
        f"sum(probabilities[{i}])" for i in range(len(model.labels))
    )
    expected_counts = (
        docs.selectExpr("probabilities", "explode(array_prepend(tokens, NULL)) AS term")
        .groupBy("term")
        .agg(F.expr(f"{sums_sql} AS sums"))
        .selectExpr("term", f"inline(arrays_zip({labels_sql}, sums)) AS (label, n)")
    )
    counts = model.tally().unionByName(model.rules.to_terms(expected_counts))
    return model.from_tally(
        counts, model.labels, model.rules, ModelSpec(smoothing=model.smoothing)
    )
