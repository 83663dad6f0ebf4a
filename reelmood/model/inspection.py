"""Inspect a model's learned parameters and explain its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.text import null_to_empty
from reelmood.model.bayes import NaiveBayesModel, to_dense_model
from reelmood.model.classifier import Classifier
from reelmood.model.decision import argmax_sql, label_at_sql
from reelmood.model.rules import TEXT_PASSTHROUGH_COLUMN
from reelmood.model.sparse import SparseBayesModel
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.plans.numbering import quantize_for_ranking, top_places
from reelmood.plans.small import literal_dataframe, sql_double, double_array_sql


def summarize_classes(model: Classifier) -> DataFrame:
    """Return one row per class with document and token counts, vocabulary size and log prior."""
    model = to_dense_model(model)
    classes = [
        {
            "label": size.label,
            "n_docs": round(size.n_docs),
            "n_tokens": round(size.n_tokens),
            "vocab_size": model.summary.vocab_size,
            "log_prior": log_prior,
        }
        for size, log_prior in zip(model.summary.classes, model.summary.log_priors)
    ]
    schema = "label double, n_docs bigint, n_tokens bigint, vocab_size bigint, log_prior double"
    return literal_dataframe(model.terms.sparkSession, classes, schema)


def term_likelihoods(model: Classifier) -> DataFrame:
    """Return ``occurrences`` and ``log_likelihood`` for all term-class pairs, even unseen ones."""
    return _explode_by_class(to_dense_model(model)).selectExpr(
        "label", "term", "occurrences", "likelihoods[own] AS log_likelihood"
    )


def observed_term_likelihoods(model: Classifier) -> DataFrame:
    """Return ``term_likelihoods`` for observed pairs only. Supports any number of classes."""
    if not isinstance(model, SparseBayesModel):
        return term_likelihoods(model).filter("occurrences > 0")
    return skew_safe_join(
        model.gains(), checkpoint_with_size(model.classes()), ["label"]
    ).selectExpr(
        "label", "term", "bigint(n) AS occurrences", "unseen + gain AS log_likelihood"
    )


def top_terms(model: Classifier, top_n: int = 25) -> DataFrame:
    """Rank each class's observed terms by likelihood ratio against the most likely other class."""
    model = to_dense_model(model)
    other_likelihoods = double_array_sql(
        _mask_element_sql("likelihoods", "own", len(model.labels))
    )
    ratios = (
        _explode_by_class(model)
        .selectExpr(
            "*", f"likelihoods[own] - array_max({other_likelihoods}) AS log_ratio"
        )
        .filter("occurrences > 0 AND log_ratio IS NOT NULL")
    )
    ranked = top_places(
        ratios, ["label"], [quantize_for_ranking("log_ratio").desc(), "term"], top_n
    )
    return ranked.select("label", "place", "term", "occurrences", "log_ratio")


def prediction_report(
    model: Classifier, docs: DataFrame, text_column: str
) -> DataFrame:
    """Add ``prediction``, ``score``, a ``report_line`` and the text's sorted ``unknown_terms``.

    The line format is ``Result for '...': 3.0``. Each text is read, tokenized and shuffled once.
    """
    scored = model.classify(docs, text_column, carry_text=True).withColumnRenamed(
        TEXT_PASSTHROUGH_COLUMN, text_column
    )
    report_line = F.format_string(
        "Result for '%s': %s", null_to_empty(text_column), "prediction"
    ).alias("report_line")
    return scored.select(
        *docs.columns, "prediction", "score", report_line, "unknown_terms"
    )


def class_scores(model: Classifier, docs: DataFrame, text_column: str) -> DataFrame:
    """Return one row per document and class, with that class's ``score`` and ``probability``."""
    key_columns = [column for column in docs.columns if column != text_column]
    model = to_dense_model(model)
    labels = double_array_sql(map(sql_double, model.labels))
    explode_expr = f"inline(arrays_zip({labels}, scores, probabilities)) AS (label, score, probability)"
    return model.classify(docs, text_column).select(*key_columns, F.expr(explode_expr))


def explain(
    model: Classifier, docs: DataFrame, text_column: str, top_n: int = 3
) -> DataFrame:
    """Return each document's top terms by contribution to the margin over the ``runner_up``."""
    key_columns = [column for column in docs.columns if column != text_column]
    model = to_dense_model(model)
    n_classes = len(model.labels)
    best_index = argmax_sql([f"scores[{i}]" for i in range(n_classes)])
    runner_up_index = argmax_sql(_mask_element_sql("scores", "first", n_classes))
    top_two_classes = (
        model.classify(docs, text_column)
        .select(*key_columns, "scores", F.expr(f"{best_index} AS first"))
        .select(*key_columns, "first", F.expr(f"{runner_up_index} AS second"))
    )
    term_values = model.log_likelihoods()
    likelihoods = double_array_sql(term_values.columns)
    # The join partitions rows by document key; the aggregation and ranking reuse that partitioning.
    tokens = model.features(
        docs.join(top_two_classes.hint("merge"), key_columns), text_column
    )
    weight = max(term_values.weights.values(), default=1)
    margin = f"get({likelihoods}, first) - get({likelihoods}, second)"
    contributions = (
        skew_safe_join(tokens, term_values.table, ["term"])
        .groupBy(*tokens.columns)
        .agg(F.expr(f"sum({weight} * ({margin})) AS contribution"))
    )
    rounded_contribution = quantize_for_ranking("contribution")
    positive_contributions = contributions.filter(rounded_contribution > 0)
    ranked = top_places(
        positive_contributions,
        key_columns,
        [rounded_contribution.desc(), "term"],
        top_n,
    )
    return ranked.select(
        *key_columns,
        "place",
        F.expr(f"{label_at_sql(model.labels, 'first')} AS prediction"),
        F.expr(f"{label_at_sql(model.labels, 'second')} AS runner_up"),
        "term",
        "contribution",
    )


def _explode_by_class(model: NaiveBayesModel) -> DataFrame:
    """Explode to one row per term and class; ``own`` is the class's index in ``likelihoods``."""
    count_exprs = [f"counts[{i}]" for i in range(len(model.labels))]
    likelihoods = double_array_sql(model.summary.log_likelihoods(count_exprs))
    return (
        model.terms.selectExpr("term", "counts", f"{likelihoods} AS likelihoods")
        .selectExpr(
            "*", "posexplode(CAST(counts AS array<bigint>)) AS (own, occurrences)"
        )
        .selectExpr("*", f"{label_at_sql(model.labels, 'own')} AS label")
    )


def _mask_element_sql(array: str, index: str, size: int) -> list[str]:
    """Build SQL for each element of an array, replacing the one at ``index`` with null."""
    return [f"if({index} = {i}, NULL, {array}[{i}])" for i in range(size)]
