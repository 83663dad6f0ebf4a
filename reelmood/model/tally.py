"""Term count tables (tallies): the sufficient statistics for training naive Bayes.

A count table has the columns ``label``, ``term`` and ``n``, the term's occurrences in that class.
Rows with a null term hold the class's document count instead, so that one pass yields both.

Counts with the same label and term are additive, so the union of two tables describes both training
sets. This lets a model be updated incrementally from new files, and lets an experiment's models
share a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.model.rules import DEFAULT_TOKEN_RULES, TokenRules
from reelmood.operators.terms import add_bag_of_words


def class_labels(examples: DataFrame, most: int | None = None) -> list[float] | None:
    """Return the distinct labels in ascending order, or None if there are more than ``most``."""
    labels = _filter_labelled(examples).select("label").distinct()
    sorted_labels = sorted(
        label for (label,) in (labels.take(most + 1) if most else labels.collect())
    )
    return None if most and len(sorted_labels) > most else sorted_labels


def tally(
    examples: DataFrame,
    *texts: str,
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count terms and documents, grouped by ``label`` and the ``by`` columns.

    Unlabelled rows are skipped.
    """
    tokens = F.concat(F.array(F.lit(None)), rules.tokens(*texts))
    counts = (
        _filter_labelled(examples)
        .select(*by, "label", F.explode(tokens).alias("term"))
        .groupBy(*by, "label", "term")
        .agg(F.expr("double(count(*)) AS n"))
    )
    return rules.to_terms(counts)


def aggregate_weighted_counts(
    examples: DataFrame,
    *texts: str,
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    **weights: Column,
) -> DataFrame:
    """Sum each named weight by label and term, and add the term's document frequency ``df``.

    A weight is an expression over ``tf`` (a term's count in a document) and ``max_tf`` (that
    document's highest term count). It must equal 1 when both are 1 to keep document counts correct.
    """
    bags = add_bag_of_words(_filter_labelled(examples), rules.terms(*texts))
    doc_sentinel_sql = "array(named_struct('term', NULL, 'tf', 1L))"
    return (
        bags.selectExpr("label", "max_tf", f"inline(concat({doc_sentinel_sql}, bag))")
        .withColumn("max_tf", F.expr("if(term IS NULL, 1L, max_tf)"))
        .groupBy("label", "term")
        .agg(
            F.count("*").alias("df"),
            *(
                F.sum(weight).cast("double").alias(name)
                for name, weight in weights.items()
            ),
        )
        .withColumn("df", F.sum("df").over(Window.partitionBy("term")))
    )


def _filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter("label IS NOT NULL").withColumn(
        "label", F.expr("double(label)")
    )
