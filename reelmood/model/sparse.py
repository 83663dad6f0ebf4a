"""Sparse naive Bayes for any number of classes, with both classes and terms stored as rows.

Only observed (class, term) pairs are stored. With smoothing s, a document with L in-vocabulary
tokens has the following score for a class::

    log prior + L * ln(s / (tokens in the class + V * s)) + sum of tf * ln(1 + occurrences / s)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.model.classifier import Classifier
from reelmood.model.decision import TIE_TOLERANCE
from reelmood.model.evidence import measure_term_table, text_detail_aggregates
from reelmood.model.rules import (
    TEXT_PASSTHROUGH_COLUMN,
    DEFAULT_TOKEN_RULES,
    TokenRules,
)
from reelmood.plans.lineage import materialize_with
from reelmood.plans.lookup import SizedDataFrame, skew_safe_join
from reelmood.plans.small import sql_double


@dataclass(frozen=True)
class SparseTotals:
    n_docs: float
    n_classes: int
    n_pairs: int
    term_bytes: int
    vocab_size: int
    smoothing: float


@dataclass(frozen=True)
class SparseBayesModel(Classifier):
    """A trained classifier that stores its (label, term) counts in ``terms``."""

    terms: DataFrame
    totals: SparseTotals
    rules: TokenRules = DEFAULT_TOKEN_RULES

    @classmethod
    def from_tally(
        cls, counts: DataFrame, rules: TokenRules, smoothing: float
    ) -> SparseBayesModel:
        terms, totals = materialize_with(
            counts.groupBy("label", "term").agg(F.sum("n").alias("n")),
            n_docs="coalesce(sum(if(term IS NULL, n, NULL)), 0)",
            n_classes="count_if(term IS NULL)",
            n_pairs="count(*)",
            term_bytes="coalesce(sum(octet_length(string(term))), 0)",
        )
        (vocab_size,) = terms.agg(F.count_distinct("term")).first()
        return cls(
            terms,
            SparseTotals(**totals, vocab_size=vocab_size, smoothing=smoothing),
            rules,
        )

    @property
    def n_docs(self) -> float:
        return self.totals.n_docs

    @property
    def smoothing(self) -> float:
        return self.totals.smoothing

    def tally(self) -> DataFrame:
        return self.terms

    def vocabulary(self) -> SizedDataFrame:
        known_terms = self.terms.filter("term IS NOT NULL").select("term").distinct()
        return measure_term_table(
            known_terms, self.totals.vocab_size, self.totals.term_bytes, n_values=0
        )

    def classes(self) -> DataFrame:
        """Return each ``label``, its ``log_prior`` and the log likelihood of an ``unseen`` term."""
        smoothing, totals = self.smoothing, self.totals
        class_counts = self.terms.groupBy("label").agg(
            F.expr("sum(if(term IS NULL, n, 0)) AS docs"),
            F.expr("sum(if(term IS NULL, 0, n)) AS tokens"),
        )
        log_prior = F.log(
            (F.col("docs") + smoothing) / (totals.n_docs + totals.n_classes * smoothing)
        )
        unseen_log_likelihood = F.log(
            smoothing / (F.col("tokens") + max(1, totals.vocab_size) * smoothing)
        )
        return class_counts.select(
            "label", log_prior.alias("log_prior"), unseen_log_likelihood.alias("unseen")
        )

    def gains(self) -> DataFrame:
        """Return each observed (label, term) pair's log likelihood ``gain`` over ``unseen``."""
        gain_sql = f"ln(1 + n / {sql_double(self.smoothing)}) AS gain"
        return self.terms.filter("term IS NOT NULL").selectExpr("*", gain_sql)

    def predict(self, features: DataFrame) -> DataFrame:
        doc_key = [
            column
            for column in features.columns
            if column not in ("term", TEXT_PASSTHROUGH_COLUMN)
        ]
        if not doc_key:
            raise ValueError("Texts need an id column beside them")
        detail_aggs = text_detail_aggregates(features, known="label")
        # Add a null term to each document so that it joins to the prior of every class.
        term_counts = (
            features.withColumn("term", F.expr("explode(array(term, NULL))"))
            .groupBy(*doc_key, "term")
            .agg(F.count("*").alias("tf"), *detail_aggs[:1])
            .withColumn("key", F.struct("term"))
        )
        class_sums = (
            skew_safe_join(term_counts, self._values(), ["key"], "left")
            .groupBy(*doc_key, "label")
            .agg(
                F.expr("sum(if(term IS NULL, log_prior, tf * gain)) AS evidence"),
                F.expr("sum(if(is_first, tf, 0)) AS n_known"),
                F.max("unseen").alias("unseen"),
                *detail_aggs,
            )
        )
        doc_window = Window.partitionBy(*doc_key)
        score = F.col("evidence") + F.sum("n_known").over(doc_window) * F.col("unseen")
        is_top_score_sql = f"score >= top - {TIE_TOLERANCE}"
        detail_columns = (
            [TEXT_PASSTHROUGH_COLUMN, "unknown_terms"] if detail_aggs else []
        )
        return (
            class_sums.withColumn("score", score)
            .withColumn("top", F.max("score").over(doc_window))
            .groupBy(*doc_key)
            .agg(
                F.expr(f"min(label) FILTER (WHERE {is_top_score_sql}) AS prediction"),
                F.expr(
                    f"min_by(score, label) FILTER (WHERE {is_top_score_sql}) AS score"
                ),
                F.expr("max(top) + ln(sum(exp(score - top))) AS _log_total"),
                *(F.max(name).alias(name) for name in detail_columns),
            )
            .withColumn("probability", F.expr("exp(score - _log_total)"))
            .drop("_log_total")
        )

    def _values(self) -> SizedDataFrame:
        """Build the lookup table of class parameters and term gains, keyed by ``key``.

        ``is_first`` flags one row per term so that its tokens are counted only once after the join.
        """
        is_first = F.col("label") == F.min("label").over(Window.partitionBy("term"))
        model_params = (
            self.gains()
            .withColumn("is_first", is_first)
            .unionByName(self.classes(), True)
        )
        lookup = model_params.withColumn("key", F.struct("term")).drop("term", "n")
        return measure_term_table(
            lookup, self.totals.n_pairs, self.totals.term_bytes, n_values=8
        )
