"""Train and score multiple naive Bayes models at roughly the cost of one.

The models share a table with one row per term, so each token is looked up once for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.model.bayes import NaiveBayesModel
from reelmood.model.counts import ModelSpec, ModelSummary, aggregate_counts
from reelmood.model.decision import argmax_sql, label_at_sql
from reelmood.model.evidence import TermValues, measure_term_table
from reelmood.plans.small import sql_double, double_array_sql


class ModelFamily:
    """Models trained from the same term counts, one per spec, in the order of ``specs``."""

    def __init__(
        self, counts: DataFrame, labels: Sequence[float], specs: Sequence[ModelSpec]
    ):
        self._gathered = aggregate_counts(counts, labels, specs)

    @property
    def summaries(self) -> list[ModelSummary]:
        return [member.summary for member in self._gathered.members]

    def models(self) -> list[NaiveBayesModel]:
        terms, _, _, members = self._gathered
        return [NaiveBayesModel.from_member(terms, member) for member in members]

    def predict(self, features: DataFrame) -> DataFrame:
        """Return one row per document with a ``predictions`` array; untrained models give null."""
        term_values = self._log_likelihoods()
        prediction_exprs = (
            label_at_sql(summary.labels, argmax_sql(summary.scores(columns)))
            for summary, columns in zip(self.summaries, self._class_columns())
        )
        # A model with no classes leaves its weight column unused; keep it out of the document key.
        unused_weights = {m.recipe.weight for m in self._gathered.members} - {
            None,
            *term_values.weights.values(),
        }
        sums = term_values.sum_by_document(features.drop(*unused_weights))
        predictions = sums.withColumn(
            "predictions", F.expr(double_array_sql(prediction_exprs))
        )
        return predictions.drop(*term_values.columns)

    def predict_with_one(
        self, features: DataFrame, model_index_column: str
    ) -> DataFrame:
        """Return one ``prediction`` per document from the model selected by ``model_index_column``.

        Only that model's log likelihoods are summed and shuffled, regardless of the model count.
        """
        term_values = self._log_likelihoods()
        if term_values.weights:
            raise ValueError(
                "Models that weigh their features can only predict all together"
            )
        likelihood_cases = defaultdict(str)
        prior_cases = defaultdict(str)
        for model_index, (summary, columns) in enumerate(
            zip(self.summaries, self._class_columns())
        ):
            for label, log_prior, name in zip(
                summary.labels, summary.log_priors, columns
            ):
                likelihood_cases[label] += f" WHEN {model_index} THEN {name}"
                prior_cases[
                    label
                ] += f" WHEN {model_index} THEN {sql_double(log_prior)}"
        label_by_column = {
            f"_own_{i}": label for i, label in enumerate(sorted(likelihood_cases))
        }
        derived = {
            name: f"CASE {model_index_column}{likelihood_cases[label]} END"
            for name, label in label_by_column.items()
        }
        scores = {
            name: F.expr(
                f"CASE {model_index_column}{prior_cases[label]} END + coalesce({name}, 0)"
            )
            for name, label in label_by_column.items()
        }
        sums = replace(
            term_values, columns=list(label_by_column), derived=derived
        ).sum_by_document(features)
        prediction = F.expr(
            label_at_sql(
                list(label_by_column.values()), argmax_sql(list(label_by_column))
            )
        )
        return (
            sums.withColumns(scores)
            .withColumn("prediction", prediction)
            .drop(*label_by_column)
        )

    def _class_columns(self) -> list[list[str]]:
        return [
            [f"_class_{model_index}_{i}" for i in range(len(summary.classes))]
            for model_index, summary in enumerate(self.summaries)
        ]

    def _log_likelihoods(self) -> TermValues:
        """Build a lookup table of each term's score contribution per model and class."""
        terms, n_terms, term_bytes, members = self._gathered
        value_exprs, weights = {}, {}
        for (spec, summary, counts, factor), columns in zip(
            members, self._class_columns()
        ):
            for name, sql in zip(columns, summary.log_likelihoods(counts)):
                value_exprs[name] = f"{factor} * {sql}"
                if spec.weight:
                    weights[name] = spec.weight

        count_exprs = [
            f"coalesce({count}, 0)" for member in members for count in member.counts
        ]
        likelihoods = terms.selectExpr(
            "term",
            f"{' + '.join(['0D', *count_exprs])} AS occurrences",
            *(f"{sql} AS {name}" for name, sql in value_exprs.items()),
        )
        table = measure_term_table(likelihoods, n_terms, term_bytes, len(value_exprs))
        n_tokens = sum(summary.n_tokens for summary in self.summaries)
        return TermValues(table, list(value_exprs), n_tokens, weights)
