"""Multinomial naive Bayes that keeps its vocabulary in a DataFrame so it can scale to any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.model.classifier import Classifier
from reelmood.model.counts import (
    ModelColumns,
    ModelSpec,
    ModelSummary,
    aggregate_counts,
)
from reelmood.model.decision import add_predictions
from reelmood.model.evidence import TermValues, measure_term_table
from reelmood.model.rules import DEFAULT_TOKEN_RULES, TokenRules, text_on_first_row
from reelmood.model.sparse import SparseBayesModel
from reelmood.model.tally import class_labels, tally, aggregate_weighted_counts
from reelmood.model.weighting import RAW_COUNTS, Weighting
from reelmood.operators.terms import add_bag_of_words, tf_weight_exprs
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import SizedDataFrame
from reelmood.plans.small import literal_dataframe, sql_double, double_array_sql

# Up to this many classes, scoring is fastest with one column per class. Above it, classes are
# stored as rows. Both layouts give the same results.
CLASSES_AS_COLUMNS = 32

_WEIGHT = "_weight"


@dataclass(frozen=True)
class NaiveBayesModel(Classifier):
    """A trained classifier that stores each term's per-class counts in a dense array.

    ``terms`` has one row per ``term``, with a ``counts`` array ordered by ``labels`` and a
    ``factor`` that scales the term's log-likelihoods (1 unless the model was trained with IDF).
    """

    terms: DataFrame
    summary: ModelSummary
    rules: TokenRules = DEFAULT_TOKEN_RULES
    weighting: Weighting = RAW_COUNTS

    @classmethod
    def from_tally(
        cls,
        counts: DataFrame,
        labels: Sequence[float],
        rules: TokenRules = DEFAULT_TOKEN_RULES,
        spec: ModelSpec = ModelSpec(),
    ) -> NaiveBayesModel:
        """Build a model from term counts that have these labels and were computed with ``rules``."""
        aggregated = aggregate_counts(counts, labels, [spec])
        return cls.from_member(aggregated.terms, aggregated.members[0], rules)

    @classmethod
    def from_member(
        cls,
        terms: DataFrame,
        columns: ModelColumns,
        rules: TokenRules = DEFAULT_TOKEN_RULES,
    ) -> NaiveBayesModel:
        """Build one model from its columns in a table of aggregated counts."""
        model_terms = terms.selectExpr(
            "term",
            f"{columns.factor} AS factor",
            f"{double_array_sql(columns.counts)} AS counts",
        )
        return cls(
            model_terms.filter("get(counts, 0) IS NOT NULL"), columns.summary, rules
        )

    @property
    def labels(self) -> list[float]:
        """The class labels in ascending order."""
        return self.summary.labels

    @property
    def n_docs(self) -> float:
        return self.summary.n_docs

    @property
    def smoothing(self) -> float:
        return self.summary.smoothing

    def tally(self) -> DataFrame:
        if self.summary.has_factors or self.weighting != RAW_COUNTS:
            raise ValueError(
                "A model with TF or IDF weights keeps no raw counts; train it anew"
            )
        pairs = f"arrays_zip({double_array_sql(map(sql_double, self.labels))}, counts)"
        term_counts = self.terms.selectExpr(
            f"inline({pairs}) AS (label, n)", "term"
        ).filter("n > 0")
        class_sizes = [
            {"label": size.label, "n": size.n_docs} for size in self.summary.classes
        ]
        doc_counts = literal_dataframe(
            self.terms.sparkSession, class_sizes, "label double, n double"
        )
        return term_counts.unionByName(doc_counts, allowMissingColumns=True)

    def features(
        self, docs: DataFrame, *texts: str, carry_text: bool = False
    ) -> DataFrame:
        if not self._weighs_terms:
            return super().features(docs, *texts, carry_text=carry_text)
        other_columns = [column for column in docs.columns if column not in texts]
        term_counts = (
            add_bag_of_words(docs, self.rules.terms(*texts))
            .selectExpr("*", "posexplode_outer(bag) AS (_pos, _counted)")
            .select("*", "_counted.*")
        )
        weight = tf_weight_exprs()[self.weighting.tf_kind].alias(_WEIGHT)
        text_exprs = [text_on_first_row(texts[0], "_pos")] if carry_text else []
        return term_counts.select(*other_columns, "term", weight, *text_exprs)

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict each document's class, with ``scores`` and ``probabilities`` in label order."""
        term_values = self.log_likelihoods()
        scores = F.expr(double_array_sql(self.summary.scores(term_values.columns)))
        scored_df = term_values.sum_by_document(features).withColumn("scores", scores)
        return add_predictions(scored_df.drop(*term_values.columns), self.labels)

    def margin(self, label: float, over: float) -> Column:
        """Return the score of ``label`` minus that of ``over``, or null if either is unknown."""
        if label not in self.labels or over not in self.labels:
            return F.expr(sql_double(None))
        return F.expr(
            f"scores[{self.labels.index(label)}] - scores[{self.labels.index(over)}]"
        )

    def log_likelihoods(self) -> TermValues:
        """Return each term's log-likelihood contribution to each class score."""
        counts = [f"counts[{i}]" for i in range(len(self.labels))]
        class_exprs = {
            f"_class_{i}": f"factor * {sql}"
            for i, sql in enumerate(self.summary.log_likelihoods(counts))
        }
        likelihoods_df = self.terms.selectExpr(
            "term",
            f"{' + '.join(['0D', *counts])} AS occurrences",
            *(f"{sql} AS {name}" for name, sql in class_exprs.items()),
        )
        weights = dict.fromkeys(class_exprs, _WEIGHT) if self._weighs_terms else {}
        table = self._sized(likelihoods_df, len(class_exprs))
        return TermValues(table, list(class_exprs), self.summary.n_tokens, weights)

    def vocabulary(self) -> SizedDataFrame:
        return self._sized(self.terms.select("term"), n_values=0)

    def counts_by_term(self) -> SizedDataFrame:
        """Return each ``term`` in the vocabulary with its per-class ``counts``."""
        return self._sized(
            self.terms.select("term", "counts"), n_values=len(self.labels) + 2
        )

    @property
    def _weighs_terms(self) -> bool:
        return bool(self.labels) and self.weighting.tf_kind != RAW_COUNTS.tf_kind

    def _sized(self, df: DataFrame, n_values: int) -> SizedDataFrame:
        return measure_term_table(
            df, self.summary.vocab_size, self.summary.vocab_bytes, n_values
        )


def fit(
    examples: DataFrame,
    *texts: str,
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    smoothing: float = 1.0,
) -> Classifier:
    """Train on the raw term counts of the text columns. Each distinct ``label`` is a class."""
    # The counts grow only with the vocabulary. Materialize them and take the labels from them so
    # that the examples are scanned only once.
    counts = materialize(tally(examples, *texts, rules=rules))
    return build_model_from_counts(
        counts, counts.filter("term IS NULL"), rules, smoothing
    )


def refit(model: Classifier, examples: DataFrame, *texts: str) -> Classifier:
    """Retrain on the model's existing counts plus new examples, which may introduce new labels."""
    existing_counts = model.tally()
    counts = existing_counts.unionByName(tally(examples, *texts, rules=model.rules))
    labels_df = (
        existing_counts.filter("term IS NULL")
        .select("label")
        .union(examples.select("label"))
    )
    return build_model_from_counts(counts, labels_df, model.rules, model.smoothing)


def build_model_from_counts(
    counts: DataFrame,
    labels_df: DataFrame,
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    smoothing: float = 1.0,
) -> Classifier:
    """Build a model from counts. ``labels_df`` is a cheap-to-scan table with the same labels."""
    spec = ModelSpec(smoothing=smoothing)
    labels = class_labels(labels_df, most=CLASSES_AS_COLUMNS)
    if labels is None:
        return SparseBayesModel.from_tally(counts, rules, smoothing)
    return NaiveBayesModel.from_tally(counts, labels, rules, spec)


def to_dense_model(model: Classifier) -> NaiveBayesModel:
    """Convert a model to one column per class, for reports that compare all classes."""
    if isinstance(model, NaiveBayesModel):
        return model
    counts = model.tally()
    spec = ModelSpec(smoothing=model.smoothing)
    return NaiveBayesModel.from_tally(counts, class_labels(counts), model.rules, spec)


def fit_weighted(
    examples: DataFrame,
    *texts: str,
    weightings: Sequence[Weighting],
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    smoothing: float = 1.0,
) -> list[NaiveBayesModel]:
    """Train one model per weighting from shared counts. The weighting also applies in scoring."""
    labelled_df = examples.filter("label IS NOT NULL")
    n_docs = labelled_df.count()
    tf_exprs = {
        weighting.tf_kind: tf_weight_exprs()[weighting.tf_kind]
        for weighting in weightings
    }
    specs = [weighting.recipe(n_docs, smoothing) for weighting in weightings]
    counts = aggregate_weighted_counts(labelled_df, *texts, rules=rules, **tf_exprs)
    aggregated = aggregate_counts(counts, class_labels(labelled_df), specs)
    return [
        replace(
            NaiveBayesModel.from_member(aggregated.terms, columns, rules),
            weighting=weighting,
        )
        for columns, weighting in zip(aggregated.members, weightings)
    ]


def fit_with_idf(examples: DataFrame, text: str) -> NaiveBayesModel:
    """Train a model that weights every count by the term's IDF."""
    return fit_weighted(examples, text, weightings=[Weighting(idf_kind="all")])[0]
