"""Aggregate term counts into the two parts of a model: a per-term table and summary statistics.

With N documents, C classes, V terms and smoothing s::

    prior(class)            = (documents in the class + s) / (N + C * s)
    likelihood(term, class) = (occurrences in the class + s) / (tokens in the class + V * s)

A text's score for a class is the log prior plus the log likelihood of each of its tokens.
Out-of-vocabulary tokens are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.plans.lineage import materialize_with
from reelmood.plans.small import sql_double


@dataclass(frozen=True)
class ModelSpec:
    """Training settings for one model. ``count`` and ``factor`` are SQL over a term count row.

    Rows with a null ``count`` are excluded from training. ``factor`` must depend only on the term;
    it scales the term's counts in both training and scoring. ``weight`` optionally names a feature
    column used as a multiplier in scoring only.
    """

    count: str = "n"
    factor: str | None = None
    weight: str | None = None
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if not self.smoothing > 0:
            raise ValueError(f"Smoothing must be positive, not {self.smoothing}")


@dataclass(frozen=True)
class ClassSize:
    label: float
    n_docs: float
    n_tokens: float


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics whose size is independent of the training set, in ``classes`` order."""

    classes: tuple[ClassSize, ...]
    vocab_size: int
    vocab_bytes: int
    smoothing: float
    has_factors: bool

    @property
    def labels(self) -> list[float]:
        return [size.label for size in self.classes]

    @property
    def n_docs(self) -> float:
        return sum(size.n_docs for size in self.classes)

    @property
    def n_tokens(self) -> float:
        return sum(size.n_tokens for size in self.classes)

    @property
    def log_priors(self) -> list[float]:
        total = self.n_docs + len(self.classes) * self.smoothing
        return [
            math.log((size.n_docs + self.smoothing) / total) for size in self.classes
        ]

    def log_likelihoods(self, count_exprs: Sequence[str]) -> list[str]:
        """Build SQL for a term's log likelihood in each class from its per-class counts."""
        totals = (
            size.n_tokens + self.vocab_size * self.smoothing for size in self.classes
        )
        return [
            f"ln(({count} + {sql_double(self.smoothing)}) / {sql_double(total)})"
            for count, total in zip(count_exprs, totals, strict=True)
        ]

    def scores(self, log_likelihood_sums: Sequence[str]) -> list[str]:
        """Build SQL for each class's score from its summed log likelihoods, which may be null."""
        return [
            f"({sql_double(log_prior)} + coalesce({sum_expr}, 0))"
            for log_prior, sum_expr in zip(
                self.log_priors, log_likelihood_sums, strict=True
            )
        ]


class ModelColumns(NamedTuple):
    """One model's columns in a count table. ``counts`` are null for out-of-vocabulary terms."""

    recipe: ModelSpec
    summary: ModelSummary
    counts: list[str]
    factor: str


class AggregatedCounts(NamedTuple):
    """A checkpointed table with one row per ``term``, and the models stored in it."""

    terms: DataFrame
    n_terms: int
    term_bytes: int
    members: list[ModelColumns]


def aggregate_counts(
    counts: DataFrame, labels: Sequence[float], specs: Sequence[ModelSpec]
) -> AggregatedCounts:
    """Pivot term counts into a column per spec and class, computing all totals in the same pass."""
    agg_exprs = {}
    metric_exprs = {
        "n_terms": "count(term)",
        "term_bytes": "sum(octet_length(string(term)))",
    }
    for model_index, spec in enumerate(specs):
        count_columns = [f"n_{model_index}_{i}" for i in range(len(labels))]
        count_expr = f"double({spec.count})"
        if spec.factor:
            agg_exprs[f"factor_{model_index}"] = f"max({spec.factor})"
            count_expr = f"{count_expr} * if(term IS NULL, 1, {spec.factor})"
        for name, label in zip(count_columns, labels):
            agg_exprs[name] = (
                f"sum({count_expr}) FILTER (WHERE label = {sql_double(label)})"
            )
            metric_exprs[f"docs_{name}"] = f"sum(if(term IS NULL, {name}, NULL))"
            metric_exprs[f"tokens_{name}"] = f"sum(if(term IS NULL, NULL, {name}))"
        agg_exprs[f"is_known_{model_index}"] = f"count({spec.count}) > 0"
        known_term = f"if(is_known_{model_index}, term, NULL)"
        metric_exprs[f"vocab_size_{model_index}"] = f"count({known_term})"
        metric_exprs[f"vocab_bytes_{model_index}"] = (
            f"sum(octet_length(string({known_term})))"
        )
    terms, metrics = materialize_with(
        counts.groupBy("term").agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        ),
        **metric_exprs,
    )
    members = [
        _build_model_columns(model_index, spec, labels, metrics)
        for model_index, spec in enumerate(specs)
    ]
    non_null_terms = terms.filter("term IS NOT NULL")
    return AggregatedCounts(
        non_null_terms, metrics["n_terms"], metrics["term_bytes"] or 0, members
    )


def _build_model_columns(
    model_index: int,
    spec: ModelSpec,
    labels: Sequence[float],
    metrics: Mapping[str, Any],
) -> ModelColumns:
    label_by_column = {f"n_{model_index}_{i}": label for i, label in enumerate(labels)}
    trained_columns = [name for name in label_by_column if metrics[f"docs_{name}"]]
    summary = ModelSummary(
        classes=tuple(
            ClassSize(
                label_by_column[name],
                metrics[f"docs_{name}"],
                metrics[f"tokens_{name}"] or 0.0,
            )
            for name in trained_columns
        ),
        vocab_size=metrics[f"vocab_size_{model_index}"],
        vocab_bytes=metrics[f"vocab_bytes_{model_index}"] or 0,
        smoothing=float(spec.smoothing),
        has_factors=spec.factor is not None,
    )
    count_exprs = [
        f"if(is_known_{model_index}, coalesce({name}, 0), NULL)"
        for name in trained_columns
    ]
    return ModelColumns(
        spec, summary, count_exprs, f"factor_{model_index}" if spec.factor else "1D"
    )
