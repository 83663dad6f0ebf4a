"""Term weighting schemes: a term's weight in a document is a TF factor times an IDF factor."""

from __future__ import annotations

from dataclasses import dataclass

from reelmood.model.counts import ModelSpec
from reelmood.operators.terms import is_frequent_sql, idf_sql

TF_KINDS = ("raw", "binary", "augmented")
IDF_KINDS = ("none", "all", "frequent")


@dataclass(frozen=True)
class Weighting:
    """A TF variant from ``tf_weight_exprs`` with no IDF, full IDF, or IDF zeroed for rare terms."""

    tf_kind: str = "raw"
    idf_kind: str = "none"

    def __post_init__(self) -> None:
        if self.tf_kind not in TF_KINDS or self.idf_kind not in IDF_KINDS:
            raise ValueError(f"Expected a TF of {TF_KINDS} and an IDF of {IDF_KINDS}")

    def recipe(self, n_docs: int, smoothing: float = 1.0) -> ModelSpec:
        """Build the model spec for ``aggregate_weighted_counts`` output over ``n_docs`` documents.

        The counts must include a column for this TF variant.
        """
        idf = idf_sql("df", n_docs)
        idf_factors = {
            "all": idf,
            "frequent": f"if({is_frequent_sql('df', n_docs)}, {idf}, 0)",
        }
        return ModelSpec(
            self.tf_kind, idf_factors.get(self.idf_kind), self.tf_kind, smoothing
        )


RAW_COUNTS = Weighting()
ALL_WEIGHTINGS = tuple(Weighting(tf, idf) for tf in TF_KINDS for idf in IDF_KINDS)
