"""Common interface for trained naive Bayes models, independent of how counts are stored."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from reelmood.model.rules import TokenRules
from reelmood.model.weighting import RAW_COUNTS, Weighting
from reelmood.plans.lookup import SizedDataFrame


class Classifier(ABC):
    """A model backed by the count table ``terms``, built using ``rules`` and ``weighting``."""

    terms: DataFrame
    rules: TokenRules
    weighting: Weighting = RAW_COUNTS

    @property
    @abstractmethod
    def n_docs(self) -> float:
        """The number of training documents."""

    @property
    @abstractmethod
    def smoothing(self) -> float:
        """The additive smoothing constant applied to every count."""

    @abstractmethod
    def predict(self, features: DataFrame) -> DataFrame:
        """Score documents given as one row per ``term``.

        Adds ``prediction`` with its ``score`` and ``probability``. If the features include the
        source text, it is passed through and the sorted array ``unknown_terms`` is added.
        """

    @abstractmethod
    def vocabulary(self) -> SizedDataFrame:
        """Return the model's vocabulary as a single ``term`` column."""

    @abstractmethod
    def tally(self) -> DataFrame:
        """Return the raw training counts, one row per label and term."""

    def features(
        self, docs: DataFrame, *text_columns: str, carry_text: bool = False
    ) -> DataFrame:
        """Extract the input features for ``predict``; see ``TokenRules.features``."""
        return self.rules.features(docs, *text_columns, carry_text=carry_text)

    def classify(
        self, docs: DataFrame, *text_columns: str, carry_text: bool = False
    ) -> DataFrame:
        """Run ``predict`` on text columns. The other columns of ``docs`` must form a unique key.

        Returns an empty DataFrame if the model is untrained.
        """
        predictions = self.predict(
            self.features(docs, *text_columns, carry_text=carry_text)
        )
        return predictions if self.n_docs else predictions.filter("false")

    def annotate(self, docs: DataFrame, *text_columns: str) -> DataFrame:
        """Replace text columns with ``prediction``, which is null if the model is untrained."""
        key_columns = [column for column in docs.columns if column not in text_columns]
        return self.predict(self.features(docs, *text_columns)).select(
            *key_columns, "prediction"
        )
