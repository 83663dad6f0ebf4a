"""Model persistence. A model becomes visible to readers only after it is fully written."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from reelmood.model.bayes import NaiveBayesModel
from reelmood.model.classifier import Classifier
from reelmood.model.counts import ClassSize, ModelSummary
from reelmood.model.rules import TokenRules
from reelmood.model.sparse import SparseBayesModel, SparseTotals
from reelmood.model.weighting import Weighting
from reelmood.sources.versioned import TableUnavailable, VersionedTable


def save_model(model: Classifier, path: str, **properties: Any) -> None:
    """Save a new version of the model at ``path``, committing ``properties`` with it."""
    metadata = {
        name: asdict(value) for name, value in vars(model).items() if name != "terms"
    }
    VersionedTable(model.terms.sparkSession, path).replace(
        model.terms, **metadata, **properties
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the latest model at ``path``. Raises ``TableUnavailable`` if missing or incomplete."""
    table = VersionedTable(spark, path)
    version = table.verified()
    metadata = version.properties
    if "rules" not in metadata:
        raise TableUnavailable(f"The table at {path} is not a model")
    terms = table.read(version=version)
    rules = TokenRules(**metadata["rules"])
    if "totals" in metadata:
        return SparseBayesModel(terms, SparseTotals(**metadata["totals"]), rules)
    weighting = Weighting(**metadata.get("weighting", {}))
    return NaiveBayesModel(
        terms, _deserialize_summary(metadata["summary"]), rules, weighting
    )


def has_model(spark: SparkSession, path: str) -> bool:
    return VersionedTable(spark, path).current() is not None


def _deserialize_summary(serialized: dict[str, Any]) -> ModelSummary:
    """Rebuild a ``ModelSummary`` from its ``dataclasses.asdict`` representation."""
    return ModelSummary(
        **{
            **serialized,
            "classes": tuple(ClassSize(**size) for size in serialized["classes"]),
        }
    )
