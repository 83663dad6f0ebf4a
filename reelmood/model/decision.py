"""Convert per-class scores into a prediction. Classes with a null score are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmood.plans.small import sql_double, double_array_sql

# Scores within this tolerance of the maximum are tied; ties resolve to the lowest label.
TIE_TOLERANCE = 1e-9
MIN_PROBABILITY = 1e-300


def argmax_sql(scores: Sequence[str], max_score: str | None = None) -> str:
    """Build SQL for the index of the first score tied with ``max_score`` (computed if omitted)."""
    if not scores:
        return "int(NULL)"
    max_score = max_score or f"greatest(NULL, {', '.join(scores)})"
    cases = (
        f"WHEN {score} >= {max_score} - {TIE_TOLERANCE} THEN {i}"
        for i, score in enumerate(scores)
    )
    return f"CASE {' '.join(cases)} END"


def label_at_sql(labels: Sequence[float], index: str) -> str:
    """Build SQL for the label at ``index``."""
    return f"get({double_array_sql(map(sql_double, labels))}, {index})"


def add_predictions(scored: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add ``prediction`` with its ``score`` and ``probability``, based on the ``scores`` array.

    Also adds the ``probabilities`` array. The softmax subtracts the maximum score, so it is
    numerically stable for texts of any length.
    """
    scores = [f"scores[{i}]" for i in range(len(labels))]
    exp_scores = [f"coalesce(exp({score} - _top), 0)" for score in scores]
    probabilities = (
        f"if({e} / _total < {MIN_PROBABILITY}, 0, {e} / _total)" for e in exp_scores
    )
    return (
        scored.selectExpr("*", "array_max(scores) AS _top")
        .selectExpr(
            "*",
            f"{argmax_sql(scores, '_top')} AS _best",
            f"{' + '.join(['0D', *exp_scores])} AS _total",
        )
        .selectExpr(
            "* EXCEPT (_top, _best, _total)",
            f"{label_at_sql(labels, '_best')} AS prediction",
            "get(scores, _best) AS score",
            "exp(get(scores, _best) - _top) / _total AS probability",
            f"{double_array_sql(probabilities)} AS probabilities",
        )
    )
