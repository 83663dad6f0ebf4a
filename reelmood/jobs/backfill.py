"""Backfill stored predictions after retraining so that historical results stay comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmood.sources.model_store import load_model
from reelmood.sources.versioned import VersionedTable


def backfill_predictions(
    predictions_dir: str, posts: DataFrame, model_dir: str
) -> DataFrame:
    """Rescore the posts written by ``RefreshedSentiment`` using another saved model.

    Each post retains its ``first_prediction``, so the backfill is idempotent. Rows with no match in
    ``posts`` are unchanged. The table is replaced in one commit; the stream must be stopped during
    the backfill and can resume afterwards. Returns the original and new prediction for every post.
    """
    spark = posts.sparkSession
    table = VersionedTable(spark, predictions_dir)
    model = load_model(spark, model_dir)
    version = table.verified()
    texts = posts.select("post_id", "text").dropDuplicates(["post_id"])
    rescored = model.annotate(texts, "text").selectExpr(
        "post_id", f"(prediction, {round(model.n_docs)}L AS n_examples) AS restated"
    )
    joined = table.read(version=version).join(rescored, "post_id", "left")
    updated = joined.selectExpr(
        "*", "coalesce(restated, (prediction, n_examples)) AS current"
    )
    preserved_cols = ("post_id", "received_day", "first_prediction")
    table.replace(updated.select(*preserved_cols, "current.*"), **version.properties)
    return table.read().selectExpr(
        "post_id",
        "received_day",
        "first_prediction AS old_prediction",
        "prediction",
        "prediction IS DISTINCT FROM first_prediction AS is_changed",
    )
