"""Jobs that publish movie reception tables for a front end."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmood.model.classifier import Classifier
from reelmood.operators import reception
from reelmood.operators.mentions import classify_mentions
from reelmood.sources.folders import Folder


def publish_daily_trend(
    posts: DataFrame, premieres: DataFrame, model: Classifier, output_dir: str
) -> DataFrame:
    """Write the ``daily_trend`` table, partitioned by day. Reruns overwrite affected partitions."""
    trend = reception.daily_trend(
        classify_mentions(posts, premieres, model, "created_at")
    )
    return Folder(posts.sparkSession, output_dir).write_partitions(
        "daily_trend", trend, "post_day"
    )


def publish_weekend_ranking(
    posts: DataFrame, premieres: DataFrame, model: Classifier, output_dir: str
) -> DataFrame:
    """Write the ``weekend_ranking`` table, which ranks the movies opening in each country."""
    mentions = classify_mentions(posts, premieres, model, "created_at")
    ranking = reception.weekend_ranking(mentions, premieres)
    return Folder(posts.sparkSession, output_dir).write_table(
        "weekend_ranking", ranking
    )
