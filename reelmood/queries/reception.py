"""Queries on how the tracked movies are received in social posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.ratings import BAD, GOOD
from reelmood.jobs.reception import publish_daily_trend, publish_weekend_ranking
from reelmood.operators import mentions, reception, sketches
from reelmood.operators.threads import aggregate_thread_reception
from reelmood.plans.lineage import new_scratch_path
from reelmood.queries.inputs import read_raw_posts, train_title_model
from reelmood.sources.tables import read_table


def reception_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's daily and rolling 7-day reception to a table partitioned by day."""
    model = train_title_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "trend")
    return publish_daily_trend(
        *_read_posts_and_premieres(spark, data_dir), model, output_dir
    )


def weekend_premiere_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank premieres per country and weekend by the net sentiment of the prior week's posts."""
    model = train_title_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "ranking")
    return publish_weekend_ranking(
        *_read_posts_and_premieres(spark, data_dir), model, output_dir
    )


def reception_around_premiere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's reception in the week before and the week after its first premiere."""
    premieres = read_table(spark, data_dir, "premieres")
    return reception.compare_pre_post_premiere(
        _load_classified_mentions(spark, data_dir, "created_at"), premieres
    )


def posts_versus_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's reception in posts with the rating classes of its reviews."""
    return reception.compare_posts_to_reviews(
        _load_classified_mentions(spark, data_dir),
        read_table(spark, data_dir, "premieres"),
        read_table(spark, data_dir, "reviews"),
    )


def reception_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each author's latest post per movie, so that frequent posters do not dominate."""
    return reception.aggregate_reception_by_author(
        _load_classified_mentions(spark, data_dir, "author_id", "created_at")
    )


def reception_with_hashtag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reception per movie using the hashtags tracked as of each post's creation time."""
    posts, premieres = _read_posts_and_premieres(spark, data_dir)
    tracking_periods = mentions.get_tracking_periods(
        premieres, read_table(spark, data_dir, "hashtag_edits")
    )
    texts = posts.select("post_id", "created_at", "text")
    matched_posts = mentions.find_point_in_time_mentions(texts, tracking_periods)
    return reception.aggregate_overall_reception(
        train_title_model(spark, data_dir).annotate(matched_posts, "text")
    )


def reply_thread_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reception of replies with no tracked hashtag under each movie's mentions."""
    posts, premieres = _read_posts_and_premieres(spark, data_dir)
    tracked_hashtags = mentions.get_tracked_hashtags(premieres)
    return aggregate_thread_reception(
        posts, tracked_hashtags, train_title_model(spark, data_dir)
    )


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five untracked hashtags per movie that mostly co-occur with its tracked ones."""
    posts, premieres = _read_posts_and_premieres(spark, data_dir)
    return mentions.suggest_hashtags(posts, mentions.get_tracked_hashtags(premieres))


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct author counts per movie."""
    return sketches.estimate_daily_audience(_load_mentions(spark, data_dir))


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of post polarity (good score minus bad score) per movie."""
    model = train_title_model(spark, data_dir)
    texts = _load_mentions(spark, data_dir).select(*mentions.MENTION_KEY, "text")
    scored = model.predict(model.rules.features(texts, "text"))
    return sketches.polarity_quantiles(scored, model.margin(GOOD, over=BAD))


def _read_posts_and_premieres(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw_posts(spark, data_dir), read_table(spark, data_dir, "premieres")


def _load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, premieres = _read_posts_and_premieres(spark, data_dir)
    return mentions.find_mentions(posts, mentions.get_tracked_hashtags(premieres))


def _load_classified_mentions(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    model = train_title_model(spark, data_dir)
    return mentions.classify_mentions(
        *_read_posts_and_premieres(spark, data_dir), model, *extra_cols
    )
