"""Queries that run a streaming job over all available input and return its result."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmood.plans.lineage import new_scratch_path
from reelmood.queries.inputs import read_crawled_pages, train_title_model
from reelmood.sources.tables import read_table, stream_table
from reelmood.streaming import reception
from reelmood.streaming.board import WeekendBoard
from reelmood.streaming.pages import PageUpsert
from reelmood.streaming.refresh import RefreshedSentiment
from reelmood.streaming.wording import UnknownTokenRate


def stream_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming posts that have a tracked hashtag and write the results to text files."""
    return _run_mention_stream(reception.PostSentiment, spark, data_dir)


def stream_running_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running aggregate of each tracked movie's overall reception."""
    return _run_mention_stream(reception.RunningReception, spark, data_dir)


def stream_hourly_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by movie, event-time hour and predicted class, excluding late arrivals."""
    return _run_mention_stream(reception.HourlyReception, spark, data_dir)


def stream_sliding_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reception and distinct authors per movie in 24-hour windows with a 6-hour slide."""
    return _run_mention_stream(reception.SlidingReception, spark, data_dir)


def stream_reception_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for large day-over-day changes in a movie's net sentiment."""
    return _run_mention_stream(reception.ReceptionSwings, spark, data_dir)


def stream_unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary token rate of incoming posts by day and language."""
    job = UnknownTokenRate(
        train_title_model(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


def stream_with_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post with a model trained on corpus files crawled before its arrival date."""
    read_corpus_lines = partial(read_table, spark, data_dir, "corpus_lines")
    job = RefreshedSentiment(
        spark, read_corpus_lines, new_scratch_path(spark, "stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


def stream_pages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned reviews from each page's latest fetch as crawled pages arrive."""
    job = PageUpsert(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "review_pages"))


def pages_to_weekend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: train on crawled pages, classify posts and build the premiere leaderboard."""
    job = WeekendBoard.from_pages(
        *read_crawled_pages(spark, data_dir),
        read_table(spark, data_dir, "premieres"),
        read_table(spark, data_dir, "title_catalog"),
        new_scratch_path(spark, "board"),
        datetime.now(timezone.utc),
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))


def _run_mention_stream(
    job_cls: type[reception.MentionStreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    premieres = read_table(spark, data_dir, "premieres")
    job = job_cls(
        train_title_model(spark, data_dir), premieres, new_scratch_path(spark, "stream")
    )
    return job.catch_up(stream_table(spark, data_dir, "posts"))
