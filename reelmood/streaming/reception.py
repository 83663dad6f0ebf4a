"""Streaming jobs that measure the audience reception of tracked movies.

Aggregates are stored in tables rather than in watermarked window state. A late post therefore
still updates its event-time hour or day, and the latest periods are always queryable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_hour
from reelmood.model.classifier import Classifier
from reelmood.operators import reception
from reelmood.operators.mentions import (
    MENTION_KEY,
    get_tracked_hashtags,
    join_tracked_movies,
)
from reelmood.streaming.posts import deduplicate_stream
from reelmood.streaming.runner import StreamJob, make_sum_combiner

_SUM_BY_WINDOW = make_sum_combiner("movie_id", "window_start")
_SUM_BY_DAY = make_sum_combiner("movie_id", "post_day")


class MentionStreamJob(StreamJob):
    """Base job for posts that mention a tracked movie. Other posts never enter the state store.

    The model and hashtags are fixed at construction; restart the job to pick up newer ones.
    """

    def __init__(self, model: Classifier, premieres: DataFrame, output_dir: str):
        super().__init__(premieres.sparkSession, output_dir)
        self.model = model
        self.tracked = get_tracked_hashtags(premieres)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts = stream_df.select("post_id", "created_at", "text")
        return deduplicate_stream(join_tracked_movies(posts, self.tracked), MENTION_KEY)

    def classify(self, mentions: DataFrame) -> DataFrame:
        return self.model.annotate(
            mentions.select(*MENTION_KEY, "created_at", "text"), "text"
        )


class PostSentiment(MentionStreamJob):
    """Append each mention and its predicted class to ``sentiment`` as JSON Lines files."""

    _SCHEMA = "post_id bigint, movie_id string, created_at timestamp, prediction double"
    _FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = self.classify(batch_df).write.format("json").options(**self._FORMAT)
        self.append_files("sentiment", writer, batch_id)

    def result(self) -> DataFrame:
        return self.stored_mentions()

    def stored_mentions(self, batch_id: int | None = None) -> DataFrame:
        """Read the stored mentions for one batch, or for all batches if ``batch_id`` is None."""
        folder = "sentiment" if batch_id is None else f"sentiment/batch={batch_id}"
        reader = self.spark.read.schema(self._SCHEMA).options(
            mode="FAILFAST", **self._FORMAT
        )
        return reader.json(self.output.path_of(folder)).drop("batch")


class RunningReception(MentionStreamJob):
    """Maintain running totals per movie in the ``totals`` table."""

    _COUNTS = ("n_posts", "n_bad", "n_moderate", "n_good")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            self.classify(batch_df)
            .groupBy("movie_id")
            .agg(
                F.count("*").alias("n_posts"),
                *reception.class_counts("prediction"),
                F.max("created_at").alias("last_post_at"),
            )
        )
        self.upsert("totals", totals, self._combine, batch_id)

    def result(self) -> DataFrame:
        net_sentiment = reception.net(F.expr("n_good - n_bad")).alias("net")
        totals = self.table("totals").read(self._combine)
        return totals.select("movie_id", *self._COUNTS, net_sentiment, "last_post_at")

    def _combine(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy("movie_id").agg(
            *(F.sum(column).alias(column) for column in self._COUNTS),
            F.max("last_post_at").alias("last_post_at"),
        )


class HourlyReception(MentionStreamJob):
    """Count mentions by movie, event-time hour and predicted class in the ``hours`` table.

    Only on-time posts are counted. Posts with a missing timestamp, or received more than an hour
    after creation, are quarantined in ``set_aside`` whether or not they mention a movie.
    """

    _IS_TIMELY = "(received_at <= created_at + INTERVAL 1 HOUR) IS TRUE"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts = stream_df.select("post_id", "created_at", "received_at", "text")
        mentions = join_tracked_movies(posts.filter(self._IS_TIMELY), self.tracked)
        quarantined_posts = posts.filter(f"NOT ({self._IS_TIMELY})")
        return deduplicate_stream(
            mentions.unionByName(quarantined_posts, allowMissingColumns=True),
            MENTION_KEY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_posts = batch_df.filter("movie_id IS NULL").drop("movie_id")
        self.append_files(
            "set_aside", quarantined_posts.write.format("parquet"), batch_id
        )
        increments = self.classify(batch_df.filter("movie_id IS NOT NULL")).select(
            "movie_id",
            utc_hour("created_at").alias("hour_start"),
            "prediction",
            F.lit(1).alias("n_posts"),
        )
        self.upsert("hours", increments, self._combine, batch_id)

    def result(self) -> DataFrame:
        return self.table("hours").read(self._combine)

    def set_aside(self) -> DataFrame:
        """Read the deduplicated posts that were quarantined as late or missing a timestamp."""
        return self.spark.read.parquet(self.output.path_of("set_aside")).drop("batch")

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        by_class = counts.groupBy("movie_id", "hour_start", "prediction")
        return by_class.agg(F.sum("n_posts").alias("n_posts"))


class SlidingReception(MentionStreamJob):
    """Maintain per-movie metrics over sliding 24-hour windows in the ``windows`` table.

    The metrics are post count, distinct author count and net sentiment. Distinct counts are not
    additive across batches, so the stream also emits each author's first occurrence per movie and
    window. Counts of those rows can be summed.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_posts = stream_df.filter("created_at IS NOT NULL")
        authors = join_tracked_movies(
            timestamped_posts.filter("author_id IS NOT NULL"), self.tracked
        ).select("movie_id", "author_id", self._window_start())
        new_authors = deduplicate_stream(
            authors, ["movie_id", "window_start", "author_id"]
        )
        return (
            super()
            .prepare(timestamped_posts)
            .unionByName(new_authors, allowMissingColumns=True)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions = self.classify(batch_df.filter("post_id IS NOT NULL"))
        post_totals = reception.totals(
            mentions.select("*", self._window_start()), "window_start"
        )
        author_counts = (
            batch_df.filter("post_id IS NULL")
            .groupBy("movie_id", "window_start")
            .agg(F.count("*").alias("n_authors"))
        )
        updates = post_totals.unionByName(
            author_counts, allowMissingColumns=True
        ).fillna(0)
        self.upsert("windows", updates, _SUM_BY_WINDOW, batch_id)

    def result(self) -> DataFrame:
        windows = (
            self.table("windows")
            .read(_SUM_BY_WINDOW)
            .withColumn("net", reception.net())
        )
        return windows.select("movie_id", "window_start", "n_posts", "n_authors", "net")

    @staticmethod
    def _window_start() -> Column:
        return F.window("created_at", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )


class ReceptionSwings(MentionStreamJob):
    """Maintain the ``alerts`` table of days on which a movie's reception changed sharply.

    Alerts are derived from the ``days`` table, which has one row per movie and day. They are
    recomputed after every batch, so an alert invalidated by later posts is retracted.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = reception.aggregate_daily_totals(self.classify(batch_df))
        self.upsert("days", daily_totals, _SUM_BY_DAY, batch_id)
        if self.is_behind("alerts", batch_id):
            alerts = reception.swings(self.table("days").read(_SUM_BY_DAY))
            self.table("alerts").replace(alerts, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table("alerts").read()
