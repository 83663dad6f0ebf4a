"""Streaming point-in-time join of posts with changes to the tracked hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.model.classifier import Classifier
from reelmood.operators.mentions import (
    MENTION_KEY,
    build_tracking_history,
    join_tracking_periods,
    explode_hashtags,
)
from reelmood.plans.lineage import materialize, materialize_with
from reelmood.streaming.posts import deduplicate_stream
from reelmood.streaming.runner import StreamJob

_EDIT_COLUMNS = ("edit_id", "movie_id", "hashtag", "is_tracked", "edited_at")


class EditedMentions(StreamJob):
    """Attributes each classified post to the movies tracking its hashtags at its creation time.

    The job consumes ``edit_stream`` alongside the posts and accepts arbitrarily late edits. To do
    so it retains all ``edits``, and stores the prediction and hashtags (but not the text) of every
    timestamped post in ``tagged``. The ``mentions`` table holds the tracking state for each post,
    movie and hashtag; an edit recomputes the rows for its hashtag from ``edited_at`` onward.
    """

    def __init__(
        self,
        model: Classifier,
        premieres: DataFrame,
        edit_stream: DataFrame,
        output_dir: str,
    ):
        super().__init__(premieres.sparkSession, output_dir)
        self.model = model
        self.premieres = premieres
        self.edit_stream = edit_stream

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = stream.filter("created_at IS NOT NULL AND contains(text, '#')")
        deduplicated_posts = deduplicate_stream(
            posts.select("post_id", "created_at", "text")
        )
        return deduplicated_posts.unionByName(
            self.edit_stream.select(*_EDIT_COLUMNS), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        posts = batch.filter("post_id IS NOT NULL").select(
            "post_id", "created_at", "text"
        )
        predictions = self.model.annotate(posts.select("post_id", "text"), "text")
        post_hashtags = materialize(
            explode_hashtags(posts).drop("text").distinct().join(predictions, "post_id")
        )
        edits, edit_stats = materialize_with(
            batch.filter("edit_id IS NOT NULL").select(*_EDIT_COLUMNS),
            earliest="unix_micros(min(edited_at))",
        )
        # Commit mentions first: computing them requires the other tables' state before this batch.
        if self.is_behind("mentions", batch_id):
            changes = self._changes(post_hashtags, edits, edit_stats["earliest"])
            versioned_changes = changes.withColumn(
                "as_of", F.lit(batch_id).cast("long")
            )
            self.upsert(
                "mentions", versioned_changes, _get_latest_mention_states, batch_id
            )
        for table_name, df in (("tagged", post_hashtags), ("edits", edits)):
            if self.is_behind(table_name, batch_id):
                self.table(table_name).append(df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return (
            self.table("mentions")
            .read(_get_latest_mention_states)
            .filter("is_tracked")
            .groupBy(*MENTION_KEY, "created_at", "prediction")
            .agg(F.sort_array(F.collect_list("hashtag")).alias("matched_hashtags"))
            .select(*MENTION_KEY, "created_at", "matched_hashtags", "prediction")
        )

    def _changes(
        self,
        post_hashtags: DataFrame,
        edits: DataFrame,
        earliest_edit_micros: int | None,
    ) -> DataFrame:
        has_history = self.table("edits").current() is not None
        new_edits = edits.withColumn("is_new", F.lit(True))
        all_edits = (
            new_edits.unionByName(self.table("edits").read(), True)
            if has_history
            else new_edits
        )
        is_edited = F.expr("bool_or(is_new AND movie_id IS NOT NULL)")
        tracking_periods = build_tracking_history(
            self.premieres, all_edits, is_edited=is_edited
        )
        if earliest_edit_micros is None or not has_history:
            return join_tracking_periods(
                post_hashtags, tracking_periods.filter("is_tracked").drop("is_edited")
            )
        tracking_periods = materialize(tracking_periods)
        changes = join_tracking_periods(
            post_hashtags, tracking_periods.filter("is_tracked").drop("is_edited")
        )
        backfill_df = (
            self.table("tagged")
            .read()
            .filter(f"created_at >= timestamp_micros({earliest_edit_micros})")
        )
        return changes.unionByName(
            join_tracking_periods(
                backfill_df, tracking_periods.filter("is_edited").drop("is_edited")
            )
        )


def _get_latest_mention_states(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(*MENTION_KEY, "hashtag", "created_at", "prediction").agg(
        F.max_by("is_tracked", "as_of").alias("is_tracked"),
        F.max("as_of").alias("as_of"),
    )
