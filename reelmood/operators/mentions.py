"""Match social posts to movies by hashtag.

The feed has at-least-once delivery, so rows with the same ``post_id`` are duplicates. Hashtags are
always lowercased before comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.text import hashtags
from reelmood.model.classifier import Classifier
from reelmood.plans.lookup import SizedDataFrame, skew_safe_join, checkpoint_with_size
from reelmood.plans.numbering import top_places

MENTION_KEY = ("post_id", "movie_id")


def get_tracked_hashtags(premieres: DataFrame) -> SizedDataFrame:
    """Return the distinct (``movie_id``, ``hashtag``) pairs across all premieres."""
    return checkpoint_with_size(_explode_premiere_hashtags(premieres))


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per ``hashtag`` in its text."""
    post_hashtags = posts.withColumn(
        "hashtag", F.explode(F.array_distinct(hashtags("text")))
    )
    return post_hashtags.withColumn("hashtag", F.lower("hashtag"))


def join_tracked_movies(
    posts: DataFrame, tracked_hashtags: SizedDataFrame
) -> DataFrame:
    """Join posts to movies on tracked hashtags. May return duplicate (post, movie) pairs."""
    return skew_safe_join(explode_hashtags(posts), tracked_hashtags, ["hashtag"]).drop(
        "hashtag"
    )


def find_mentions(posts: DataFrame, tracked_hashtags: SizedDataFrame) -> DataFrame:
    """Return one row per post and mentioned movie, dropping unmatched posts before any shuffle."""
    return join_tracked_movies(posts, tracked_hashtags).dropDuplicates(
        list(MENTION_KEY)
    )


def classify_mentions(
    posts: DataFrame, premieres: DataFrame, model: Classifier, *extra_columns: str
) -> DataFrame:
    """Return mentions with a ``prediction`` for the full post text, plus ``extra_columns``."""
    mentions = find_mentions(
        posts.select("post_id", "text", *extra_columns), get_tracked_hashtags(premieres)
    )
    return model.annotate(mentions, "text")


def build_tracking_history(
    premieres: DataFrame, edits: DataFrame, **aggregates: Column
) -> DataFrame:
    """Build the SCD Type 2 history of ``is_tracked`` for each movie and hashtag.

    Each row is valid over ``[since, until)``, where null means unbounded. Premieres provide the
    initial state. Among edits with the same timestamp, the highest ``edit_id`` takes precedence.
    Each entry in ``aggregates`` adds a column computed over all edits of the movie and hashtag.
    """
    initial_state = _explode_premiere_hashtags(premieres).withColumn(
        "is_tracked", F.lit(True)
    )
    changelog = edits.withColumn("hashtag", F.lower("hashtag")).unionByName(
        initial_state, True
    )
    edit_window = Window.partitionBy("movie_id", "hashtag").orderBy(
        "edited_at", "edit_id"
    )
    unbounded_window = edit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        changelog.withColumns(
            {name: agg.over(unbounded_window) for name, agg in aggregates.items()}
        )
        .withColumn("was_tracked", F.lag("is_tracked").over(edit_window))
        .filter("is_tracked IS DISTINCT FROM was_tracked")
        .withColumn("until", F.lead("edited_at").over(edit_window))
        .selectExpr(
            "movie_id",
            "hashtag",
            "is_tracked",
            "edited_at AS since",
            "until",
            *aggregates,
        )
    )


def get_tracking_periods(premieres: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the periods from ``build_tracking_history`` in which the hashtag is tracked."""
    return (
        build_tracking_history(premieres, edits).filter("is_tracked").drop("is_tracked")
    )


def join_tracking_periods(post_hashtags: DataFrame, periods: DataFrame) -> DataFrame:
    """Join (post, hashtag) rows to the hashtag's tracking periods that contain ``created_at``."""
    return (
        skew_safe_join(post_hashtags, checkpoint_with_size(periods), ["hashtag"])
        .filter(
            "(since IS NULL OR since <= created_at) AND (until IS NULL OR created_at < until)"
        )
        .drop("since", "until")
    )


def find_point_in_time_mentions(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Like ``find_mentions``, but use the hashtags tracked when each post was created."""
    mentions = join_tracking_periods(
        explode_hashtags(posts.filter("created_at IS NOT NULL")), periods
    )
    return mentions.select("movie_id", *posts.columns).dropDuplicates(list(MENTION_KEY))


def suggest_hashtags(
    posts: DataFrame, tracked_hashtags: SizedDataFrame, top_n: int = 5
) -> DataFrame:
    """Return each movie's ``top_n`` untracked hashtags, ranked by co-occurrence count.

    A hashtag qualifies only if more than half of its posts mention the movie.
    """
    by_post = (
        skew_safe_join(
            explode_hashtags(posts.select("post_id", "text")),
            tracked_hashtags,
            ["hashtag"],
            "left",
        )
        .groupBy("post_id")
        .agg(
            F.collect_set("movie_id").alias("movies"),
            F.expr("collect_set(if(movie_id IS NULL, hashtag, NULL)) AS untracked"),
        )
    )
    # Append a null movie to every post to get each hashtag's total in the same aggregation.
    cooccurrences = (
        by_post.selectExpr("movies", "explode(untracked) AS hashtag")
        .selectExpr("hashtag", "explode(array_append(movies, NULL)) AS movie_id")
        .groupBy("hashtag", "movie_id")
        .agg(F.count("*").alias("n_together"))
        .withColumn("n_total", F.max("n_together").over(Window.partitionBy("hashtag")))
        .filter("movie_id IS NOT NULL AND 2 * n_together > n_total")
    )
    ranked = top_places(
        cooccurrences, ["movie_id"], [F.desc("n_together"), "hashtag"], top_n
    )
    return ranked.select("movie_id", "place", "hashtag", "n_together", "n_total")


def _explode_premiere_hashtags(premieres: DataFrame) -> DataFrame:
    exploded = premieres.select(
        "movie_id", F.explode(F.array_compact("hashtags")).alias("hashtag")
    )
    return exploded.withColumn("hashtag", F.lower("hashtag")).distinct()
