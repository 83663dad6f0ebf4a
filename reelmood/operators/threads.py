"""Attribution of replies to the movies mentioned in their threads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.ratings import balance
from reelmood.model.classifier import Classifier
from reelmood.operators.mentions import find_mentions
from reelmood.operators.reception import net
from reelmood.plans.lineage import materialize_with, materialize_to_table
from reelmood.plans.lookup import (
    SizedDataFrame,
    skew_safe_join,
    checkpoint_with_size,
    estimated_bytes_sql,
)

# Spark's size estimate for a checkpoint squares with each self-join. After this many iterations the
# number itself would slow down query planning, so the pointers are written to a table first.
_PASSES_ON_ESTIMATES = 8


def find_nearest_anchors(posts: DataFrame, anchors: SizedDataFrame) -> DataFrame:
    """Find each reply's nearest ancestor in ``anchors``, as ``post_id``, ``ancestor``, ``hops``.

    Replies that are anchors themselves, or whose thread ends or cycles before reaching one, are
    excluded. Uses pointer jumping: each iteration points every unresolved reply at its ancestor's
    ancestor, doubling the distance covered, so the iteration count is logarithmic in thread depth.
    """
    replies = skew_safe_join(
        posts.filter("reply_to IS NOT NULL"), anchors, ["post_id"], "anti"
    )
    parents = replies.selectExpr("post_id", "reply_to AS ancestor").distinct()
    anchor_lookup = anchors.rows.selectExpr(
        "post_id AS ancestor", "true AS found"
    ).distinct()
    pointers = skew_safe_join(
        parents, anchors.derive(anchor_lookup), ["ancestor"], "left"
    ).selectExpr("post_id", "ancestor", "1L AS hops", "found IS TRUE AS found")
    resolved = []
    while True:
        pointers, metrics = materialize_with(
            (
                pointers
                if len(resolved) < _PASSES_ON_ESTIMATES
                else materialize_to_table(pointers)
            ),
            n_rows="count(*)",
            n_bytes=estimated_bytes_sql(pointers),
            n_found="count_if(found)",
        )
        resolved.append(pointers.filter("found"))
        # While any unresolved reply can still reach an anchor, each iteration resolves at least one.
        if metrics["n_found"] in (0, metrics["n_rows"]):
            return reduce(DataFrame.union, resolved).drop("found")
        unresolved = SizedDataFrame(
            pointers.filter("NOT found"), metrics["n_rows"], metrics["n_bytes"]
        )
        pointers = _jump_pointers(
            unresolved, reduce(DataFrame.union, resolved, unresolved.rows)
        )


def aggregate_thread_reception(
    posts: DataFrame, tracked_movies: SizedDataFrame, model: Classifier
) -> DataFrame:
    """Aggregate the direct mentions and attributed replies for each mentioned movie.

    A post that mentions no movie inherits all movies from its nearest ancestor with a mention.
    Its sentiment is classified from its own text.
    """
    mentions = checkpoint_with_size(
        find_mentions(posts.select("post_id", "text"), tracked_movies).drop("text")
    )
    nearest_anchors = find_nearest_anchors(
        posts.select("post_id", "reply_to"), mentions
    )
    replies = posts.filter("reply_to IS NOT NULL").select("post_id", "text")
    classified = model.annotate(
        replies.dropDuplicates(["post_id"]).join(nearest_anchors, "post_id"), "text"
    )
    ancestor_movies = mentions.derive(
        mentions.rows.selectExpr("post_id AS ancestor", "movie_id")
    )
    inherited = skew_safe_join(classified, ancestor_movies, ["ancestor"]).select(
        "movie_id", "hops", "prediction"
    )
    return (
        inherited.unionByName(
            mentions.rows.select("movie_id"), allowMissingColumns=True
        )
        .groupBy("movie_id")
        .agg(
            F.count_if(F.isnull("hops")).alias("n_direct"),
            F.count("hops").alias("n_inherited"),
            net(balance("prediction"), F.count("hops")).alias("inherited_net"),
            F.max("hops").cast("int").alias("max_hops"),
        )
    )


def _jump_pointers(unresolved: SizedDataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved reply to its ancestor's pointer, dropping it if there is none."""
    ancestor_ids = unresolved.rows.selectExpr("ancestor AS post_id").distinct()
    ancestor_pointers = skew_safe_join(
        pointers, unresolved.derive(ancestor_ids), ["post_id"], "semi"
    ).selectExpr("post_id AS ancestor", "(ancestor, hops, found) AS above")
    return skew_safe_join(
        unresolved.rows, unresolved.derive(ancestor_pointers), ["ancestor"]
    ).selectExpr(
        "post_id", "above.ancestor", "hops + above.hops AS hops", "above.found"
    )
