"""Movie reception reports, computed from mentions with a ``prediction`` column.

*Net* sentiment is the fraction of good posts minus the fraction of bad ones, from -1 to 1. Every
report pre-aggregates the mentions, so that a heavily mentioned movie cannot overload a task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.functions.ratings import (
    BAD,
    GOOD,
    MODERATE,
    UNRATED,
    balance,
    count_class,
)

_DAYS_PER_WEEK = 7
_FRIDAY = 4


def net(
    balance_col: Column | str = "balance", n_posts: Column | str = "n_posts"
) -> Column:
    """Return the net sentiment from aggregated counts, or null if there are no posts."""
    return F.try_divide(balance_col, n_posts)


def totals(mentions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the additive ``n_posts`` and ``balance`` (good minus bad) by movie and ``keys``."""
    return mentions.groupBy("movie_id", *keys).agg(
        F.count("*").alias("n_posts"), balance("prediction").alias("balance")
    )


def class_counts(label_col: str) -> list[Column]:
    """Return the aggregate expressions ``n_bad``, ``n_moderate`` and ``n_good``."""
    labels_by_alias = {"n_bad": BAD, "n_moderate": MODERATE, "n_good": GOOD}
    return [
        count_class(label_col, label).alias(alias)
        for alias, label in labels_by_alias.items()
    ]


def aggregate_overall_reception(mentions: DataFrame) -> DataFrame:
    """Return ``n_posts`` and ``net`` for each mentioned movie."""
    return totals(mentions).select("movie_id", "n_posts", net().alias("net"))


def aggregate_daily_totals(mentions: DataFrame) -> DataFrame:
    """Compute ``totals`` by ``post_day``, the UTC creation date. Undated posts are excluded."""
    return totals(
        mentions.filter("created_at IS NOT NULL"),
        utc_day("created_at").alias("post_day"),
    )


def daily_trend(mentions: DataFrame) -> DataFrame:
    """Return daily and rolling seven-calendar-day metrics for each day a movie is mentioned."""
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("post_day"))
    week_window = movie_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    posts_in_week = F.sum("n_posts").over(week_window)
    return aggregate_daily_totals(mentions).select(
        "movie_id",
        "post_day",
        "n_posts",
        net().alias("net"),
        posts_in_week.alias("n_posts_week"),
        net(F.sum("balance").over(week_window), posts_in_week).alias("net_week"),
    )


def swings(
    daily_totals: DataFrame, min_posts: int = 5, min_change: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find large day-over-day net sentiment changes in the output of ``aggregate_daily_totals``."""
    movie_window = Window.partitionBy("movie_id").orderBy("post_day")
    prev_row = F.lag(F.struct("post_day", "n_posts", "balance")).over(movie_window)
    # Cross-multiply to compare the fractions exactly, using decimals that cannot overflow.
    curr_count, curr_balance, prev_count, prev_balance = (
        F.col(name).cast("decimal(15, 0)")
        for name in ("n_posts", "balance", "before.n_posts", "before.balance")
    )
    scaled_change = F.abs(curr_balance * prev_count - prev_balance * curr_count)
    return (
        daily_totals.withColumn("before", prev_row)
        .filter("datediff(post_day, before.post_day) = 1")
        .filter(F.least(curr_count, prev_count) >= min_posts)
        .filter(
            scaled_change * min_change.denominator
            >= curr_count * prev_count * min_change.numerator
        )
        .select(
            "movie_id",
            "post_day",
            "n_posts",
            net().alias("net"),
            F.col("before.n_posts").alias("n_previous"),
            net("before.balance", "before.n_posts").alias("net_previous"),
        )
    )


def weekend_ranking(mentions: DataFrame, premieres: DataFrame) -> DataFrame:
    """Rank premieres per country and weekend by net sentiment in the week before that Friday."""
    return rank_premieres(aggregate_daily_totals(mentions), premieres)


def rank_premieres(
    daily_totals: DataFrame, premieres: DataFrame, *count_cols: str
) -> DataFrame:
    """Compute ``weekend_ranking`` from ``aggregate_daily_totals``, also summing ``count_cols``."""
    extra_aggs = (F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    weekend_premieres = (
        premieres.filter(f"weekday(premiere_date) >= {_FRIDAY}")
        .selectExpr(
            "country",
            f"date_sub(premiere_date, weekday(premiere_date) - {_FRIDAY}) AS friday",
            "movie_id",
        )
        .distinct()
    )
    weekly_totals = (
        _join_daily_totals_in_range(
            weekend_premieres, "friday", -_DAYS_PER_WEEK, -1, daily_totals
        )
        .groupBy(*weekend_premieres.columns)
        .agg(*_count_and_net_aggs(F.lit(True), "n_posts", "net"), *extra_aggs)
    )
    order_by = [F.desc_nulls_last("net"), F.desc("n_posts"), "movie_id"]
    rank = F.row_number().over(
        Window.partitionBy("country", "friday").orderBy(*order_by)
    )
    return weekly_totals.withColumn("place", rank)


def compare_pre_post_premiere(mentions: DataFrame, premieres: DataFrame) -> DataFrame:
    """Compare the week before each movie's first premiere with the week starting on that date."""
    first_premieres = (
        premieres.filter("premiere_date IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.min("premiere_date").alias("first_premiere"))
    )
    is_before = F.expr("post_day < first_premiere")
    return (
        _join_daily_totals_in_range(
            first_premieres,
            "first_premiere",
            -_DAYS_PER_WEEK,
            _DAYS_PER_WEEK - 1,
            aggregate_daily_totals(mentions),
        )
        .groupBy(*first_premieres.columns)
        .agg(
            *_count_and_net_aggs(is_before, "n_before", "net_before"),
            *_count_and_net_aggs(~is_before, "n_after", "net_after"),
        )
        .selectExpr("*", "net_after - net_before AS net_change")
    )


def compare_posts_to_reviews(
    mentions: DataFrame, premieres: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each tracked movie's net sentiment in posts and rated reviews, and their ``gap``."""
    post_reception = aggregate_overall_reception(mentions).withColumnRenamed(
        "net", "post_net"
    )
    review_reception = aggregate_overall_reception(
        reviews.filter(F.col("label") != UNRATED).selectExpr(
            "movie_id", "label AS prediction"
        )
    ).toDF("movie_id", "n_reviews", "review_net")
    return (
        premieres.select("movie_id")
        .distinct()
        .join(post_reception, "movie_id", "left")
        .join(review_reception, "movie_id", "left")
        .fillna(0, ["n_posts", "n_reviews"])
        .selectExpr("*", "post_net - review_net AS gap")
    )


def aggregate_reception_by_author(mentions: DataFrame) -> DataFrame:
    """Aggregate each movie's reception using only the class of each author's latest mention."""
    votes = (
        mentions.filter("author_id IS NOT NULL")
        .groupBy("movie_id", "author_id")
        .agg(F.max_by("prediction", F.struct("created_at", "post_id")).alias("vote"))
    )
    return (
        votes.groupBy("movie_id")
        .agg(F.count("*").alias("n_authors"), *class_counts("vote"))
        .withColumn("net", net(F.expr("n_good - n_bad"), "n_authors"))
    )


def _join_daily_totals_in_range(
    events: DataFrame,
    date_col: str,
    start_offset: int,
    end_offset: int,
    daily_totals: DataFrame,
) -> DataFrame:
    """Left-join each event to its movie's totals for an inclusive day range from ``date_col``."""
    day = F.explode(
        F.array(
            *(
                F.date_add(date_col, offset)
                for offset in range(start_offset, end_offset + 1)
            )
        )
    )
    return events.withColumn("post_day", day).join(
        daily_totals, ["movie_id", "post_day"], "left"
    )


def _count_and_net_aggs(
    condition: Column, count_alias: str, net_alias: str
) -> tuple[Column, Column]:
    n_posts, total_balance = (
        F.sum(F.when(condition, F.col(name))) for name in ("n_posts", "balance")
    )
    return F.zeroifnull(n_posts).alias(count_alias), net(total_balance, n_posts).alias(
        net_alias
    )
