"""Maintain the review corpus: assign ids, merge runs and check data quality before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.ratings import (
    BAD,
    GOOD,
    MODERATE,
    NO_RATING,
    count_class,
    rating_class,
)
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.plans.numbering import number_rows, add_group_row_number
from reelmood.sources.corpus_format import validate_lines


def assign_review_ids(reviews: DataFrame) -> DataFrame:
    """Assign global sequential ids from 0 by file name and line, as source ids restart per file."""
    lines = reviews.selectExpr("file_name", "line_no", "review_id AS old_review_id")
    return number_rows(lines, ["file_name", "line_no"], "review_id").rows


def to_page_versions(reviews: DataFrame) -> DataFrame:
    """Convert parsed lines to the input schema of ``newest_page_versions``."""
    digest = F.unhex(F.sha2("raw_line", 256))
    return reviews.withColumn("line_digest", digest).drop("raw_line", "review_id")


def newest_page_versions(versions: DataFrame) -> DataFrame:
    """Return each URL's lines from the latest file containing it, deduplicated by first occurrence.

    Applying this to subsets and then to their union equals applying it once to the full dataset,
    so merging runs is order-independent and idempotent.
    """
    latest_files = checkpoint_with_size(
        versions.groupBy("url").agg(F.max("file_name").alias("file_name"))
    )
    latest_lines = skew_safe_join(versions, latest_files, ["url", "file_name"], "semi")
    dedup_columns = [column for column in versions.columns if column != "line_no"]
    return latest_lines.groupBy(*dedup_columns).agg(F.min("line_no").alias("line_no"))


def assign_page_positions(versions: DataFrame) -> DataFrame:
    """Convert merged lines to reviews with a zero-based ``pos`` within each URL."""
    numbered = add_group_row_number(
        versions.drop("line_digest"), ["url"], ["line_no"], "pos"
    )
    return numbered.selectExpr(
        "url",
        "int(pos) AS pos",
        "file_name",
        "movie_id",
        "rating",
        "label",
        "title",
        "body",
    )


def build_file_quality_report(lines: DataFrame) -> DataFrame:
    """Count invalid lines, duplicate ids, wrong labels and titles containing ``;`` per file."""
    is_valid = F.isnull("problem")
    valid_id = F.when(is_valid, F.col("review_id"))
    issue_counts = {
        "n_invalid": F.count("problem"),
        "n_repeated_ids": F.count_if(is_valid) - F.count_distinct(valid_id),
        "n_wrong_label": F.count_if(
            is_valid & (F.col("label") != rating_class("rating"))
        ),
        "n_cut_titles": F.count_if(is_valid & F.col("title").contains(";")),
    }
    report = (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(count.alias(name) for name, count in issue_counts.items()),
        )
    )
    return report.withColumn("is_clean", F.greatest(*issue_counts) == 0)


def audit_rating_labels(reviews: DataFrame) -> DataFrame:
    """Count reviews by rating and stored label, and flag whether the label matches the rating."""
    counts = reviews.groupBy("rating", "label").agg(F.count("*").alias("n_reviews"))
    expected_label = rating_class("rating")
    return counts.select(
        "rating",
        "label",
        expected_label.alias("rating_class"),
        (F.col("label") == expected_label).alias("agrees"),
        "n_reviews",
        (F.col("n_reviews") / reviews.count()).alias("corpus_share"),
    )


def class_distribution_by_search(
    movie_links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the class distribution of reviews for the movies in each title search."""
    by_movie = reviews.groupBy("movie_id", "label").agg(F.count("*").alias("n_reviews"))
    class_counts = (
        by_movie.join(
            movie_links.select("movie_id", "search_no").distinct(), "movie_id"
        )
        .groupBy("search_no", "label")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.count("*").alias("n_movies"))
    )
    search_total = F.sum("n_reviews").over(Window.partitionBy("search_no"))
    return class_counts.withColumn("search_share", F.col("n_reviews") / search_total)


def summarize_movie_reviews(
    classified_reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate ratings and predictions per movie and join them to its catalog entry."""
    stars = F.nullif("rating", F.lit(NO_RATING))
    totals = classified_reviews.groupBy("movie_id").agg(
        F.count("*").alias("n_reviews"),
        F.count(stars).alias("n_rated"),
        F.avg(stars).alias("mean_rating"),
        count_class("prediction", BAD).alias("n_predicted_bad"),
        count_class("prediction", MODERATE).alias("n_predicted_moderate"),
        count_class("prediction", GOOD).alias("n_predicted_good"),
    )
    movies = catalog.select("movie_id", "movie_name", "user_rating")
    return totals.join(movies, "movie_id", "left").select(
        *movies.columns, *totals.columns[1:]
    )
