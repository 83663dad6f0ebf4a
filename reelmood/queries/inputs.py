"""Table readers and the default model, shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.model.bayes import fit
from reelmood.model.classifier import Classifier
from reelmood.sources.tables import read_repartitioned, read_table


def train_title_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the default model on raw term counts of all review titles, with unrated as a class."""
    return fit(read_table(spark, data_dir, "reviews"), "title")


def read_reviews_with_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews, repartitioned for processing their long body text."""
    return read_repartitioned(spark, data_dir, "reviews", "review_id")


def read_crawled_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored crawl as ``(listing_pages, review_pages)``."""
    review_pages = read_repartitioned(spark, data_dir, "review_pages", "fetch_id")
    return read_table(spark, data_dir, "listing_pages"), review_pages


def read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the social posts without deduplicating redelivered records."""
    return read_repartitioned(spark, data_dir, "posts", "post_id")
