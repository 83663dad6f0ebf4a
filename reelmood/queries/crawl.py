"""Queries on the catalogue and on stored web pages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.html import clean_html
from reelmood.jobs.corpus import build_corpus, write_backlog
from reelmood.operators import catalog, pages
from reelmood.operators.crawl import Crawl
from reelmood.plans.lineage import new_scratch_path
from reelmood.queries.inputs import read_crawled_pages
from reelmood.sources.corpus_files import read_run
from reelmood.sources.tables import read_repartitioned, read_table


def select_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the high-, low- and mid-rated movies to crawl from the catalogue."""
    return catalog.select_titles(read_table(spark, data_dir, "title_catalog"))


def review_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed URLs for a new crawl: the first review page of each selected movie."""
    return catalog.build_seed_urls(select_titles(spark, data_dir))


def extract_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the movie ids linked from each stored search result page, in page order."""
    return pages.extract_movie_links(read_table(spark, data_dir, "listing_pages"))


def extract_page_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pagination links from every stored fetch of a review page."""
    return pages.extract_pagination_links(read_table(spark, data_dir, "review_pages"))


def extract_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's raw title, raw body, rating and label from each page's latest fetch."""
    return pages.parse_review_blocks(read_table(spark, data_dir, "review_pages"))


def clean_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each web page to one line of plain text using the corpus cleaning rules."""
    web_pages = read_repartitioned(spark, data_dir, "pages", "page_id")
    return web_pages.select("page_id", clean_html("html").alias("clean_text"))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of failed fetches and pages where extraction patterns did not match."""
    return pages.compute_extraction_metrics(read_table(spark, data_dir, "review_pages"))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages reachable by pagination from each listed movie's first page, in crawl order."""
    return Crawl.retrace(*read_crawled_pages(spark, data_dir)).visits


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the backlog of URLs that an interrupted crawl still has to fetch."""
    return write_backlog(
        *read_crawled_pages(spark, data_dir), new_scratch_path(spark, "backlog")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's crawl coverage and how many stored reviews are missing from the corpus."""
    return Crawl.retrace(*read_crawled_pages(spark, data_dir)).coverage()


def build_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored crawl as a cleaned, labelled, numbered corpus file and read it back.

    Reviews whose URL the file format cannot represent are read from quarantine, so no id is missing.
    """
    output_dir = new_scratch_path(spark, "corpus")
    now = datetime.now(timezone.utc)
    build_corpus(*read_crawled_pages(spark, data_dir), output_dir, now)
    return read_run(spark, output_dir, now)
