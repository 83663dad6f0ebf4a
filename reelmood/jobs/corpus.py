"""Jobs that produce and maintain the review corpus."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.jobs.deliveries import iter_pending_batches
from reelmood.operators.corpus import (
    newest_page_versions,
    to_page_versions,
    assign_page_positions,
)
from reelmood.operators.crawl import Crawl
from reelmood.plans.overlap import run_concurrently
from reelmood.sources.corpus_files import (
    Corpus,
    read_lines,
    format_run_file_name,
    write_reviews,
)
from reelmood.sources.corpus_format import (
    ValidationResult,
    parse_examples,
    parse_reviews,
)
from reelmood.sources.folders import Folder
from reelmood.sources.versioned import VersionedTable

MISSING_PAGES = "_missing_pages"


def build_corpus(
    listing_pages: DataFrame,
    review_pages: DataFrame,
    output_dir: str,
    run_time: datetime,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> str:
    """Build a corpus file named after ``run_time`` from crawled pages and return its path.

    Pages that are reachable in the crawl but have no usable fetch are written to the table
    ``_missing_pages/<run name>``. The corpus is published last, and only once it is complete.
    """
    crawl = Crawl.retrace(listing_pages, review_pages, layout)
    output = Folder(review_pages.sparkSession, output_dir)
    reviews, _ = run_concurrently(
        output.spark,
        crawl.corpus,
        lambda: output.write_table(
            f"{MISSING_PAGES}/{format_run_file_name(run_time)}", crawl.backlog()
        ),
    )
    return write_reviews(reviews, output_dir, run_time)


def write_backlog(
    listing_pages: DataFrame,
    review_pages: DataFrame,
    output_dir: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write pending pages to the ``backlog`` table and their URLs to ``work_list`` as text."""
    output = Folder(review_pages.sparkSession, output_dir)
    crawl = Crawl.retrace(listing_pages, review_pages, layout)
    backlog = output.write_table("backlog", crawl.backlog())
    output.write_lines("work_list", backlog.select("url"))
    return backlog


def load_corpus(spark: SparkSession, corpus_dir: str, output_dir: str) -> DataFrame:
    """Load corpus files into the typed table ``reviews``; invalid lines go to ``quarantine``."""
    return _write_parsed(
        parse_reviews(read_lines(spark, corpus_dir)), output_dir, "reviews"
    )


def ingest_examples(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse corpus lines into training ``examples``; rejected lines go to ``quarantine``."""
    return _write_parsed(parse_examples(lines), output_dir, "examples")


def merge_runs(
    corpus: Corpus | DataFrame,
    table_dir: str,
    n_deliveries: int = 1,
    keep_versions: int | None = None,
) -> None:
    """Upsert unprocessed corpus files into the table of latest reviews per page."""
    table = VersionedTable(
        Corpus.of(corpus).files.sparkSession, table_dir, keep_versions
    )
    for batch in iter_pending_batches(corpus, table_dir, n_deliveries):
        reviews = batch.accept(parse_reviews(batch.lines))
        table.merge(
            to_page_versions(reviews), newest_page_versions, delivery=batch.number
        )


def read_merged_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the reviews written by ``merge_runs``."""
    return assign_page_positions(
        VersionedTable(spark, table_dir).read(newest_page_versions)
    )


def _write_parsed(parsed: ValidationResult, output_dir: str, name: str) -> DataFrame:
    valid_df = parsed.accepted.drop("raw_line")
    output = Folder(valid_df.sparkSession, output_dir)
    parsed.keeping(*valid_df.columns).write(output, name, "quarantine", "parquet")
    return output.spark.read.schema(valid_df.schema).parquet(output.path_of(name))
