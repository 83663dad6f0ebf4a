"""Extract movie links, pagination links and reviews from stored web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.functions.html import clean_html
from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.functions.ratings import NO_RATING, rating_class

PAGE_KEY = ("movie_id", "page_offset")


def has_html() -> Column:
    """Return a predicate for successful fetches, meaning those with non-empty HTML."""
    return F.expr("html IS NOT NULL AND html != ''")


def newest_per_page(fetches: DataFrame) -> DataFrame:
    """Return each page's latest row by ``fetched_at``, breaking ties by highest ``fetch_id``."""
    payload = F.struct(
        *(column for column in fetches.columns if column not in PAGE_KEY)
    )
    latest = F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("newest")
    return fetches.groupBy(*PAGE_KEY).agg(latest).select(*PAGE_KEY, "newest.*")


def get_latest_pages(review_pages: DataFrame, **projections: Column) -> DataFrame:
    """Return the latest successful fetch of each page that has one.

    The named ``projections`` are evaluated before the aggregation to avoid shuffling the raw HTML.
    """
    aliased = (expr.alias(name) for name, expr in projections.items())
    fetches = review_pages.filter(has_html()).select(
        *PAGE_KEY, "fetched_at", "fetch_id", *aliased
    )
    return newest_per_page(fetches)


def extract_movie_links(
    listing_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per movie link on each listing page, with its position ``pos``."""
    links = F.posexplode(layout.movie_ids("html")).alias("pos", "movie_id")
    return listing_pages.select("listing_id", "search_no", links).select(
        "listing_id", "pos", "search_no", "movie_id"
    )


def extract_pagination_links(
    review_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per pagination link in each fetch: the edges of each movie's page graph."""
    links = F.posexplode(layout.page_offsets("html")).alias("pos", "next_offset")
    return review_pages.select("fetch_id", *PAGE_KEY, links).select(
        "fetch_id", "pos", *PAGE_KEY, "next_offset"
    )


def explode_review_blocks(
    pages: DataFrame, blocks: Column, layout: SiteLayout
) -> DataFrame:
    """Explode blocks, adding ``pos``, ``raw_title``, ``raw_body``, ``rating`` and ``label``."""
    exploded = pages.select("*", F.posexplode(blocks).alias("pos", "block"))
    return exploded.select(
        *pages.columns,
        "pos",
        layout.title("block.header").alias("raw_title"),
        "block.raw_body",
        layout.rating("block.header").alias("rating"),
    ).withColumn("label", rating_class("rating"))


def parse_review_blocks(
    review_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse reviews from each page's latest successful fetch, without trimming or decoding them."""
    pages = get_latest_pages(review_pages, blocks=layout.blocks("html")).select(
        *PAGE_KEY, "blocks"
    )
    return explode_review_blocks(pages, F.col("blocks"), layout).drop("blocks")


def clean_review_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``raw_title`` and ``raw_body`` with plain-text ``title`` and ``body`` columns."""
    cleaned = {"title": clean_html("raw_title"), "body": clean_html("raw_body")}
    return blocks.withColumns(cleaned).drop("raw_title", "raw_body")


def extract_reviews_by_page(
    review_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``get_latest_pages`` with a possibly empty array of cleaned ``reviews`` per page."""

    def parse_review(block: Column, pos: Column) -> Column:
        rating = layout.rating(block["header"])
        return F.struct(
            pos.alias("pos"),
            rating.alias("rating"),
            rating_class(rating).alias("label"),
            clean_html(layout.title(block["header"])).alias("title"),
            clean_html(block["raw_body"]).alias("body"),
        )

    pages = get_latest_pages(review_pages, blocks=layout.blocks("html"))
    return pages.withColumn("reviews", F.transform("blocks", parse_review)).drop(
        "blocks"
    )


def compute_extraction_metrics(
    review_pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count failed fetches and missing blocks, titles and ratings per UTC fetch day."""
    blocks = review_pages.select(
        utc_day("fetched_at").alias("fetch_day"), has_html().alias("succeeded"), "html"
    ).select("*", F.posexplode_outer(layout.headers("html")).alias("pos", "header"))
    return blocks.groupBy("fetch_day").agg(
        F.expr("count_if(coalesce(pos, 0) = 0) AS n_fetches"),
        F.expr("count_if(NOT succeeded) AS n_failed"),
        F.expr("count_if(succeeded AND pos IS NULL) AS n_without_blocks"),
        F.count("pos").alias("n_blocks"),
        F.count_if(layout.title("header") == "").alias("n_untitled"),
        F.count_if(F.isnotnull("pos") & (layout.rating("header") == NO_RATING)).alias(
            "n_unrated"
        ),
    )
