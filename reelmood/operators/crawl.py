"""Build the review corpus from a stored crawl and report its missing and orphaned pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.operators.pages import (
    PAGE_KEY,
    clean_review_blocks,
    get_latest_pages,
    extract_movie_links,
    explode_review_blocks,
)
from reelmood.operators.pagination import LARGEST_WALK_IN_A_TASK, traverse_pages
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import SizedDataFrame, skew_safe_join, checkpoint_with_size
from reelmood.plans.numbering import add_exclusive_prefix_sum
from reelmood.plans.overlap import run_concurrently


@dataclass(frozen=True)
class Crawl:
    """The crawler's traversal, reconstructed from stored pages.

    ``links`` holds the movie links from the listing pages, ``pages`` indexes each page's latest
    successful fetch without its HTML, and ``visits`` holds the pages reachable from listed movies.
    """

    fetches: DataFrame
    links: SizedDataFrame
    pages: DataFrame
    visits: DataFrame
    layout: SiteLayout

    @classmethod
    def retrace(
        cls,
        listing_pages: DataFrame,
        review_pages: DataFrame,
        layout: SiteLayout = DEFAULT_LAYOUT,
        largest_in_a_task: int = LARGEST_WALK_IN_A_TASK,
    ) -> Crawl:
        page_index = get_latest_pages(
            review_pages,
            links=F.array_distinct(layout.page_offsets("html")),
            n_blocks=layout.block_count("html"),
        )
        links, pages = run_concurrently(
            review_pages.sparkSession,
            lambda: checkpoint_with_size(extract_movie_links(listing_pages, layout)),
            lambda: materialize(page_index),
        )
        visits = materialize(traverse_pages(links.rows, pages, largest_in_a_task))
        return cls(
            review_pages,
            links,
            pages.select(*PAGE_KEY, "fetch_id", "n_blocks"),
            visits,
            layout,
        )

    def corpus(self) -> DataFrame:
        """Return the cleaned, labelled reviews from visited pages, numbered from 0 in crawl order.

        A movie listed twice yields its reviews twice, although each page is parsed only once.
        Ids are computed from the page index, so the text is never sorted. Superseded and
        unreachable fetches are filtered out before cleaning.
        """
        nonempty_pages = self.visits.join(
            self.pages.filter("n_blocks > 0"), list(PAGE_KEY)
        )
        sort_keys = ["search_no", "listing_id", "pos", "visit_no"]
        visits_by_link = skew_safe_join(
            nonempty_pages, self.links, ["movie_id"]
        ).select(*sort_keys, "fetch_id", "n_blocks")
        numbered = add_exclusive_prefix_sum(
            visits_by_link, sort_keys, F.col("n_blocks"), "first_id"
        )
        id_offsets = checkpoint_with_size(numbered.select("fetch_id", "first_id"))
        fetches = self.fetches.select("fetch_id", "movie_id", "url", "html")
        reachable_fetches = skew_safe_join(fetches, id_offsets, ["fetch_id"], "semi")
        blocks = explode_review_blocks(
            reachable_fetches, self.layout.blocks("html"), self.layout
        )
        cleaned = checkpoint_with_size(clean_review_blocks(blocks.drop("html")))
        return skew_safe_join(id_offsets.rows, cleaned, ["fetch_id"]).selectExpr(
            "first_id + pos AS review_id",
            "movie_id",
            "url",
            "rating",
            "label",
            "title",
            "body",
        )

    def backlog(self) -> DataFrame:
        """Return reachable pages that were never fetched successfully, with failure counts."""
        attempts = self.fetches.groupBy(*PAGE_KEY).agg(
            F.count("*").alias("n_failed"), F.max("fetched_at").alias("last_tried_at")
        )
        missing = self.visits.filter("NOT is_stored").join(
            attempts, list(PAGE_KEY), "left"
        )
        return missing.select(
            *PAGE_KEY,
            self.layout.url(*PAGE_KEY).alias("url"),
            F.zeroifnull("n_failed").alias("n_failed"),
            "last_tried_at",
        )

    def coverage(self) -> DataFrame:
        """Count the reached, missing and orphaned pages of each listed or fetched movie."""
        pages = self.visits.join(self.pages, list(PAGE_KEY), "full").selectExpr(
            "movie_id",
            "CASE is_stored WHEN true THEN 'reached' WHEN false THEN 'missing' "
            "ELSE 'orphaned' END AS kind",
            "n_blocks",
        )
        links = self.links.rows.selectExpr(
            "movie_id", "'link' AS kind", "0 AS n_blocks"
        )
        fetches = self.fetches.selectExpr(
            "movie_id", "'fetch' AS kind", "0 AS n_blocks"
        )
        return (
            pages.union(links)
            .union(fetches)
            .groupBy("movie_id")
            .agg(
                F.expr("count_if(kind = 'link') AS times_listed"),
                F.expr("count_if(kind = 'reached') AS n_reached"),
                F.expr("count_if(kind = 'missing') AS n_missing"),
                F.expr("count_if(kind = 'orphaned') AS n_orphaned"),
                F.expr("sum(if(kind = 'reached', n_blocks, 0)) AS n_reviews"),
                F.expr("sum(if(kind = 'orphaned', n_blocks, 0)) AS n_orphaned_reviews"),
            )
        )
