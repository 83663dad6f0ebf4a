"""Incrementally update a review table as the crawler writes pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.operators.pages import (
    PAGE_KEY,
    has_html,
    newest_per_page,
    extract_reviews_by_page,
)
from reelmood.streaming.runner import StreamJob


class PageUpsert(StreamJob):
    """Upserts each page's cleaned reviews into the ``pages`` table and logs ``failed_fetches``.

    The table has one row per page, including pages with no reviews. Each row records its source
    fetch, so a late-arriving older fetch has no effect and the stream can remain stateless.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, layout: SiteLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, output_dir)
        self.layout = layout

    def process(self, batch: DataFrame, batch_id: int) -> None:
        failed_df = batch.filter(~has_html()).drop("html")
        self.append_files("failed_fetches", failed_df.write.format("parquet"), batch_id)
        self.upsert(
            "pages",
            extract_reviews_by_page(batch, self.layout),
            newest_per_page,
            batch_id,
        )

    def result(self) -> DataFrame:
        pages = self.table("pages").read(newest_per_page)
        reviews = pages.select(*PAGE_KEY, "fetch_id", F.inline("reviews"))
        return reviews.select(
            *PAGE_KEY, "pos", "fetch_id", "rating", "label", "title", "body"
        )

    def failed_fetches(self) -> DataFrame:
        return self.spark.read.parquet(self.output.path_of("failed_fetches")).drop(
            "batch"
        )
