"""Select the movies to crawl."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.markup import DEFAULT_LAYOUT, FIRST_PAGE, SiteLayout


@dataclass(frozen=True)
class TitleSearch:
    """A slice of the qualifying titles, ordered by rating and then by id."""

    search_no: int
    best_first: bool
    first_place: int = 1
    size: int = 50


# Recent feature films with many votes, excluding extreme ratings. Taking high-, low- and mid-rated
# slices gives a corpus with reviews of every class.
TITLE_FILTER_SQL = (
    "title_type = 'feature' AND release_year >= 2000 AND num_votes >= 10000 "
    "AND user_rating BETWEEN 2.0 AND 8.0"
)
TITLE_SEARCHES = (
    TitleSearch(1, best_first=True),
    TitleSearch(2, best_first=False),
    TitleSearch(3, best_first=True, first_place=2000),
)


def select_titles(
    catalog: DataFrame,
    searches: Sequence[TitleSearch] = TITLE_SEARCHES,
    title_filter: Column | str = TITLE_FILTER_SQL,
) -> DataFrame:
    """Return one row per search and rank (``place``).

    A slice is partial or empty if too few titles match the filter.
    """
    titles = catalog.filter(title_filter).select("movie_id", "user_rating")
    return reduce(DataFrame.union, (_slice(titles, search) for search in searches))


def build_seed_urls(
    movies: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the offset and URL of each distinct movie's first review page."""
    pages = movies.select("movie_id", F.lit(FIRST_PAGE).alias("page_offset")).distinct()
    return pages.withColumn("url", layout.url("movie_id", "page_offset"))


def _slice(titles: DataFrame, search: TitleSearch) -> DataFrame:
    sort_keys = [
        F.desc("user_rating") if search.best_first else F.asc("user_rating"),
        "movie_id",
    ]
    # Each task keeps only its top N rows, and the limit bounds the unpartitioned window's input.
    top_titles = titles.orderBy(*sort_keys).limit(search.first_place + search.size - 1)
    ranked = top_titles.select(
        F.lit(search.search_no).alias("search_no"),
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "*",
    )
    return ranked.filter(F.col("place") >= search.first_place)
