"""Extract movie ids, pagination links and reviews from the review site's HTML."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.ratings import NO_RATING

FIRST_PAGE = 0


def _pattern_until_tag(tag: str) -> str:
    """Build a regex that matches all text before the next occurrence of ``tag``.

    It never backtracks, which avoids retrying at every later tag if the page's markup has changed.
    """
    return f"[^<]*+(?:(?!{tag})<[^<]*+)*+"


def _substring_after(tag: str, text: Column) -> Column:
    return F.substr(text, F.instr(text, tag) + len(tag))


@dataclass(frozen=True)
class SiteLayout:
    """Case-sensitive regex patterns and the URL template for a review site."""

    movie_link: str = r'<a href="/title/([^/]+)/">[^<]+</a>'
    pager_link: str = r'<a title="\d+" href="reviews\?start=(\d+)">\[\d+\]</a>'
    # After an <hr> with attributes, the first <div> is the review header and the next <p> its body.
    review_start: str = r"<hr[^>]+>"
    header_tags: tuple[str, str] = ("<div>", "</div>")
    body_tags: tuple[str, str] = ("<p>", "</p>")
    heading: str = r"<h2>([^<]+)</h2>"
    stars: str = r'<img[^\n]*?alt="(\d+)/10"'
    page_url: str = "http://films.example/title/#id/reviews?start=#offset"

    @property
    def review_block(self) -> str:
        """Regex for one review, capturing from inside the header to the end of the body."""
        to_header, header, to_body, _ = (
            _pattern_until_tag(tag) + tag
            for tag in map(re.escape, self.header_tags + self.body_tags)
        )
        body_end = re.escape(self.body_tags[1])
        return f"{self.review_start}{to_header}({header}{to_body}{_pattern_until_tag(body_end)}){body_end}"

    def movie_ids(self, html: Column | str) -> Column:
        """Extract linked movie ids from a listing page, preserving order and duplicates."""
        return F.regexp_extract_all(html, F.lit(self.movie_link), 1)

    def page_offsets(self, html: Column | str) -> Column:
        """Extract pagination offsets in page order, dropping any that overflow a 32-bit int."""
        offsets = F.regexp_extract_all(html, F.lit(self.pager_link), 1)
        return F.array_compact(offsets.try_cast("array<int>"))

    def headers(self, html: Column | str) -> Column:
        """Extract a page's review headers, which contain the title and star rating."""
        return F.transform(self._reviews(html), self._header)

    def blocks(self, html: Column | str) -> Column:
        """Extract a page's reviews as an array of ``(header, raw_body)`` in one regex pass."""

        def split_review(review: Column) -> Column:
            body = _substring_after(
                self.body_tags[0], _substring_after(self.header_tags[1], review)
            )
            return F.struct(
                self._header(review).alias("header"), body.alias("raw_body")
            )

        return F.transform(self._reviews(html), split_review)

    def block_count(self, html: Column | str) -> Column:
        """Count the reviews on a page."""
        return F.regexp_count(html, F.lit(self.review_block))

    def title(self, header: Column | str) -> Column:
        """Return the first plain-text heading in a review header, or an empty string if missing."""
        return F.regexp_extract(header, self.heading, 1)

    def rating(self, header: Column | str) -> Column:
        """Return the star rating in a review header, or ``NO_RATING`` if missing."""
        return F.coalesce(
            F.regexp_extract(header, self.stars, 1).try_cast("int"), F.lit(NO_RATING)
        )

    def url(self, movie_id: Column | str, page_offset: Column | str) -> Column:
        """Build the URL of a review page."""
        movie_url = F.replace(F.lit(self.page_url), F.lit("#id"), movie_id)
        return F.replace(
            movie_url, F.lit("#offset"), F.format_string("%d", page_offset)
        )

    def _reviews(self, html: Column | str) -> Column:
        return F.regexp_extract_all(html, F.lit(self.review_block), 1)

    def _header(self, review: Column) -> Column:
        return F.substring_index(review, self.header_tags[1], 1)


DEFAULT_LAYOUT = SiteLayout()
