"""Test review extraction from HTML pages and crawl reconstruction."""

import random
import re
from collections import deque
from unittest.mock import Mock

import pytest

from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.operators import pages, pagination
from reelmood.operators.crawl import Crawl
from reelmood.operators.pagination import traverse_pages
from reelmood.queries import crawl_sql
from reelmood.queries.inputs import read_crawled_pages
from reelmood.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import at, block, frame, listing, make_pagination_html


def fetches(spark, *html_pages):
    rows = [
        (i, "m", 10 * i, f"url{i}", at(0), html) for i, html in enumerate(html_pages)
    ]
    return frame(spark, rows, SCHEMAS["review_pages"])


def make_listing_pages_df(spark, html):
    return frame(spark, [(0, 1, "url", at(0), html)], SCHEMAS["listing_pages"])


def test_extracts_only_text_links_to_title_pages(spark):
    ignored_links = (
        '<a href="/title/x/"><img src="p"></a><a href="/title/y/cast">Cast</a>'
    )
    links = pages.extract_movie_links(
        make_listing_pages_df(spark, ignored_links + listing("a", "b", "a"))
    )
    assert collect_sorted_rows(links, "pos", "movie_id") == [
        (0, "a"),
        (1, "b"),
        (2, "a"),
    ]


def test_parses_and_cleans_review_blocks(spark):
    html = (
        block("Dull &amp; long", 3, " Slow.<br>Very  slow. ")
        + block("Fine; just fine", 4, "A &quot;fair&quot; try</p><p>second paragraph")
        + block("A <i>gem</i>", 8)
        + block("No stars", None, "1 &lt; 2")
        + "<hr><div><h2>Skipped</h2></div><p>a bare rule opens no review</p>"
    )
    reviews = pages.clean_review_blocks(pages.parse_review_blocks(fetches(spark, html)))
    assert collect_sorted_rows(reviews, "pos", "title", "rating", "label", "body") == [
        (0, "Dull & long", 3, 1, "Slow.Very slow."),
        (1, "Fine; just fine", 4, 2, "A 'fair' try"),
        (2, "", 8, 3, "Text"),
        (3, "No stars", -1, 0, "1 < 2"),
    ]


def test_block_extraction_matches_reference_backtracking_regex(spark):
    reference_pattern = re.compile(
        r"<hr[^>]+>.*?<div>(.*?)</div>.*?<p>(.*?)</p>", re.DOTALL
    )
    tags = ["<hr a>", "<hr>", "<hr ", "<div>", "</div>", "<p>", "</p>", "<", "x\n"]
    rng = random.Random(0)
    html_pages = ["".join(rng.choices(tags, k=80)) for _ in range(300)]
    actual = (
        fetches(spark, *html_pages)
        .select("fetch_id", DEFAULT_LAYOUT.blocks("html"))
        .collect()
    )
    assert {fetch_id: list(map(tuple, blocks)) for fetch_id, blocks in actual} == {
        fetch_id: reference_pattern.findall(html)
        for fetch_id, html in enumerate(html_pages)
    }


def test_parses_large_pages_and_skips_unrecognized_markup(spark):
    body = "word<br>" * 100_000
    unrecognized_html = '<hr a><div>header</div><p class="new">body</p>' * 1000
    blocks = pages.parse_review_blocks(
        fetches(spark, block("Long", 5, body), unrecognized_html)
    )
    assert collect_sorted_rows(blocks, "raw_body") == [(body,)]


def test_crawl_supports_custom_site_layout(spark):
    layout = SiteLayout(
        pager_link=r"page=(\d+)", page_url="https://other.example/#id?page=#offset"
    )
    crawl = Crawl.retrace(
        make_listing_pages_df(spark, listing("m")), fetches(spark, "page=5"), layout
    )
    assert collect_sorted_rows(crawl.backlog(), "url") == [
        ("https://other.example/m?page=5",)
    ]


def test_review_ids_follow_crawl_order_including_duplicate_listings(spark):
    review_pages = fetches(
        spark,
        make_pagination_html(20, 10) + block("a", 1),
        block("c", 1),
        make_pagination_html(0) + block("b", 1),
    )
    corpus = Crawl.retrace(
        make_listing_pages_df(spark, listing("m", "m")), review_pages
    ).corpus()
    assert collect_sorted_rows(corpus, "review_id", "title") == list(
        enumerate("abcabc")
    )


def compute_reference_visits(movie_id, links):
    visits, queue, seen = [], deque([(0, 0)]), {0}
    while queue:
        page, depth = queue.popleft()
        visits.append((movie_id, page, len(visits), depth, page in links))
        for target in links.get(page, []):
            if target not in seen:
                seen.add(target)
                queue.append((target, depth + 1))
    return visits


def assert_visits_match_reference(spark, graphs, largest_in_a_task):
    rows = [
        (movie_id, *page)
        for movie_id, links in graphs.items()
        for page in links.items()
    ]
    page_links = frame(
        spark,
        [*rows, ("unlisted", 0, [1])],
        "movie_id string, page_offset int, links array<int>",
    )
    duplicated_movies = frame(
        spark, [(movie_id,) for movie_id in graphs] * 2, "movie_id string"
    )
    expected = [
        visit for graph in graphs.items() for visit in compute_reference_visits(*graph)
    ]
    assert collect_sorted_rows(
        traverse_pages(duplicated_movies, page_links, largest_in_a_task)
    ) == sorted(expected)


@pytest.mark.parametrize("largest_in_a_task", [10_000, 100, 0])
def test_single_task_and_distributed_traversals_match_reference_bfs(
    spark, largest_in_a_task
):
    rng = random.Random(1)
    graphs = {
        f"m{size}": {page: rng.choices(range(size + 3), k=4) for page in range(size)}
        for size in (0, 1, 6, 25, 60)
    }
    assert_visits_match_reference(spark, graphs, largest_in_a_task)


def test_distributed_traversal_of_long_chain_takes_few_iterations(spark, monkeypatch):
    number_rows_spy = Mock(wraps=pagination.number_rows)
    monkeypatch.setattr(pagination, "number_rows", number_rows_spy)
    neighbours = {page: [0, page + 1, page - 1, 1999] for page in range(2000)}
    assert_visits_match_reference(spark, {"m": neighbours}, largest_in_a_task=9_999)
    assert 1 < number_rows_spy.call_count <= 10


def test_distributed_traversal_of_parallel_chains_takes_few_iterations(
    spark, monkeypatch
):
    number_rows_spy = Mock(wraps=pagination.number_rows)
    monkeypatch.setattr(pagination, "number_rows", number_rows_spy)
    heads = [(2 * chain - 3) * 2**20 - 300 for chain in range(16)]
    chains = {head + i: [head + i + 1] for head in heads for i in range(500)}
    assert_visits_match_reference(
        spark, {"m": {0: heads[::-1], **chains}}, largest_in_a_task=8000
    )
    assert 1 < number_rows_spy.call_count <= 8


def test_corpus_matches_sql_with_distributed_traversal_and_no_broadcast(
    spark, awkward_dir, no_broadcasts
):
    crawl = Crawl.retrace(*read_crawled_pages(spark, awkward_dir), largest_in_a_task=0)
    assert_same_rows(
        crawl.corpus(), run_sql(crawl_sql.BUILD_REVIEW_CORPUS, awkward_dir)
    )
