"""Test report queries against hand-computed results on a small synthetic dataset."""

from datetime import date
from math import log10

import pytest
from pytest import approx

from reelmood.queries import crawl, reception, terms
from tests.compare import collect_sorted_rows
from tests.made_up import at, block, listing, make_pagination_html, write_tables

MONDAY, TUESDAY, FRIDAY, NEXT_MONDAY = (date(2024, 3, day) for day in (4, 5, 8, 11))
TABLES = {
    "title_catalog": [
        ("b", "Tied", "feature", 2000, 10_000, 8.0),
        ("a", "Tied", "feature", 2020, 50_000, 8.0),
        ("c", "Low", "feature", 2010, 10_000, 2.0),
        ("d", "Too good", "feature", 2010, 10_000, 8.1),
        ("e", "Too old", "feature", 1999, 10_000, 5.0),
        ("f", "Too obscure", "feature", 2010, 9_999, 5.0),
        ("g", "No feature", "short", 2010, 10_000, 5.0),
        ("h", "Undated", "feature", None, 10_000, 5.0),
    ],
    "listing_pages": [(1, 1, "url", at(0), listing("a", "a", "b"))],
    "review_pages": [
        (1, "a", 0, "url", at(1), make_pagination_html(10, 20) + block("Old", 5)),
        (
            2,
            "a",
            0,
            "url",
            at(25),
            make_pagination_html(10) + block("Fine", 5) + block("<i>x</i>", None),
        ),
        (3, "a", 10, "url", at(2), None),
        (4, "a", 20, "url", at(3), block("Stranded", 9)),
        (5, "c", 0, "url", at(26), "an error page"),
    ],
    "reviews": [
        (1, "a", "url", 9, 3, "Great, great  film", "space space ship"),
        (2, "a", "url", 2, 1, "awful film", "the ship"),
        (3, "a", "url", 9, 3, "great", None),
        (4, "b", "url", -1, 0, " ", "the farm"),
    ],
    "premieres": [
        (1, "a", "PL", date(2024, 3, 9), ["Alpha"]),
        (2, "b", "PL", FRIDAY, ["beta"]),
        (3, "c", "PL", date(2024, 3, 10), None),
        (4, "b", "DE", TUESDAY, []),
    ],
    "posts": [
        (1, 7, at(1), at(1), None, "en", "great #alpha #ALPHA #rocket"),
        (1, 7, at(1), at(1), None, "en", "great #alpha #ALPHA #rocket"),
        (2, 7, at(25), at(25), None, "en", "awful #alpha #beta #monday"),
        (3, 8, at(26), at(26), None, "en", "great #alpha #rocket"),
        (4, None, at(169), at(169), None, "en", "awful #alpha"),
        (5, 8, None, at(2), None, "en", "great #beta"),
        (6, 9, at(3), at(3), None, "en", "#monday #rocket"),
    ],
    "hashtag_edits": [
        (1, "a", "ALPHA", False, at(26)),
        (2, "c", "monday", True, at(4)),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)
    return lambda query: collect_sorted_rows(query(spark, data_dir))


def test_select_titles_uses_inclusive_bounds_and_breaks_ties_by_id(result):
    best_first = [(1, 1, "a", 8.0), (1, 2, "b", 8.0), (1, 3, "c", 2.0)]
    worst_first = [(2, 1, "c", 2.0), (2, 2, "a", 8.0), (2, 3, "b", 8.0)]
    assert result(crawl.select_titles) == best_first + worst_first


def test_extraction_health(result):
    assert result(crawl.extraction_health) == [
        (MONDAY, 3, 1, 0, 2, 0, 0),
        (TUESDAY, 2, 0, 1, 2, 1, 1),
    ]


def test_crawl_coverage(result):
    assert result(crawl.crawl_coverage) == [
        ("a", 2, 1, 1, 1, 2, 1),
        ("b", 1, 0, 1, 0, 0, 0),
        ("c", 0, 0, 0, 1, 0, 0),
    ]


def test_corpus_stats(result):
    assert result(terms.corpus_stats) == [(4, 0.2, 7, 1, 4, 1)]


def test_tfidf_weights(result):
    idf_one_doc, idf_two_docs = log10(4), log10(2)
    assert result(terms.tfidf_weights)[:3] == [
        (
            1,
            "",
            1,
            approx(idf_one_doc),
            approx(idf_one_doc),
            approx(0.75 * idf_one_doc),
            True,
        ),
        (
            1,
            "film",
            1,
            approx(idf_two_docs),
            approx(idf_two_docs),
            approx(0.75 * idf_two_docs),
            True,
        ),
        (
            1,
            "great",
            2,
            approx(2 * idf_two_docs),
            approx(idf_two_docs),
            approx(idf_two_docs),
            True,
        ),
    ]


def test_key_terms_exclude_terms_common_to_all_movies(result):
    assert result(terms.movie_key_terms) == [
        ("a", 1, "ship", 2, approx(2 * log10(2))),
        ("a", 2, "space", 2, approx(2 * log10(2))),
        ("b", 1, "farm", 1, approx(log10(2))),
    ]


def test_daily_trend_uses_rolling_window_of_seven_calendar_days(result):
    assert result(reception.reception_daily_trend) == [
        ("a", MONDAY, 1, 1.0, 1, 1.0),
        ("a", TUESDAY, 2, 0.0, 3, 1 / 3),
        ("a", NEXT_MONDAY, 1, -1.0, 3, -1 / 3),
        ("b", TUESDAY, 1, -1.0, 1, -1.0),
    ]


def test_movie_without_posts_ranks_last(result):
    assert result(reception.weekend_premiere_ranking) == [
        ("PL", FRIDAY, "a", 3, 1 / 3, 1),
        ("PL", FRIDAY, "b", 1, -1.0, 2),
        ("PL", FRIDAY, "c", 0, None, 3),
    ]


def test_first_premiere_date_is_included_in_after_period(result):
    assert result(reception.reception_around_premiere) == [
        ("a", date(2024, 3, 9), 3, 1 / 3, 1, -1.0, approx(-4 / 3)),
        ("b", TUESDAY, 0, None, 1, -1.0, None),
        ("c", date(2024, 3, 10), 0, None, 0, None, None),
    ]


def test_posts_versus_rated_reviews(result):
    assert result(reception.posts_versus_reviews) == [
        ("a", 4, 0.0, 3, 1 / 3, -1 / 3),
        ("b", 2, 0.0, 0, None, None),
        ("c", 0, None, 0, None, None),
    ]


def test_reception_uses_latest_post_per_author(result):
    assert result(reception.reception_by_author) == [
        ("a", 2, 1, 0, 1, 0.0),
        ("b", 2, 1, 0, 1, 0.0),
    ]


def test_hashtag_edit_effective_timestamp_is_inclusive(result):
    assert result(reception.reception_with_hashtag_edits) == [
        ("a", 2, 0.0),
        ("b", 1, -1.0),
        ("c", 1, -1.0),
    ]


def test_suggested_hashtag_cooccurs_with_movie_in_majority_of_its_posts(result):
    assert result(reception.suggest_hashtags) == [("a", 1, "rocket", 2, 3)]
