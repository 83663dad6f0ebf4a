"""DuckDB SQL equivalents of the queries in ``queries.crawl``."""

from reelmood.queries.shared_sql import (
    LATEST_FETCHES,
    MOVIE_LINKS,
    blocks,
    clean_html_sql,
    utc_day_sql,
)

SELECT_TITLES = """
WITH ranked AS (
    SELECT movie_id, user_rating,
           row_number() OVER (ORDER BY user_rating DESC, movie_id)::INTEGER AS from_top,
           row_number() OVER (ORDER BY user_rating, movie_id)::INTEGER AS from_bottom
    FROM title_catalog
    WHERE title_type = 'feature' AND release_year >= 2000 AND num_votes >= 10000
      AND user_rating BETWEEN 2 AND 8)
SELECT 1 AS search_no, from_top AS place, movie_id, user_rating FROM ranked WHERE from_top <= 50
UNION ALL SELECT 2, from_bottom, movie_id, user_rating FROM ranked WHERE from_bottom <= 50
UNION ALL SELECT 3, from_top, movie_id, user_rating FROM ranked WHERE from_top BETWEEN 2000 AND 2049
"""

REVIEW_PAGE_URLS = f"""
SELECT DISTINCT movie_id, 0 AS page_offset,
       'http://films.example/title/' || movie_id || '/reviews?start=0' AS url
FROM ({SELECT_TITLES})
"""

EXTRACT_MOVIE_IDS = MOVIE_LINKS

_PAGINATION_LINKS = r"""list_filter(
    list_transform(
        regexp_extract_all(html, '<a title="\d+" href="reviews\?start=(\d+)">\[\d+\]</a>', 1),
        lambda digits: try_cast(digits AS INTEGER)),
    lambda target: target IS NOT NULL)"""

EXTRACT_PAGE_OFFSETS = f"""
SELECT fetch_id, (generate_subscripts(links, 1) - 1)::INTEGER AS pos, movie_id, page_offset,
       unnest(links) AS next_offset
FROM (SELECT *, {_PAGINATION_LINKS} AS links FROM review_pages)
"""

EXTRACT_REVIEW_BLOCKS = f"""
SELECT movie_id, page_offset, pos, raw_title, raw_body, rating, label
FROM ({blocks(LATEST_FETCHES)})
"""

CLEAN_HTML_TEXT = f"SELECT page_id, {clean_html_sql('html')} AS clean_text FROM pages"

EXTRACTION_HEALTH = f"""
SELECT {utc_day_sql("p.fetched_at")} AS fetch_day, count(DISTINCT fetch_id) AS n_fetches,
       count(*) FILTER (coalesce(html, '') = '') AS n_failed,
       count(*) FILTER (html <> '' AND pos IS NULL) AS n_without_blocks,
       count(pos) AS n_blocks, count(*) FILTER (raw_title = '') AS n_untitled,
       count(*) FILTER (rating = -1) AS n_unrated
FROM review_pages p LEFT JOIN ({blocks("review_pages")}) USING (fetch_id) GROUP BY 1
"""

# Breadth-first search: each step visits one queued page per movie and enqueues its unseen links.
_VISITS = f"""RECURSIVE
    stored AS (SELECT movie_id, page_offset, {_PAGINATION_LINKS} AS links FROM {LATEST_FETCHES}),
    walk(movie_id, queue, depths, step) AS (
        SELECT DISTINCT movie_id, [0], [0], 1 FROM ({MOVIE_LINKS})
        UNION ALL
        SELECT movie_id, queue || fresh,
               depths || list_transform(fresh, lambda target: depths[step] + 1), step + 1
        FROM (SELECT walk.*, coalesce(list_filter(links, lambda target, i:
                  list_position(links, target) = i AND NOT list_contains(queue, target)
              ), []) AS fresh
              FROM walk LEFT JOIN stored
                ON stored.movie_id = walk.movie_id AND page_offset = queue[step]
              WHERE step <= len(queue))),
    visits AS (
        SELECT movie_id, page_offset, visit_no, depth, links IS NOT NULL AS is_stored
        FROM (SELECT movie_id, unnest(queue) AS page_offset, unnest(depths) AS depth,
                     (generate_subscripts(queue, 1) - 1)::INTEGER AS visit_no
              FROM walk WHERE step > len(queue))
        LEFT JOIN stored USING (movie_id, page_offset))"""

REACHABLE_PAGES = f"WITH {_VISITS} SELECT * FROM visits"

CRAWL_BACKLOG = f"""
WITH {_VISITS}
SELECT movie_id, page_offset,
       replace('http://films.example/title/' || movie_id || '/reviews?start=#offset', '#offset',
               page_offset::VARCHAR) AS url,
       count(fetch_id) AS n_failed, max(fetched_at) AS last_tried_at
FROM visits LEFT JOIN review_pages USING (movie_id, page_offset)
WHERE NOT is_stored GROUP BY movie_id, page_offset
"""

CRAWL_COVERAGE = f"""
WITH {_VISITS}, listed AS ({MOVIE_LINKS}), found AS ({EXTRACT_REVIEW_BLOCKS})
SELECT movie_id,
    (SELECT count(*) FROM listed WHERE movie_id = m.movie_id) AS times_listed,
    (SELECT count(*) FROM visits WHERE movie_id = m.movie_id AND is_stored) AS n_reached,
    (SELECT count(*) FROM visits WHERE movie_id = m.movie_id AND NOT is_stored) AS n_missing,
    (SELECT count(*) FROM stored ANTI JOIN visits USING (movie_id, page_offset)
     WHERE movie_id = m.movie_id) AS n_orphaned,
    (SELECT count(*) FROM found SEMI JOIN visits USING (movie_id, page_offset)
     WHERE movie_id = m.movie_id) AS n_reviews,
    (SELECT count(*) FROM found ANTI JOIN visits USING (movie_id, page_offset)
     WHERE movie_id = m.movie_id) AS n_orphaned_reviews
FROM (SELECT movie_id FROM listed UNION SELECT movie_id FROM review_pages) m
"""

BUILD_REVIEW_CORPUS = f"""
WITH {_VISITS}
SELECT row_number() OVER (ORDER BY search_no, listing_id, link.pos, visit_no, block.pos) - 1
           AS review_id,
       movie_id, url, rating, label, {clean_html_sql("raw_title")} AS title, {clean_html_sql("raw_body")} AS body
FROM ({MOVIE_LINKS}) link JOIN visits USING (movie_id)
JOIN ({blocks(LATEST_FETCHES)}) block USING (movie_id, page_offset)
"""
