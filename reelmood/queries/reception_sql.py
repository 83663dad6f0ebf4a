"""DuckDB reference SQL for ``queries.reception``."""

from reelmood.queries.shared_sql import (
    CLASSIFIED_MENTIONS,
    DISTINCT_POSTS,
    ACTIVE_HASHTAGS,
    MENTIONS,
    NET_SENTIMENT,
    utc_day_sql,
)

_DATED_MENTIONS = f"""{CLASSIFIED_MENTIONS},
    dated AS (SELECT *, {utc_day_sql("created_at")} AS day FROM opinions WHERE created_at NOT NULL)"""

RECEPTION_DAILY_TREND = f"""
WITH {_DATED_MENTIONS}
SELECT movie_id, post_day, count(*) FILTER (day = post_day) AS n_posts,
       {NET_SENTIMENT} FILTER (day = post_day) AS net, count(*) AS n_posts_week, {NET_SENTIMENT} AS net_week
FROM (SELECT DISTINCT movie_id, day AS post_day FROM dated) JOIN dated USING (movie_id)
WHERE day BETWEEN post_day - 6 AND post_day GROUP BY movie_id, post_day
"""

WEEKEND_PREMIERE_RANKING = f"""
WITH {_DATED_MENTIONS},
openings AS (
    SELECT DISTINCT country, premiere_date - (isodow(premiere_date) - 5)::INTEGER AS friday,
           movie_id
    FROM premieres WHERE isodow(premiere_date) >= 5),
weeks AS (
    SELECT openings.*, count(post_id) AS n_posts, {NET_SENTIMENT} FILTER (post_id NOT NULL) AS net
    FROM openings LEFT JOIN dated
      ON dated.movie_id = openings.movie_id AND day BETWEEN friday - 7 AND friday - 1
    GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY country, friday ORDER BY net DESC NULLS LAST, n_posts DESC, movie_id
)::INTEGER AS place
FROM weeks
"""

RECEPTION_AROUND_PREMIERE = f"""
WITH {_DATED_MENTIONS}
SELECT movie_id, first_premiere,
       count(*) FILTER (day - first_premiere BETWEEN -7 AND -1) AS n_before,
       {NET_SENTIMENT} FILTER (day - first_premiere BETWEEN -7 AND -1) AS net_before,
       count(*) FILTER (day - first_premiere BETWEEN 0 AND 6) AS n_after,
       {NET_SENTIMENT} FILTER (day - first_premiere BETWEEN 0 AND 6) AS net_after,
       net_after - net_before AS net_change
FROM (SELECT movie_id, min(premiere_date) AS first_premiere FROM premieres GROUP BY movie_id)
LEFT JOIN dated USING (movie_id) WHERE first_premiere NOT NULL GROUP BY movie_id, first_premiere
"""

POSTS_VERSUS_REVIEWS = f"""
WITH {CLASSIFIED_MENTIONS}
SELECT movie_id, coalesce(p.n, 0) AS n_posts, p.net AS post_net, coalesce(r.n, 0) AS n_reviews,
       r.net AS review_net, p.net - r.net AS gap
FROM (SELECT DISTINCT movie_id FROM premieres)
LEFT JOIN (SELECT movie_id, count(*) AS n, {NET_SENTIMENT} AS net FROM opinions GROUP BY 1) p USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n, {NET_SENTIMENT} AS net
           FROM (SELECT movie_id, label AS prediction FROM reviews WHERE label <> 0)
           GROUP BY 1) r USING (movie_id)
"""

RECEPTION_BY_AUTHOR = f"""
WITH {CLASSIFIED_MENTIONS}
SELECT movie_id, count(*) AS n_authors, count(*) FILTER (prediction = 1) AS n_bad,
       count(*) FILTER (prediction = 2) AS n_moderate, count(*) FILTER (prediction = 3) AS n_good,
       {NET_SENTIMENT} AS net
FROM (SELECT * FROM opinions WHERE author_id NOT NULL QUALIFY row_number() OVER (
          PARTITION BY movie_id, author_id ORDER BY created_at DESC NULLS LAST, post_id DESC) = 1)
GROUP BY movie_id
"""

RECEPTION_WITH_HASHTAG_EDITS = f"""
WITH {CLASSIFIED_MENTIONS},
{ACTIVE_HASHTAGS}
SELECT movie_id, count(*) AS n_posts, {NET_SENTIMENT} AS net
FROM (SELECT DISTINCT post_id, movie_id FROM in_force WHERE is_tracked)
LEFT JOIN predictions ON id = post_id GROUP BY movie_id
"""

REPLY_THREAD_RECEPTION = f"""
WITH RECURSIVE {CLASSIFIED_MENTIONS},
silent AS (SELECT post_id, reply_to FROM {DISTINCT_POSTS} ANTI JOIN mentions USING (post_id)),
threads(post_id, movie_id, hops) AS (
    SELECT post_id, movie_id, 0 FROM mentions
    UNION ALL
    SELECT silent.post_id, movie_id, hops + 1
    FROM threads JOIN silent ON reply_to = threads.post_id)
SELECT movie_id, count(*) FILTER (hops = 0) AS n_direct, count(*) FILTER (hops > 0) AS n_inherited,
       {NET_SENTIMENT} FILTER (hops > 0) AS inherited_net, nullif(max(hops), 0) AS max_hops
FROM threads LEFT JOIN predictions ON id = post_id GROUP BY movie_id
"""

SUGGEST_HASHTAGS = f"""
WITH {MENTIONS},
pairs AS (
    SELECT movie_id, hashtag, count(*) AS n_together, n_total
    FROM (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n_total
          FROM tags ANTI JOIN tracked USING (hashtag))
    JOIN mentions USING (post_id) GROUP BY ALL HAVING 2 * n_together > n_total)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY n_together DESC, hashtag)::INTEGER
           AS place,
       hashtag, n_together, n_total
FROM pairs QUALIFY place <= 5
"""
