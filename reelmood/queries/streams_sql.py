"""DuckDB reference SQL for the final results of ``queries.streams``."""

from reelmood.queries.crawl_sql import BUILD_REVIEW_CORPUS
from reelmood.queries.shared_sql import (
    CLASSIFIED_MENTIONS,
    LATEST_FETCHES,
    DISTINCT_POSTS,
    MENTIONS,
    NET_SENTIMENT,
    POST_TEXTS,
    SPLIT_EXAMPLES,
    blocks,
    clean_html_sql,
    model,
    mark_negation_sql,
    scores,
    stem_tokens_sql,
    tokenize_sql,
    tokens,
    utc_day_sql,
)

STREAM_POST_SENTIMENT = f"""
WITH {CLASSIFIED_MENTIONS} SELECT post_id, movie_id, created_at, prediction FROM opinions
"""

STREAM_RUNNING_RECEPTION = f"""
WITH {CLASSIFIED_MENTIONS}
SELECT movie_id, count(*) AS n_posts, count(*) FILTER (prediction = 1) AS n_bad,
       count(*) FILTER (prediction = 2) AS n_moderate, count(*) FILTER (prediction = 3) AS n_good,
       {NET_SENTIMENT} AS net, max(created_at) AS last_post_at
FROM opinions GROUP BY movie_id
"""

STREAM_HOURLY_RECEPTION = f"""
WITH {CLASSIFIED_MENTIONS}
SELECT movie_id, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, prediction,
       count(*) AS n_posts
FROM opinions WHERE epoch_us(received_at) - epoch_us(created_at) <= 3600e6 GROUP BY ALL
"""

STREAM_SLIDING_RECEPTION = f"""
WITH {CLASSIFIED_MENTIONS}
SELECT movie_id, to_timestamp((floor(epoch(created_at) / 21600) - back) * 21600) AS window_start,
       count(*) AS n_posts, count(DISTINCT author_id) AS n_authors, {NET_SENTIMENT} AS net
FROM (SELECT *, unnest(range(4)) AS back FROM opinions WHERE created_at NOT NULL) GROUP BY ALL
"""

STREAM_RECEPTION_SWINGS = f"""
WITH {CLASSIFIED_MENTIONS},
days AS (
    SELECT movie_id, {utc_day_sql("created_at")} AS post_day, count(*) AS n,
           count(*) FILTER (prediction = 3) - count(*) FILTER (prediction = 1) AS surplus
    FROM opinions GROUP BY ALL)
SELECT movie_id, today.post_day, today.n AS n_posts, today.surplus / today.n AS net,
       earlier.n AS n_previous, earlier.surplus / earlier.n AS net_previous
FROM days today JOIN days earlier USING (movie_id)
WHERE today.post_day = earlier.post_day + 1 AND least(today.n, earlier.n) >= 5
  AND 4 * abs(today.surplus * earlier.n - earlier.surplus * today.n) >= today.n * earlier.n
"""

STREAM_UNKNOWN_TOKEN_RATE = f"""
WITH counted AS (
    SELECT post_id, count(*) AS n_all,
           count(*) FILTER (term NOT IN (SELECT unnest({tokens("title")}) FROM reviews)) AS n_new
    FROM (SELECT post_id, unnest({tokens("text")}) AS term FROM {DISTINCT_POSTS}) GROUP BY post_id)
SELECT {utc_day_sql("received_at")} AS received_day, coalesce(lang, 'und') AS lang, count(*) AS n_posts,
       coalesce(sum(n_all), 0)::BIGINT AS n_tokens, coalesce(sum(n_new), 0)::BIGINT AS n_unknown,
       sum(n_new) / sum(n_all) AS unknown_rate
FROM {DISTINCT_POSTS} LEFT JOIN counted USING (post_id) GROUP BY 1, 2
"""

# Train a separate model for each arrival date.
STREAM_WITH_MODEL_REFRESH = rf"""
WITH arrivals AS (
    SELECT post_id, {utc_day_sql("received_at")} AS day, {tokens("text")} AS tokens
    FROM {DISTINCT_POSTS}),
crawled AS (
    SELECT label, {tokens("text")} AS tokens, try_strptime(
        regexp_extract(file_name, '^comments-(\d{{8}})-\d{{4}}\.csv$', 1), '%Y%m%d')::DATE AS dated
    FROM ({SPLIT_EXAMPLES})),
examples AS (SELECT * FROM (SELECT DISTINCT day FROM arrivals) JOIN crawled ON dated < day),
counts AS (
    SELECT *, count(*) AS n FROM (SELECT day, label, unnest(tokens) AS term FROM examples)
    GROUP BY ALL),
classes AS (
    SELECT day, label, sum(count(*)) OVER (PARTITION BY day) AS n_examples,
           ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY day)) AS log_prior,
           sum(len(tokens)) + (SELECT count(DISTINCT term) FROM counts WHERE day = e.day) AS mass
    FROM examples e GROUP BY day, label),
evidence AS (
    SELECT post_id, label, sum(ln((coalesce(n, 0) + 1) / mass)) AS total
    FROM (SELECT post_id, day, unnest(tokens) AS term FROM arrivals)
    SEMI JOIN counts known USING (day, term) JOIN classes USING (day)
    LEFT JOIN counts USING (day, label, term) GROUP BY ALL),
best AS (
    SELECT post_id, n_examples, label, log_prior + coalesce(total, 0) AS score
    FROM arrivals JOIN classes USING (day) LEFT JOIN evidence USING (post_id, label)
    QUALIFY score >= max(score) OVER (PARTITION BY post_id) - 1e-9)
SELECT post_id, coalesce(max(n_examples), 0)::BIGINT AS n_examples, min(label) AS prediction
FROM arrivals LEFT JOIN best USING (post_id) GROUP BY post_id
"""

STREAM_PAGES_UPSERT = f"""
SELECT movie_id, page_offset, pos, fetch_id, rating, label, {clean_html_sql("raw_title")} AS title,
       {clean_html_sql("raw_body")} AS body
FROM ({blocks(LATEST_FETCHES)})
"""

_CRAWLED_TITLES = (
    f"SELECT review_id AS id, label, title AS text FROM ({BUILD_REVIEW_CORPUS})"
)

PAGES_TO_WEEKEND_BOARD = f"""
WITH {model(stem_tokens_sql(mark_negation_sql(tokenize_sql(_CRAWLED_TITLES))))},
{scores(stem_tokens_sql(mark_negation_sql(tokenize_sql(POST_TEXTS))))}, {MENTIONS},
openings AS (
    SELECT DISTINCT country, premiere_date - (isodow(premiere_date) - 5)::INTEGER AS friday,
           movie_id, movie_name
    FROM premieres LEFT JOIN title_catalog USING (movie_id) WHERE isodow(premiere_date) >= 5),
weeks AS (
    SELECT openings.*, count(post_id) AS n_posts, count(*) FILTER (prediction = 1) AS n_bad,
           count(*) FILTER (prediction = 2) AS n_moderate, count(*) FILTER (prediction = 3) n_good
    FROM openings LEFT JOIN mentions ON mentions.movie_id = openings.movie_id
        AND {utc_day_sql("created_at")} BETWEEN friday - 7 AND friday - 1
    LEFT JOIN predictions ON id = post_id GROUP BY ALL)
SELECT *, (n_good - n_bad) / nullif(n_posts, 0) AS net, row_number() OVER (
    PARTITION BY country, friday ORDER BY net DESC NULLS LAST, n_posts DESC, movie_id
)::INTEGER AS place
FROM weeks
"""
