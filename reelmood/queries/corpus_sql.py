"""DuckDB SQL equivalents of the queries in ``queries.corpus``."""

from reelmood.queries.shared_sql import (
    MOVIE_LINKS,
    SPLIT_EXAMPLES,
    VALID_LINES,
    rating_class,
)

WRITE_CORPUS_FILE = r"""
SELECT review_id,
       concat(review_id, ';"', movie_id, '";"', url, '";', rating, ';', label, ';"', title, '";"',
              body, '"') AS raw_line
FROM reviews WHERE NOT regexp_matches(concat(movie_id, url, title, body), '["\r\n]')
"""

TRAINING_DOCUMENTS = SPLIT_EXAMPLES

ASSIGN_REVIEW_IDS = f"""
SELECT file_name, line_no, review_id AS old_review_id,
       row_number() OVER (ORDER BY file_name, line_no) - 1 AS review_id
FROM ({VALID_LINES})
"""

MERGE_CORPUS_RUNS = f"""
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY line_no) - 1)::INTEGER AS pos,
       file_name, movie_id, rating, label, title, body
FROM (SELECT * FROM ({VALID_LINES})
      QUALIFY file_name = max(file_name) OVER (PARTITION BY url)
          AND line_no = min(line_no) OVER (PARTITION BY file_name, raw_line))
"""

VALIDATE_CORPUS_FILES = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(review_id) AS n_invalid,
       count(review_id) - count(DISTINCT review_id) AS n_repeated_ids,
       count(*) FILTER (label <> {rating_class("rating")}) AS n_wrong_label,
       count(*) FILTER (title LIKE '%;%') AS n_cut_titles,
       n_invalid + n_repeated_ids + n_wrong_label + n_cut_titles = 0 AS is_clean
FROM corpus_lines LEFT JOIN ({VALID_LINES}) USING (file_name, line_no) GROUP BY file_name
"""

RATING_CLASS_AUDIT = f"""
SELECT rating, label, {rating_class("rating")} AS rating_class, label = rating_class AS agrees,
       count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS corpus_share
FROM reviews GROUP BY rating, label
"""

CLASS_MIX_BY_SEARCH = f"""
SELECT search_no, label, count(*) AS n_reviews, count(DISTINCT movie_id) AS n_movies,
       count(*) / sum(count(*)) OVER (PARTITION BY search_no) AS search_share
FROM reviews JOIN (SELECT DISTINCT search_no, movie_id FROM ({MOVIE_LINKS})) USING (movie_id)
GROUP BY search_no, label
"""
