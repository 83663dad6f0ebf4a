"""DuckDB SQL equivalents of the queries in ``queries.terms``."""

from reelmood.queries.shared_sql import (
    DISTINCT_POSTS,
    mark_negation_sql,
    normalized,
    stem_lookup_sql,
    tokens,
)

_TITLES = f"SELECT review_id, {tokens('title')} AS tokens FROM reviews"
_OCCURRENCES = f"(SELECT review_id, unnest(tokens) AS term FROM ({_TITLES}))"
_N_DOCS = "(SELECT count(*) FROM reviews)"

TOKENIZE_TITLES = f"""
SELECT review_id, {normalized("title")} AS normalized, {tokens("title")} AS tokens,
       list_sort(list_distinct(tokens)) AS terms
FROM reviews
"""

MARK_NEGATION = f"""
SELECT *, len(list_filter(tokens, lambda token: starts_with(token, 'not_')))::INTEGER AS n_negated
FROM ({mark_negation_sql(_TITLES)})
"""

STEM_TERMS = f"""
WITH used AS (
    SELECT term, count(*) AS occurrences
    FROM (SELECT unnest({tokens("title")} || {tokens("body")}) AS term FROM reviews) GROUP BY term)
SELECT term, stem, occurrences,
       sum(occurrences) OVER (PARTITION BY stem)::BIGINT AS stem_occurrences
FROM used JOIN ({stem_lookup_sql("SELECT term FROM used")}) USING (term)
"""

TERM_FREQUENCY = (
    f"SELECT review_id, term, count(*) AS tf FROM {_OCCURRENCES} GROUP BY ALL"
)

TERM_POSTINGS = f"SELECT DISTINCT term, review_id FROM {_OCCURRENCES}"

DOCUMENT_FREQUENCY = f"SELECT term, count(*) AS df FROM ({TERM_POSTINGS}) GROUP BY term"

CORPUS_STATS = f"""
SELECT {_N_DOCS} AS n_docs, {_N_DOCS} * 0.05::DOUBLE AS df_threshold, count(*) AS n_tokens,
       count(*) FILTER (term = '') AS n_empty_tokens, count(DISTINCT term) AS vocab_size,
       {_N_DOCS} - count(DISTINCT review_id) FILTER (term <> '') AS n_wordless
FROM {_OCCURRENCES}
"""

IDF_TABLE = f"""
SELECT term, df, log10({_N_DOCS} / df) AS idf
FROM ({DOCUMENT_FREQUENCY}) WHERE df > {_N_DOCS} * 0.05
"""

TFIDF_WEIGHTS = f"""
SELECT review_id, term, tf, tf * idf AS raw_weight, idf AS binary_weight,
       (0.5 + 0.5 * tf / max(tf) OVER (PARTITION BY review_id)) * idf AS augmented_weight,
       df > {_N_DOCS} * 0.05 AS is_frequent
FROM ({TERM_FREQUENCY})
JOIN (SELECT *, log10({_N_DOCS} / df) AS idf FROM ({DOCUMENT_FREQUENCY})) USING (term)
"""

MOVIE_KEY_TERMS = f"""
WITH used AS (
    SELECT movie_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS n_using,
           (SELECT count(DISTINCT movie_id) FROM reviews) AS n_movies
    FROM (SELECT movie_id, unnest({tokens("body")}) AS term FROM reviews)
    WHERE term <> '' GROUP BY movie_id, term),
weighted AS (SELECT *, tf * log10(n_movies / n_using) AS weight FROM used WHERE n_using < n_movies)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 6) DESC, term)::INTEGER
           AS place,
       term, tf, weight
FROM weighted QUALIFY place <= 10
"""

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM {_OCCURRENCES} GROUP BY term
"""


def _vectorize_sql(table: str, key_col: str, text_col: str, select_list: str) -> str:
    return f"""
    WITH vocab AS ({VOCABULARY}),
    entries AS (
        SELECT {key_col}, term, term_id::INTEGER AS term_id, count(*)::DOUBLE AS tf
        FROM (SELECT {key_col}, unnest({tokens(text_col)}) AS term FROM {table}) JOIN vocab USING (term)
        GROUP BY ALL),
    packed AS (
        SELECT {key_col}, list(term ORDER BY term) AS terms, list(tf ORDER BY term) AS counts,
               list(term_id ORDER BY term) AS term_ids
        FROM entries GROUP BY {key_col})
    SELECT {select_list}, (SELECT count(*) FROM vocab)::INTEGER AS vector_size,
           coalesce(terms, []) AS terms, coalesce(counts, []) AS counts,
           coalesce(term_ids, []) AS term_ids
    FROM {table} LEFT JOIN packed USING ({key_col})"""


VECTORIZE_PHRASES = _vectorize_sql("phrases", "phrase_id", "text", "phrase_id")

LABELED_EXAMPLES = _vectorize_sql(
    "reviews", "review_id", "title", "review_id, label::DOUBLE AS label"
)

UNKNOWN_TERMS = f"""
SELECT DISTINCT * FROM (SELECT phrase_id, unnest({tokens("text")}) AS term FROM phrases)
WHERE term NOT IN (SELECT term FROM {_OCCURRENCES})
"""

POST_VOCABULARY_GAPS = f"""
SELECT term, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT author_id) AS n_authors,
       term IN (SELECT unnest({tokens("body")}) FROM reviews) AS in_bodies
FROM (SELECT post_id, author_id, unnest({tokens("text")}) AS term FROM {DISTINCT_POSTS})
WHERE term NOT IN (SELECT term FROM {_OCCURRENCES}) GROUP BY term
"""
