"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favor simplicity, for example by building a dense table of every class and
term. They are independent of the Spark implementations that are tested against them, and are not
intended for large datasets.
"""

from __future__ import annotations

from html.entities import name2codepoint

TITLES = "SELECT label, title AS text FROM reviews"
PHRASES = "SELECT phrase_id AS id, text FROM phrases"
DISTINCT_POSTS = "(SELECT DISTINCT * FROM posts)"
POST_TEXTS = "SELECT DISTINCT post_id AS id, text FROM posts"
NET_SENTIMENT = "avg(CASE prediction WHEN 3 THEN 1 WHEN 1 THEN -1 ELSE 0 END)"


def normalized(text: str) -> str:
    return f"regexp_replace(lower(coalesce({text}, '')), '[^a-z0-9 ]', '', 'g')"


def tokens(text: str) -> str:
    normalized_text = normalized(text)
    return f"""(CASE WHEN {normalized_text} = '' THEN [''] WHEN trim({normalized_text}, ' ') = '' THEN []
                ELSE string_split(rtrim({normalized_text}, ' '), ' ') END)"""


def tokenize_sql(query: str) -> str:
    """Build SQL that replaces the ``text`` column of ``query`` with ``tokens``."""
    return f"SELECT * EXCLUDE (text), {tokens('text')} AS tokens FROM ({query})"


def utc_day_sql(timestamp: str) -> str:
    return f"(DATE '1970-01-01' + floor(epoch_us({timestamp}) / 86400e6)::INTEGER)"


def rating_class(rating: str) -> str:
    return (
        f"CASE WHEN {rating} = -1 THEN 0 WHEN {rating} <= 3 THEN 1 WHEN {rating} <= 7 THEN 2 "
        "ELSE 3 END"
    )


def mark_negation_sql(query: str) -> str:
    """Build SQL that drops negators from ``tokens`` and prefixes the next word with ``not_``."""
    negators = """('no', 'not', 'never', 'cannot', 'aint', 'arent', 'cant', 'couldnt', 'didnt',
        'doesnt', 'dont', 'hadnt', 'hasnt', 'havent', 'isnt', 'shouldnt', 'wasnt', 'werent',
        'wont', 'wouldnt')"""
    previous_token = "list_filter(tokens[1:i - 1], lambda t: t <> '')[-1]"
    return f"""SELECT * REPLACE (list_filter(list_transform(tokens, lambda token, i: CASE
            WHEN token IN {negators} THEN NULL
            WHEN token <> '' AND {previous_token} IN {negators} THEN 'not_' || token
            ELSE token END), lambda token: token IS NOT NULL) AS tokens) FROM ({query})"""


def stem_lookup_sql(terms_query: str) -> str:
    """Build SQL that maps each ``term`` to its ``stem`` using its consonant-vowel pattern."""
    return f"""
    WITH words AS (SELECT term, regexp_replace(term, '^not_', '') AS word FROM ({terms_query})),
    singular AS (
        SELECT *, CASE WHEN word LIKE '%sses' OR word LIKE '%ies' THEN left(word, -2)
                       WHEN word LIKE '%s' AND word NOT LIKE '%ss' THEN left(word, -1)
                       ELSE word END AS a FROM words),
    shaped AS (
        SELECT *, regexp_replace(a, '(eed|ed|ing)$', '') AS base,
               list_reduce([''] || string_split(a, ''), lambda done, letter: done || CASE
                   WHEN letter IN ('a', 'e', 'i', 'o', 'u') THEN 'v'
                   WHEN letter = 'y' AND done LIKE '%c' THEN 'v' ELSE 'c' END) AS shape
        FROM singular),
    measured AS (
        SELECT *, left(shape, length(base)) AS base_shape,
               len(regexp_extract_all(base_shape, 'vc')) AS m FROM shaped),
    uninflected AS (
        SELECT *, CASE WHEN a LIKE '%eed' THEN if(m > 0, base || 'ee', a)
                       WHEN base = a OR base_shape NOT LIKE '%v%' THEN a
                       WHEN right(base, 2) IN ('at', 'bl', 'iz') THEN base || 'e'
                       WHEN base_shape LIKE '%cc' AND base[-1] = base[-2]
                           THEN if(base[-1] IN ('l', 's', 'z'), base, left(base, -1))
                       WHEN m = 1 AND base_shape LIKE '%cvc' AND base[-1] NOT IN ('w', 'x', 'y')
                           THEN base || 'e'
                       ELSE base END AS b FROM measured)
    SELECT term, CASE WHEN length(word) < 3 OR regexp_matches(word, '[0-9]') THEN term
        ELSE if(term = word, '', 'not_') || if(
            b LIKE '%y' AND left(shape, length(b) - 1) LIKE '%v%', left(b, -1) || 'i', b)
        END AS stem
    FROM uninflected"""


def stem_tokens_sql(query: str) -> str:
    """Build SQL that stems the ``tokens`` column of ``query``. Rows must have a unique ``id``."""
    return f"""
    WITH docs AS ({query}), used AS (SELECT id, unnest(tokens) AS term FROM docs),
    lists AS (SELECT id, list(stem) AS stems
              FROM used JOIN ({stem_lookup_sql("SELECT DISTINCT term FROM used")}) USING (term) GROUP BY id)
    SELECT docs.* REPLACE (coalesce(stems, []) AS tokens) FROM docs LEFT JOIN lists USING (id)"""


def model(train_query: str, smoothing: float = 1, counts: str | None = None) -> str:
    """Build the ``classes`` and ``likelihoods`` CTEs from a query with ``label`` and ``tokens``.

    ``counts``, an optional query of ``label``, ``term`` and ``weight``, overrides raw token counts.
    """
    counts = counts or "SELECT label, unnest(tokens) AS term, 1 AS weight FROM examples"
    return f"""
    examples AS ({train_query}),
    counts AS (SELECT label::DOUBLE AS label, term, sum(weight) AS n FROM ({counts}) GROUP BY ALL),
    vocab AS (SELECT DISTINCT term FROM counts),
    classes AS (
        SELECT label::DOUBLE AS label, count(*) AS n_docs,
               ln((count(*) + {smoothing}) / sum(count(*) + {smoothing}) OVER ()) AS log_prior
        FROM examples GROUP BY 1),
    likelihoods AS (
        SELECT label, term, coalesce(n, 0) AS occurrences,
               ln((occurrences + {smoothing})
                  / sum(occurrences + {smoothing}) OVER (PARTITION BY label)) AS log_likelihood
        FROM (SELECT term, unnest((SELECT list(label) FROM classes)) AS label FROM vocab)
        LEFT JOIN counts USING (label, term))"""


def scores(docs_query: str, features: str | None = None) -> str:
    """Build the ``scores`` and ``predictions`` CTEs for a query with ``id`` and ``tokens``.

    These must follow the CTEs from ``model``.
    """
    features = features or "SELECT id, unnest(tokens) AS term, 1 AS weight FROM texts"
    return f"""
    texts AS ({docs_query}),
    summed AS (
        SELECT id, label, sum(part) AS score, max(sum(part)) OVER (PARTITION BY id) AS best FROM (
            SELECT id, unnest((SELECT list({{label: label, part: log_prior}}) FROM classes),
                              recursive := true) FROM texts
            UNION ALL
            SELECT id, likelihoods.label, weight * log_likelihood
            FROM ({features}) JOIN likelihoods USING (term)
        ) GROUP BY id, label),
    scores AS (
        SELECT *, exp(score - best) / sum(exp(score - best)) OVER (PARTITION BY id) AS probability
        FROM summed),
    predictions AS (
        SELECT id, label AS prediction, score, probability FROM scores WHERE score >= best - 1e-9
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY label) = 1)"""


def classify_sql(train_query: str, docs_query: str) -> str:
    """Build the ``model`` and ``scores`` CTEs from queries with an untokenized ``text`` column."""
    return f"{model(tokenize_sql(train_query))}, {scores(tokenize_sql(docs_query))}"


def clean_html_sql(html: str) -> str:
    entities = ", ".join(
        f"'&{name};': {codepoint}" for name, codepoint in name2codepoint.items()
    )
    whitespace = r" \t\n\v\f\r"
    trim_chars = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"
    trimmed = f"trim(coalesce({html}, ''), {trim_chars})"
    segments = f"regexp_extract_all({trimmed}, '&#?[A-Za-z0-9]+;|[^&]+|&')"
    with_codepoints = f"""list_transform({segments}, lambda p: {{piece: p, code: CASE
        WHEN regexp_full_match(p, '&#[0-9]+;') THEN try_cast(p[3:-2] AS BIGINT)
        WHEN regexp_full_match(p, '&#[xX][0-9a-fA-F]+;') THEN try_cast('0x' || p[4:-2] AS BIGINT)
        WHEN p LIKE '&%;' THEN MAP {{{entities}}}[p] END}})"""
    decoded = f"""array_to_string(list_transform({with_codepoints}, lambda e: CASE
        WHEN e.code IN (9, 10, 13) OR e.code BETWEEN 32 AND 126 OR e.code BETWEEN 160 AND 55295
            OR e.code BETWEEN 57344 AND 1114111 THEN chr(e.code::INTEGER) ELSE e.piece END), '')"""
    without_tags = f"regexp_replace(coalesce({decoded}, ''), '<[^{whitespace}>][^>]*(>|$)', '', 'g')"
    return f"""regexp_replace(replace({without_tags}, '"', ''''), '[{whitespace}]+', ' ', 'g')"""


def blocks(pages_table: str) -> str:
    """Build SQL that parses ``html`` into one row per review, preserving all other columns."""
    pattern = r"'<hr[^>]+>[\w\W]*?<div>([\w\W]*?)</div>[\w\W]*?<p>([\w\W]*?)</p>'"
    return rf"""
    SELECT *, {rating_class("rating")} AS label FROM (
        SELECT * EXCLUDE (place), (place - 1)::INTEGER AS pos,
               regexp_extract(header, '<h2>([^<]+)</h2>', 1) AS raw_title,
               coalesce(try_cast(regexp_extract(header, '<img[^\n]*?alt="([0-9]+)/10"', 1)
                                 AS INTEGER), -1) AS rating
        FROM (SELECT * EXCLUDE (html),
                     generate_subscripts(regexp_extract_all(html, {pattern}, 1), 1) AS place,
                     unnest(regexp_extract_all(html, {pattern}, 1)) AS header,
                     unnest(regexp_extract_all(html, {pattern}, 2)) AS raw_body FROM {pages_table}))"""


LATEST_FETCHES = """(
    SELECT * FROM review_pages WHERE html <> '' QUALIFY row_number() OVER (
        PARTITION BY movie_id, page_offset ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

MOVIE_LINKS = """
    SELECT listing_id, (generate_subscripts(ids, 1) - 1)::INTEGER AS pos, search_no,
           unnest(ids) AS movie_id
    FROM (SELECT *, regexp_extract_all(html, '<a href="/title/([^/]+)/">[^<]+</a>', 1) AS ids
          FROM listing_pages)"""

_STRING_FIELD_PATTERN = '("[^"]*"|[^;"]*)'
VALID_LINES = f"""
    SELECT * FROM (
        SELECT file_name, line_no, raw_line, try_cast(f.id AS BIGINT) AS review_id,
               trim(f.movie, '"') AS movie_id, trim(f.url, '"') AS url,
               try_cast(f.rating AS INTEGER) AS rating, try_cast(f.label AS INTEGER) AS label,
               trim(f.title, '"') AS title, trim(f.body, '"') AS body
        FROM (SELECT *, regexp_extract(raw_line,
                  '^(-?[0-9]+);{_STRING_FIELD_PATTERN};{_STRING_FIELD_PATTERN};(-?[0-9]+);(-?[0-9]+);{_STRING_FIELD_PATTERN};{_STRING_FIELD_PATTERN}$',
                  ['id', 'movie', 'url', 'rating', 'label', 'title', 'body']) AS f
              FROM corpus_lines))
    WHERE review_id IS NOT NULL AND rating IS NOT NULL AND label IS NOT NULL"""

SPLIT_EXAMPLES = r"""
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS doc_id, f[6] AS text,
           try_cast(f[5] AS DOUBLE) AS label
    FROM (SELECT *, string_split(rtrim(raw_line, ';'), ';') AS f FROM corpus_lines)
    WHERE len(f) >= 6 AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND try_cast(f[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')"""

MENTIONS = rf"""
    tags AS (
        SELECT DISTINCT post_id,
               lower(unnest(regexp_extract_all(text, '#([\p{{L}}\p{{N}}_]+)', 1))) AS hashtag
        FROM posts),
    tracked AS (SELECT DISTINCT movie_id, lower(unnest(hashtags)) AS hashtag FROM premieres),
    mentions AS (
        SELECT * FROM (SELECT DISTINCT post_id, movie_id FROM tags JOIN tracked USING (hashtag))
        JOIN {DISTINCT_POSTS} USING (post_id))"""

CLASSIFIED_MENTIONS = f"""{classify_sql(TITLES, POST_TEXTS)}, {MENTIONS},
    opinions AS (
        SELECT mentions.*, prediction FROM mentions LEFT JOIN predictions ON id = post_id)"""

ACTIVE_HASHTAGS = f"""
    states AS (
        SELECT movie_id, lower(hashtag) AS hashtag, is_tracked, edited_at, edit_id
        FROM hashtag_edits UNION ALL SELECT movie_id, hashtag, true, NULL, NULL FROM tracked),
    in_force AS (
        SELECT post_id, movie_id, created_at, hashtag, is_tracked
        FROM {DISTINCT_POSTS} JOIN tags USING (post_id) JOIN states USING (hashtag)
        WHERE created_at NOT NULL AND (edited_at IS NULL OR edited_at <= created_at)
        QUALIFY row_number() OVER (
            PARTITION BY post_id, movie_id, hashtag
            ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)"""
