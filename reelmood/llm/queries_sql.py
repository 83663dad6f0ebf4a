"""Brute-force DuckDB reference queries for the parts of ``queries`` that SQL can express."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_NEIGHBOURS = """
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings)
SELECT q.vec_id AS query_id, e.vec_id, list_distance(q.v, e.v) AS score
FROM vectors q JOIN vectors e ON q.vec_id != e.vec_id WHERE q.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, e.vec_id) <= 10
"""

# Bitwise CRC-32 of the id's digits. 3988292384 is the reversed polynomial.
_ID_CHECKSUM = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295))"""

UNIGRAM_SCORES = f"""
WITH docs AS (SELECT doc_id, {_ID_CHECKSUM} % 7 = 2 AS held_out, text FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_TOKENS}, ' ')) AS token FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

ARCHIVED_PAGES = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM digests)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
           unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words
    FROM items WHERE len(w) > 0),
stretches AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + n)) AS place
    FROM stretches JOIN windows USING (words))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0
    ]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS w FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets) JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
