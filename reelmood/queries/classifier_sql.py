"""DuckDB SQL equivalents of the queries in ``queries.classifier``."""

from reelmood.queries.classifier import EXAMPLE_TEXTS
from reelmood.queries.corpus_sql import WRITE_CORPUS_FILE
from reelmood.queries.crawl_sql import BUILD_REVIEW_CORPUS
from reelmood.queries.shared_sql import (
    PHRASES,
    POST_TEXTS,
    SPLIT_EXAMPLES,
    TITLES,
    classify_sql,
    model,
    mark_negation_sql,
    scores,
    stem_tokens_sql,
    tokenize_sql,
    tokens,
)
from reelmood.queries.terms_sql import DOCUMENT_FREQUENCY

_TITLES_WITH_IDS = "SELECT review_id AS id, label, title AS text FROM reviews"

CLASSIFY_PHRASES = f"""
WITH {classify_sql(TITLES, PHRASES)} SELECT id AS phrase_id, prediction, score FROM predictions
"""

PREDICTION_REPORT = f"""
SELECT phrase_id, prediction, concat('Result for ''', text, ''': ', prediction) AS report_line
FROM ({CLASSIFY_PHRASES}) JOIN phrases USING (phrase_id)
"""

_GIVEN_TEXTS = f"""
SELECT unnest(range({len(EXAMPLE_TEXTS)}))::INTEGER AS id, unnest({list(EXAMPLE_TEXTS)}) AS text"""

CLASSIFY_GIVEN_TEXTS = f"""
WITH {classify_sql(TITLES, _GIVEN_TEXTS)},
unseen AS (
    SELECT id, list(DISTINCT term ORDER BY term) AS terms
    FROM (SELECT id, unnest(tokens) AS term FROM texts) ANTI JOIN vocab USING (term) GROUP BY id)
SELECT id AS pos, text, prediction, score,
       concat('Result for ''', text, ''': ', prediction) AS report_line,
       coalesce(terms, []) AS unknown_terms
FROM ({_GIVEN_TEXTS}) JOIN predictions USING (id) LEFT JOIN unseen USING (id)
"""


def _weighted(table: str, key_cols: str, tf_expr: str) -> str:
    term_counts = f"""SELECT *, count(*) AS tf, max(count(*)) OVER (PARTITION BY id) AS max_tf
        FROM (SELECT {key_cols}, unnest(tokens) AS term FROM {table}) GROUP BY {key_cols}, term"""
    return f"SELECT {key_cols}, term, ({tf_expr}) * factor AS weight FROM ({term_counts}) JOIN idf USING (term)"


_TF_EXPRS = {"raw": "tf", "binary": "1", "augmented": "0.5 + 0.5 * tf / max_tf"}
_IDF_EXPRS = {
    "none": "1",
    "all": "log10(n / df)",
    "frequent": "if(df > n * 5e-2, log10(n / df), 0)",
}

SCORE_WITH_WEIGHTED_MODELS = " UNION ALL ".join(
    f"""(WITH idf AS (
        SELECT term, ({idf_expr})::DOUBLE AS factor
        FROM ({DOCUMENT_FREQUENCY}), (SELECT count(*) AS n FROM reviews)),
    {model(tokenize_sql(_TITLES_WITH_IDS), counts=_weighted("examples", "id, label", tf_expr))},
    {scores(tokenize_sql(PHRASES), features=_weighted("texts", "id", tf_expr))}
    SELECT '{tf_kind}' AS tf_kind, '{idf_kind}' AS idf_kind, id AS phrase_id, prediction, score
    FROM predictions)"""
    for tf_kind, tf_expr in _TF_EXPRS.items()
    for idf_kind, idf_expr in _IDF_EXPRS.items()
)

CLASSIFY_REVIEWS = f"""
WITH {classify_sql(TITLES, _TITLES_WITH_IDS)}
SELECT review_id, label, prediction, probability FROM reviews JOIN predictions ON id = review_id
"""


def _with_idf(table: str, key_cols: str) -> str:
    exploded_terms = f"SELECT {key_cols}, unnest(tokens) AS term FROM {table}"
    return f"SELECT * FROM ({exploded_terms}) JOIN idf USING (term)"


CLASSIFY_PHRASES_TFIDF = f"""
WITH idf AS (
    SELECT term, log10((SELECT count(*) FROM reviews) / df) AS weight FROM ({DOCUMENT_FREQUENCY})),
{model(tokenize_sql(TITLES), counts=_with_idf("examples", "label"))},
{scores(tokenize_sql(PHRASES), features=_with_idf("texts", "id"))}
SELECT id AS phrase_id, prediction, score FROM predictions
"""

CLASSIFY_POSTS_STEMMED_NEGATED = f"""
WITH {model(stem_tokens_sql(mark_negation_sql(tokenize_sql(_TITLES_WITH_IDS))))},
{scores(stem_tokens_sql(mark_negation_sql(tokenize_sql(POST_TEXTS))))}
SELECT id AS post_id, prediction, score FROM predictions
"""

_FULL_REVIEW_TOKENS = f"""
SELECT review_id AS id, label, {tokens("title")} || {tokens("body")} AS tokens FROM reviews"""

CLASSIFY_UNRATED_REVIEWS = f"""
WITH {model(_FULL_REVIEW_TOKENS + " WHERE label <> 0")}, {scores(_FULL_REVIEW_TOKENS + " WHERE label = 0")}
SELECT review_id, movie_id, prediction, score FROM reviews JOIN predictions ON id = review_id
"""

_LABELLED_DOCUMENTS = """
SELECT quality AS label, text FROM documents JOIN labels USING (doc_id) WHERE quality IS NOT NULL"""

CLASSIFY_LONG_DOCUMENTS = f"""
WITH {classify_sql(_LABELLED_DOCUMENTS, "SELECT doc_id AS id, text FROM documents")}
SELECT id AS doc_id, prediction, score FROM predictions
"""


def _self_training_step_sql(pseudo_labels: str) -> str:
    """Return CTEs for the posts' ``scores`` and ``predictions`` after retraining on pseudo-labels."""
    return f"""
    weighted AS (
        SELECT label, 1.0 AS weight, tokens FROM rated
        UNION ALL SELECT label, probability, tokens FROM ({pseudo_labels}) JOIN unlabelled USING (id)),
    classes AS (
        SELECT label, ln((sum(weight) + 1) / sum(sum(weight) + 1) OVER ()) AS log_prior
        FROM weighted GROUP BY label),
    likelihoods AS (
        SELECT label, term,
               ln((sum(weight) + 1) / sum(sum(weight) + 1) OVER (PARTITION BY label))
                   AS log_likelihood
        FROM (SELECT label, unnest(tokens) AS term, weight FROM weighted
              UNION ALL SELECT unnest((SELECT list(label) FROM classes)), term, 0 FROM all_terms)
        GROUP BY label, term),
    {scores("SELECT * FROM unlabelled")}"""


def _pseudo_labels_sql(iterations: int) -> str:
    if not iterations:
        return (
            "SELECT 0 AS id, 0::DOUBLE AS label, 0::DOUBLE AS probability WHERE false"
        )
    return f"WITH {_self_training_step_sql(_pseudo_labels_sql(iterations - 1))} SELECT * FROM scores"


ADAPT_MODEL_TO_POSTS = f"""
WITH rated AS ({tokenize_sql(TITLES + " WHERE label <> 0")}), unlabelled AS ({tokenize_sql(POST_TEXTS)}),
all_terms AS (SELECT unnest(tokens) AS term FROM rated UNION SELECT unnest(tokens) FROM unlabelled),
{_self_training_step_sql(_pseudo_labels_sql(3))}
SELECT id AS post_id, prediction, probability FROM predictions
"""

MOVIE_REVIEW_SUMMARY = f"""
WITH {classify_sql(TITLES, _TITLES_WITH_IDS)}
SELECT movie_id, movie_name, user_rating, count(*) AS n_reviews,
       count(*) FILTER (rating <> -1) AS n_rated, avg(rating) FILTER (rating <> -1) AS mean_rating,
       count(*) FILTER (prediction = 1) AS n_predicted_bad,
       count(*) FILTER (prediction = 2) AS n_predicted_moderate,
       count(*) FILTER (prediction = 3) AS n_predicted_good
FROM reviews LEFT JOIN predictions ON id = review_id LEFT JOIN title_catalog USING (movie_id)
GROUP BY ALL
"""

_LIKELIHOODS = """
SELECT label, term, occurrences::BIGINT AS occurrences, log_likelihood FROM likelihoods"""

TERM_LIKELIHOODS = f"WITH {model(tokenize_sql(TITLES))} {_LIKELIHOODS}"

UPDATE_MODEL_BY_RUN = f"""
WITH {model(tokenize_sql(SPLIT_EXAMPLES))} {_LIKELIHOODS} WHERE occurrences > 0
"""

TOP_TERMS_PER_CLASS = f"""
WITH {model(tokenize_sql(TITLES))},
ratios AS (
    SELECT own.label, term, own.occurrences::BIGINT AS occurrences,
           min(own.log_likelihood - other.log_likelihood) AS log_ratio
    FROM likelihoods own JOIN likelihoods other USING (term)
    WHERE own.label <> other.label AND own.occurrences > 0 GROUP BY ALL)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 6) DESC, term)::INTEGER
           AS place,
       term, occurrences, log_ratio
FROM ratios QUALIFY place <= 25
"""

EXPLAIN_PREDICTIONS = f"""
WITH {classify_sql(TITLES, PHRASES)},
rivals AS (
    SELECT id, prediction, min(label) AS runner_up FROM (
        SELECT id, prediction, label FROM scores JOIN predictions USING (id)
        WHERE label <> prediction
        QUALIFY scores.score >= max(scores.score) OVER (PARTITION BY id) - 1e-9)
    GROUP BY ALL),
parts AS (
    SELECT id, prediction, runner_up, used.term,
           sum(won.log_likelihood - lost.log_likelihood) AS contribution
    FROM (SELECT id, unnest(tokens) AS term FROM texts) used JOIN rivals USING (id)
    JOIN likelihoods won ON won.term = used.term AND won.label = prediction
    JOIN likelihoods lost ON lost.term = used.term AND lost.label = runner_up GROUP BY ALL)
SELECT id AS phrase_id,
       row_number() OVER (PARTITION BY id ORDER BY round(contribution, 6) DESC, term)::INTEGER
           AS place,
       prediction, runner_up, term, contribution
FROM parts WHERE round(contribution, 6) > 0 QUALIFY place <= 3
"""

TRAIN_AND_SAVE_MODEL = f"""
WITH {model(tokenize_sql(TITLES))}
SELECT label, n_docs, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       (SELECT count(*) FROM vocab) AS vocab_size, log_prior
FROM classes LEFT JOIN counts USING (label) GROUP BY label, n_docs, log_prior
"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {classify_sql(TITLES, PHRASES)}
SELECT id AS phrase_id, label, score, if(probability < 1e-300, 0, probability) AS probability
FROM scores
"""

_CRAWLED_TITLES = f"""
WITH reviews AS ({BUILD_REVIEW_CORPUS}),
corpus_lines AS (SELECT '' AS file_name, review_id AS line_no, raw_line FROM ({WRITE_CORPUS_FILE}))
{SPLIT_EXAMPLES}"""

PAGES_TO_PREDICTIONS = f"""
WITH {classify_sql(_CRAWLED_TITLES, PHRASES)}
SELECT id AS phrase_id, prediction, score, (SELECT count(*) FROM examples) AS n_examples
FROM predictions
"""
