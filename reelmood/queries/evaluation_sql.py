"""DuckDB reference SQL for ``queries.evaluation``. Each model variant is trained independently."""

from itertools import product

from reelmood.queries.shared_sql import (
    model,
    mark_negation_sql,
    scores,
    stem_tokens_sql,
    tokenize_sql,
    tokens,
)

_TITLES = tokenize_sql(
    "SELECT review_id AS id, movie_id, label, title AS text FROM reviews"
)
_TRAIN = f"SELECT * FROM ({_TITLES}) WHERE id % 5 <> 0"
_TEST = f"SELECT * FROM ({_TITLES}) WHERE id % 5 = 0"

_N_TRAIN = "(SELECT count(*) FROM examples) AS n_train"
_VOCAB_SIZE = "(SELECT count(*) FROM vocab) AS vocab_size"
_TRAINING_DF = f"""
    SELECT term, count(*) AS df, (SELECT count(*) FROM ({_TRAIN})) AS n_docs
    FROM (SELECT unnest(list_distinct(tokens)) AS term FROM ({_TRAIN})) GROUP BY term"""


def _accuracy_sql(
    columns: str, model_ctes: str, scoring_ctes: str = scores(_TEST)
) -> str:
    return f"""(
    WITH {model_ctes}, {scoring_ctes}
    SELECT {columns}, count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
           n_correct / nullif(n_test, 0) AS accuracy
    FROM texts LEFT JOIN predictions USING (id))"""


def _fold_predictions_sql(fold: int) -> str:
    in_fold = f"(id % 5 + 5) % 5 = {fold}"
    return f"""(
    WITH {model(f"{_TITLES} WHERE NOT {in_fold}")}, {scores(f"{_TITLES} WHERE {in_fold}")}
    SELECT label::DOUBLE AS label, prediction FROM texts LEFT JOIN predictions USING (id))"""


CROSS_VALIDATED_CONFUSION = f"""
SELECT label, prediction, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_prediction
FROM ({" UNION ALL ".join(_fold_predictions_sql(fold) for fold in range(5))}) GROUP BY label, prediction
"""

LEAVE_MOVIE_OUT_ACCURACY = f"""
WITH titles AS ({_TITLES}),
used AS (SELECT id, movie_id, label, unnest(tokens) AS term FROM titles),
counts AS (SELECT movie_id, label, term, count(*) AS n FROM used GROUP BY ALL),
sizes AS (
    SELECT movie_id, label, count(*) AS n_docs, sum(len(tokens)) AS n_tokens
    FROM titles GROUP BY ALL),
movies AS (
    SELECT movie_id,
           (SELECT count(DISTINCT term) FROM counts WHERE movie_id <> m.movie_id) AS vocab_size
    FROM (SELECT DISTINCT movie_id FROM titles) m),
classes AS (
    SELECT m.movie_id, label AS candidate, sum(n_tokens) + vocab_size AS denominator,
           ln((sum(n_docs) + 1) / sum(sum(n_docs) + 1) OVER (PARTITION BY m.movie_id)) AS log_prior
    FROM movies m JOIN sizes ON sizes.movie_id <> m.movie_id
    GROUP BY m.movie_id, label, vocab_size),
elsewhere AS (
    SELECT own.movie_id, term, label AS candidate, sum(n) AS n
    FROM (SELECT DISTINCT movie_id, term FROM counts) own JOIN counts USING (term)
    WHERE counts.movie_id <> own.movie_id GROUP BY ALL),
evidence AS (
    SELECT id, candidate, sum(ln((coalesce(n, 0) + 1) / denominator)) AS total
    FROM used SEMI JOIN elsewhere known USING (movie_id, term) JOIN classes USING (movie_id)
    LEFT JOIN elsewhere USING (movie_id, term, candidate) GROUP BY ALL),
predictions AS (
    SELECT id, min(candidate) AS prediction FROM (
        SELECT id, candidate, log_prior + coalesce(total, 0) AS score
        FROM titles JOIN classes USING (movie_id) LEFT JOIN evidence USING (id, candidate)
        QUALIFY score >= max(score) OVER (PARTITION BY id) - 1e-9)
    GROUP BY id)
SELECT movie_id, count(*) AS n_reviews, count(*) FILTER (prediction = label) AS n_correct,
       n_correct / n_reviews AS accuracy
FROM titles LEFT JOIN predictions USING (id) GROUP BY movie_id
"""

GOOD_BAD_AUC = f"""
WITH {model(_TRAIN)}, {scores(_TEST + " AND label IN (1, 3)")},
margins AS (
    SELECT texts.label, round(max(score) FILTER (scores.label = 3)
                              - max(score) FILTER (scores.label = 1), 6) AS margin
    FROM texts LEFT JOIN scores USING (id) GROUP BY id, texts.label),
ranked AS (
    SELECT *, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS place
    FROM margins)
SELECT count(*) FILTER (label = 1) AS n_bad, count(*) FILTER (label = 3) AS n_good,
       if(n_bad * n_good * count(margin) = 0, NULL,
          (sum(place) FILTER (label = 3) - n_good * (n_good + 1) / 2) / n_bad / n_good) AS auc,
       if(auc IS NULL, NULL, avg(((margin > 0) = (label = 3))::INTEGER)) AS accuracy
FROM ranked
"""

CONFIDENCE_CALIBRATION = f"""
WITH {model(_TRAIN)}, {scores(_TEST)}
SELECT least(round(probability * 1e9)::BIGINT // 100000000, 9)::INTEGER AS band,
       count(*) AS n_reviews, count(*) FILTER (prediction = label) AS n_correct,
       avg(probability) AS mean_confidence, n_correct / n_reviews AS accuracy
FROM texts JOIN predictions USING (id) GROUP BY band
"""

_SMOOTHINGS = " UNION ALL ".join(
    _accuracy_sql(f"{smoothing}::DOUBLE AS smoothing", model(_TRAIN, smoothing))
    for smoothing in (0.01, 0.1, 0.5, 1, 2, 5)
)

TUNE_SMOOTHING = f"""
SELECT *, row_number() OVER (ORDER BY n_correct DESC, smoothing) = 1 AS is_best FROM ({_SMOOTHINGS})
"""


def _min_df_accuracy_sql(ratio: str) -> str:
    filtered_counts = f"""
        SELECT label, term, 1 AS weight FROM (SELECT label, unnest(tokens) AS term FROM examples)
        JOIN ({_TRAINING_DF}) USING (term) WHERE df > n_docs * {ratio}"""
    return _accuracy_sql(
        f"{ratio}::DOUBLE AS min_df_ratio, {_VOCAB_SIZE}",
        model(_TRAIN, counts=filtered_counts),
    )


TUNE_DF_CUT = " UNION ALL ".join(
    map(_min_df_accuracy_sql, ("0", "0.0001", "0.001", "0.01", "0.05"))
)

LEARNING_CURVE = " UNION ALL ".join(
    _accuracy_sql(
        f"{sixteenths} AS sixteenths, {_N_TRAIN}, {_VOCAB_SIZE}",
        model(f"{_TRAIN} AND (id % 80 + 80) % 80 < 5 * {sixteenths}"),
    )
    for sixteenths in (1, 2, 4, 8, 16)
)

_TF_EXPRS = {"raw": "tf", "binary": "1", "augmented": "(0.5 + 0.5 * tf / max_tf)"}
_IDF_EXPRS = {
    "none": "1",
    "all": "log10(n_docs / df)",
    "frequent": "if(df > n_docs * 0.05, log10(n_docs / df), 0)",
}


def _weighting_accuracy_sql(tf_kind: str, idf_kind: str) -> str:
    train_weights, test_weights = (
        f"""SELECT id, label, term, {_TF_EXPRS[tf_kind]} * {_IDF_EXPRS[idf_kind]} AS weight
            FROM (SELECT *, count(*) AS tf, max(count(*)) OVER (PARTITION BY id) AS max_tf
                  FROM (SELECT id, label, unnest(tokens) AS term FROM {table})
                  GROUP BY id, label, term)
            JOIN ({_TRAINING_DF}) USING (term)"""
        for table in ("examples", "texts")
    )
    columns = f"'{tf_kind}' AS tf_kind, '{idf_kind}' AS idf_kind"
    return _accuracy_sql(
        columns,
        model(_TRAIN, counts=train_weights),
        scores(_TEST, features=test_weights),
    )


COMPARE_TERM_WEIGHTINGS = " UNION ALL ".join(
    _weighting_accuracy_sql(*params) for params in product(_TF_EXPRS, _IDF_EXPRS)
)


def _token_rules_accuracy_sql(drop_empty: bool, negation: bool, stemming: bool) -> str:
    query = _TITLES
    if drop_empty:
        query = f"SELECT * REPLACE (list_filter(tokens, lambda t: t <> '') AS tokens) FROM ({query})"
    query = mark_negation_sql(query) if negation else query
    query = stem_tokens_sql(query) if stemming else query
    param_columns = (
        f"{drop_empty} AS drop_empty, {negation} AS negation, {stemming} AS stemming"
    )
    return _accuracy_sql(
        f"{param_columns}, {_VOCAB_SIZE}",
        f"treated AS ({query}), {model('SELECT * FROM treated WHERE id % 5 <> 0')}",
        scores("SELECT * FROM treated WHERE id % 5 = 0"),
    )


COMPARE_TOKEN_RULES = " UNION ALL ".join(
    _token_rules_accuracy_sql(*params) for params in product((False, True), repeat=3)
)

_TEXT_SOURCES = {
    "title": tokens("title"),
    "body": tokens("body"),
    "both": f"{tokens('title')} || {tokens('body')}",
}


def _training_input_accuracy_sql(text_source: str, keep_unrated: bool) -> str:
    query = f"SELECT review_id AS id, label, {_TEXT_SOURCES[text_source]} AS tokens FROM reviews"
    return _accuracy_sql(
        f"'{text_source}' AS text_source, {keep_unrated} AS keep_unrated, {_VOCAB_SIZE}",
        model(f"{query} WHERE id % 5 <> 0 AND (label <> 0 OR {keep_unrated})"),
        scores(f"{query} WHERE id % 5 = 0 AND label <> 0"),
    )


COMPARE_TRAINING_INPUTS = " UNION ALL ".join(
    _training_input_accuracy_sql(*params)
    for params in product(_TEXT_SOURCES, (False, True))
)

_POSTS = tokenize_sql(
    "SELECT example_id AS id, label, text FROM labelled_posts WHERE label NOT NULL"
)
_REVIEW_EXAMPLES = f"SELECT label, tokens FROM ({_TITLES})"
_POST_EXAMPLES = f"SELECT label, tokens FROM ({_POSTS}) WHERE id % 5 <> 0"
_TRAINING_SETS = {
    "reviews": _REVIEW_EXAMPLES,
    "posts": _POST_EXAMPLES,
    "both": f"{_REVIEW_EXAMPLES} UNION ALL {_POST_EXAMPLES}",
}

POST_TRANSFER_ACCURACY = " UNION ALL ".join(
    _accuracy_sql(
        f"'{source}' AS trained_on, {_N_TRAIN}",
        model(query),
        scores(f"{_POSTS} WHERE id % 5 = 0"),
    )
    for source, query in _TRAINING_SETS.items()
)
