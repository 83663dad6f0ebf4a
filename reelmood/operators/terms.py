"""Term statistics for a text column: counts, postings, frequencies, IDF weights and stems.

Operators that return rows per document take the text column's name and keep all other columns of
``docs`` to identify the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.morphology import is_negated, mark_negation, stem
from reelmood.functions.text import distinct_terms, normalize, tokenize
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import (
    SizedDataFrame,
    broadcast_limit,
    skew_safe_join,
    checkpoint_with_size,
    estimated_bytes_sql,
)
from reelmood.plans.numbering import quantize_for_ranking, top_places
from reelmood.plans.pieces import SaltingPlan, plan_salting
from reelmood.plans.small import sql_double

# A term is frequent if it appears in strictly more than this fraction of the documents.
FREQUENT_SHARE = 0.05

# Approximate bytes of text per distinct term. Used only for task sizing.
_TEXT_BYTES_PER_COUNT = 16

# A task keeps the common terms in memory while sorting its counts. Capping them at this fraction
# of the broadcast limit keeps memory usage below that of the counting stage.
_COMMON_WORDS_SHARE = 0.25


def idf_sql(df: str, n_docs: int) -> str:
    """Return SQL for the unsmoothed base-10 IDF, which is 0 for a term in every document."""
    return f"log10({n_docs} / {df})"


def is_frequent_sql(df: str, n_docs: int, share: float = FREQUENT_SHARE) -> str:
    """Return a SQL predicate that checks whether a document frequency exceeds the threshold."""
    return f"{df} > {sql_double(n_docs * share)}"


def tf_weight_exprs() -> dict[str, Column]:
    """Return the TF weighting schemes as expressions over ``tf`` and ``max_tf``."""
    return {
        "raw": F.expr("double(tf)"),
        "binary": F.lit(1.0),
        "augmented": F.expr("0.5D + 0.5D * tf / max_tf"),
    }


def tokenize_documents(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text column with its ``normalized`` form, ``tokens`` and distinct ``terms``."""
    tokenized = docs.withColumns(
        {"normalized": normalize(text), "tokens": tokenize(text)}
    )
    return tokenized.withColumn("terms", distinct_terms("tokens")).drop(text)


def tokenize_with_negation(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text column with negation-marked ``tokens`` and an ``n_negated`` count."""
    tokenized = docs.withColumn("tokens", mark_negation(tokenize(text))).drop(text)
    return tokenized.withColumn("n_negated", F.size(F.filter("tokens", is_negated)))


def text_to_bag_of_words(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text column with its bag of words (see ``add_bag_of_words``)."""
    return add_bag_of_words(docs, tokenize(text)).drop(text)


def add_bag_of_words(docs: DataFrame, tokens: Column) -> DataFrame:
    """Add ``bag``, an array of ``(term, tf)`` sorted by term, and its highest count, ``max_tf``.

    Counts come from run-length encoding the sorted tokens, which avoids a shuffle.
    """
    # A lambda over a one-element array binds a value to a name, so it is evaluated once per row.
    bag_sql = """
        transform(array(sort_array(_tokens)), sorted -> transform(
            array(array_compact(transform(sorted, (t, i) -> if(t = get(sorted, i + 1), NULL, i)))),
            ends -> transform(ends, (last, run) -> named_struct(
                'term', sorted[last], 'tf', last - coalesce(get(ends, run - 1), -1L)))
        )[0])[0]"""
    return (
        docs.withColumn("_tokens", tokens)
        .selectExpr("*", f"{bag_sql} AS bag")
        .selectExpr("*", "array_max(bag.tf) AS max_tf")
        .drop("_tokens")
    )


def explode_term_counts(docs: DataFrame, text: str) -> DataFrame:
    """Explode each bag of words to one row per term, or one row of nulls if it has no tokens."""
    return (
        text_to_bag_of_words(docs, text)
        .selectExpr("*", "inline_outer(bag)")
        .drop("bag")
    )


def compute_term_frequency(docs: DataFrame, text: str) -> DataFrame:
    """Return one row per document and distinct ``term``, with its raw count ``tf``."""
    return explode_term_counts(docs, text).filter("term IS NOT NULL").drop("max_tf")


def build_inverted_index(docs: DataFrame, text: str) -> DataFrame:
    """Build an inverted index with one row per distinct ``term`` and document."""
    return docs.select(
        F.explode(F.array_distinct(tokenize(text))).alias("term"), "*"
    ).drop(text)


def compute_document_frequency(docs: DataFrame, text: str) -> DataFrame:
    """Return each ``term`` with ``df``, the number of documents that contain it."""
    return (
        build_inverted_index(docs.select(text), text)
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def filter_frequent_terms(
    doc_freqs: DataFrame, n_docs: int, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Filter the output of ``compute_document_frequency`` to the terms above the threshold."""
    return doc_freqs.filter(is_frequent_sql("df", n_docs, share))


def build_idf_table(
    docs: DataFrame, text: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return the frequent terms with their ``df`` and ``idf``."""
    n_docs = docs.count()
    frequent_terms = filter_frequent_terms(
        compute_document_frequency(docs, text), n_docs, share
    )
    return frequent_terms.withColumn("idf", F.expr(idf_sql("df", n_docs)))


def corpus_stats(
    docs: DataFrame, text: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Compute one row of corpus summary statistics in a single pass."""
    # Trailing empty tokens are dropped, so a text has a word if and only if its last token is one.
    by_term = (
        docs.select(
            F.posexplode_outer(F.reverse(tokenize(text))).alias("from_end", "term")
        )
        .groupBy("term")
        .agg(
            F.count("term").alias("n"),
            F.expr("count_if(coalesce(from_end, 0) = 0) AS n_last"),
        )
    )
    totals = by_term.selectExpr(
        "coalesce(sum(n_last), 0) AS n_docs",
        "coalesce(sum(n), 0) AS n_tokens",
        "coalesce(sum(n) FILTER (WHERE term = ''), 0) AS n_empty_tokens",
        "count(term) AS vocab_size",
        "coalesce(sum(n_last) FILTER (WHERE coalesce(term, '') = ''), 0) AS n_wordless",
    )
    threshold = (F.col("n_docs") * share).alias("df_threshold")
    return totals.select("n_docs", threshold, *totals.columns[1:])


def compute_tfidf_weights(
    docs: DataFrame, text: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return term frequencies with a TF-IDF weight per TF scheme and an ``is_frequent`` flag."""
    n_docs = docs.count()
    joined = skew_safe_join(
        explode_term_counts(docs, text),
        checkpoint_with_size(compute_document_frequency(docs, text)),
        ["term"],
    )
    idf = F.expr(idf_sql("df", n_docs))
    return joined.select(
        *(column for column in docs.columns if column != text),
        "term",
        "tf",
        *(
            (tf * idf).alias(f"{scheme}_weight")
            for scheme, tf in tf_weight_exprs().items()
        ),
        F.expr(is_frequent_sql("df", n_docs, share)).alias("is_frequent"),
    )


def build_stem_table(docs: DataFrame, *texts: str) -> DataFrame:
    """Return each ``term`` with its ``stem``, ``occurrences`` and total ``stem_occurrences``."""
    counts = (
        docs.select(F.explode(F.concat(*map(tokenize, texts))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )
    # A stem has only a few inflections, so window partitions stay small.
    return counts.select("term", stem("term").alias("stem"), "occurrences").withColumn(
        "stem_occurrences", F.sum("occurrences").over(Window.partitionBy("stem"))
    )


def extract_key_terms(
    docs: DataFrame, group_col: str, text: str, places: int = 10
) -> DataFrame:
    """Return each group's top terms by TF-IDF, treating each group as one document.

    Large groups are salted for partial counting and ranking, so no task holds all of their terms.
    Common terms are ranked in the task that counted them, and only the top ones are shuffled.
    """
    n_groups = docs.select(group_col).distinct().count()
    salting_plan = plan_salting(
        docs, [group_col], F.octet_length(text) / _TEXT_BYTES_PER_COUNT
    )
    counts = _count_terms_by_group(docs, group_col, text, salting_plan)
    doc_freqs = checkpoint_with_size(
        counts.groupBy("term").agg(F.count("*").alias("df"))
    )
    min_common_freq = _min_df_for_broadcast(doc_freqs)
    common_terms = F.broadcast(doc_freqs.rows.filter(f"df >= {min_common_freq}"))
    order_by = [quantize_for_ranking("weight").desc(), "term"]

    def add_tfidf_weight(term_counts: DataFrame) -> DataFrame:
        # The many terms unique to one group are omitted from the lookups, so a null df means 1.
        distinctive_terms = term_counts.fillna({"df": 1}).filter(F.col("df") < n_groups)
        return distinctive_terms.withColumn(
            "weight", F.expr(f"tf * {idf_sql('df', n_groups)}")
        )

    if min_common_freq == 2:
        candidates = add_tfidf_weight(counts.join(common_terms, "term", "left"))
    else:
        rare_counts = materialize(counts.join(common_terms, "term", "anti"))
        rare_doc_freqs = doc_freqs.derive(
            doc_freqs.rows.filter(f"df > 1 AND df < {min_common_freq}")
        )
        salted = salting_plan.dealt(
            skew_safe_join(rare_counts, rare_doc_freqs, ["term"], "left")
        )
        rare_candidates = top_places(
            add_tfidf_weight(salted), [group_col, "_salt"], order_by, places
        )
        common_candidates = add_tfidf_weight(counts.join(common_terms, "term"))
        candidates = common_candidates.union(
            rare_candidates.select(common_candidates.columns)
        )
    ranked = top_places(candidates, [group_col], order_by, places)
    return ranked.select(group_col, "place", "term", "tf", "weight")


def _min_df_for_broadcast(doc_freqs: SizedDataFrame) -> int:
    """Return the minimum ``df`` (a power of two, at least 2) that keeps the broadcast small."""
    remaining_bytes = broadcast_limit(doc_freqs.rows.sparkSession) * _COMMON_WORDS_SHARE
    bucket_sizes = doc_freqs.rows.groupBy(F.length(F.bin("df"))).agg(
        F.expr(estimated_bytes_sql(doc_freqs.rows))
    )
    for bit_length, n_bytes in sorted(bucket_sizes.collect(), reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return 2**bit_length
    return 2


def _count_terms_by_group(
    docs: DataFrame, group_col: str, text: str, salting_plan: SaltingPlan
) -> DataFrame:
    """Materialize the total count ``tf`` for each group and non-empty ``term``."""
    texts = salting_plan.dealt(docs.select(group_col, F.col(text).alias("_text")))
    if not salting_plan.n_tasks:
        # Ranking needs each salt bucket's counts co-located, and texts are cheaper to shuffle than
        # counts. A task then holds both partial and final counts, so use two partitions per core.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        texts = texts.repartition(2 * n_cores, group_col, "_salt")
    counts_by_salt = materialize(
        texts.select(
            group_col, "_salt", "_n_salts", F.explode(tokenize("_text")).alias("term")
        )
        .filter("term != ''")
        .groupBy(group_col, "_salt", "_n_salts", "term")
        .agg(F.count("*").alias("tf"))
        .drop("_salt")
    )
    partial_counts = salting_plan.in_tasks(
        counts_by_salt.filter("_n_salts > 1"), group_col, "term"
    )
    merged_counts = materialize(
        partial_counts.groupBy(group_col, "term").agg(F.sum("tf").alias("tf"))
    )
    return (
        counts_by_salt.filter("_n_salts = 1")
        .drop("_n_salts")
        .unionByName(merged_counts)
    )
