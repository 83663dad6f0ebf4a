"""Tests for the predefined queries on the sample tables, against reference SQL where possible."""

import hashlib
import html
import re

import pytest

from reelmood.llm import queries, queries_sql
from reelmood.session import temporary_settings
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.test_repeats import brute_force_repeats

TABLES = ("documents", "pages", "embeddings", "benchmark")
ALL_QUERIES = (
    queries.nearest_neighbours,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.page_main_text,
    queries.language_model_scores,
    queries.archived_pages,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.document_shards,
)


@pytest.fixture(autouse=True)
def with_code_generation(spark):
    with temporary_settings(spark, {"spark.sql.codegen.wholeStage": "true"}):
        yield


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        empty_df = queries.read_input(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["scores", "archive", "contamination", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)


def test_nearest_neighbours_meet_target_recall(spark, sample_dir):
    exact_neighbours = run_sql(queries_sql.EXACT_NEIGHBOURS, sample_dir).to_pylist()
    expected = {
        (row["query_id"], row["vec_id"]): row["score"] for row in exact_neighbours
    }
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    matches = [
        score == pytest.approx(expected.get((query_id, vec_id), -1))
        for query_id, vec_id, score in actual
    ]
    assert len(actual) == len(expected) and sum(matches) >= 0.95 * len(expected)


def test_repeated_passages_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_sorted_rows(
        queries.read_input(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest.hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_segments) in zip(
            rows, brute_force_repeats(rows, 400)
        )
        for digest in [hashlib.sha256(b"".join(retained_segments))]
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


def test_main_text_matches_article_content(spark, sample_dir):
    expected = []
    for page_id, page in collect_sorted_rows(
        queries.read_input(spark, sample_dir, "pages"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert (
        collect_sorted_rows(
            queries.page_main_text(spark, sample_dir), "page_id", "text"
        )
        == expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = queries.read_input(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    pairs = collect_sorted_rows(
        predictions_df.join(docs_df, "doc_id"), "lang", "lang_pred"
    )
    assert len(pairs) > 100 and sum(
        label == pred for label, pred in pairs
    ) >= 0.97 * len(pairs)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
