"""End-to-end tests for the five pipeline stages, using a corpus with one test case per stage."""

import pytest

import corpus_pipeline
from reelmood.llm.staging import store
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, add_conflicting_columns
from tests.made_up import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(100, 20)
PASSAGE = generate_text(101, 51)
TEXTS = {
    1: generate_text(1, 300),
    2: "1234 5678",
    3: generate_text(3, 300),
    4: generate_text(3, 300),
    5: f"{generate_text(3, 300)} extra",
    6: f"{generate_text(6, 200)} {PASSAGE}",
    7: f"{PASSAGE}\n{generate_text(7, 200)}",
    8: f"{generate_text(8, 200)} {QUESTION.title()} {generate_text(9, 10)}".replace(
        "É", "é"
    ),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = frame(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    rows = [
        (n, text, "aa", None, text and len(text) or None) for n, text in TEXTS.items()
    ]
    rows += [(n, text, None, "odd", None) for n, text in make_edge_case_rows()]
    docs_df = add_conflicting_columns(frame(spark, rows, SCHEMA))
    dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == dtypes
        ids_by_stage.append(
            [n for (n,) in collect_sorted_rows(docs_df, "doc_id") if n in TEXTS]
        )
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 6, 7, 8],
        [1, 3, 6, 7, 8],
        [1, 3, 6, 7],
    ]

    expected_texts = [
        TEXTS[1],
        TEXTS[3],
        f"{generate_text(6, 200)} ",
        f"\n{generate_text(7, 200)}",
    ]
    assert collect_sorted_rows(
        docs_df.filter("doc_id BETWEEN 1 AND 8"), "doc_id", "text", "n_chars"
    ) == [(n, text, len(text)) for n, text in zip(ids_by_stage[-1], expected_texts)]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, data_dir):
    frame(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_checkpointed_run_resumes_from_failed_stage(spark, data_dir, monkeypatch):
    def filter_stage(spark, docs_df, data_dir):
        return docs_df.filter("id < 4")

    def failing_stage(spark, docs_df, data_dir):
        return docs_df.selectExpr("if(id < 3, id, raise_error('stopped')) AS id")

    spark.range(8).write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/output")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", filter_stage)]
    )
    report_df = corpus_pipeline.run_with_checkpoints(
        spark, data_dir, f"{data_dir}/output"
    )
    assert collect_sorted_rows(report_df) == [(1, "first", 8, 4), (2, "second", 4, 4)]
