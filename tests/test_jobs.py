"""CLI tests for the batch jobs: outputs, idempotent reruns and failure recovery."""

import gzip
import random

import pytest

from reelmood import cli
from reelmood.jobs import deliveries, training
from reelmood.jobs.corpus import merge_runs, read_merged_reviews
from reelmood.model.inspection import term_likelihoods
from reelmood.model.rules import TokenRules
from reelmood.queries import (
    classifier,
    classifier_sql,
    corpus_sql,
    crawl_sql,
    reception_sql,
    streams,
    streams_sql,
)
from reelmood.sources.corpus_files import read_lines
from reelmood.sources.model_store import load_model
from reelmood.sources.tables import read_table
from reelmood.sources.versioned import TableUnavailable, VersionedTable
from tests.brute_force import ReferenceNaiveBayes
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import at, line, write_tables

RUN_TIME = "2024-03-05T07:40"
RUN_FILE_NAME = "comments-20240305-0740.csv"


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run_cli


@pytest.fixture
def corpus(tmp_path):
    """Create a directory with one corpus file whose last line is deliberately truncated."""
    corpus_dir = tmp_path / "files"
    corpus_dir.mkdir()
    lines = [
        line(0, "the worst movie ever", 1),
        '1;m;v;9;3;"pure awesome";bare',
        "2;cut",
    ]
    (corpus_dir / "a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    return corpus_dir


def table(spark, path):
    return spark.read.parquet(str(path))


def read_output_lines(output_dir):
    return sorted(
        row
        for part in output_dir.glob("part-*")
        for row in part.read_text().splitlines()
    )


def stop(*args, **kwargs):
    raise SimulatedFailure


def test_build_corpus_is_idempotent_and_records_missing_pages(
    spark, run, awkward_dir, tmp_path
):
    for _ in range(2):
        run("build-corpus", data=awkward_dir, output=tmp_path, run_time=RUN_TIME)
    writable_sql = (
        f"""SELECT * FROM ({crawl_sql.BUILD_REVIEW_CORPUS}) WHERE url NOT LIKE '%"%'"""
    )
    n_reviews = run_sql(writable_sql, awkward_dir).num_rows
    assert table(spark, tmp_path / "_quarantine" / RUN_FILE_NAME).count() == 1
    assert (
        collect_sorted_rows(read_lines(spark, tmp_path), "file_name")
        == [(RUN_FILE_NAME,)] * n_reviews
    )
    missing_pages_df = table(spark, tmp_path / "_missing_pages" / RUN_FILE_NAME)
    assert_same_rows(missing_pages_df, run_sql(crawl_sql.CRAWL_BACKLOG, awkward_dir))


def test_backlog_writes_one_url_per_line(run, awkward_dir, tmp_path):
    run("backlog", data=awkward_dir, output=tmp_path)
    expected = run_sql(crawl_sql.CRAWL_BACKLOG, awkward_dir)["url"].to_pylist()
    assert read_output_lines(tmp_path / "work_list") == sorted(expected)


def test_export_and_load_round_trip_is_lossless(spark, run, awkward_dir, tmp_path):
    run("export-corpus", data=awkward_dir, output=tmp_path / "files", run_time=RUN_TIME)
    run("load-corpus", corpus=tmp_path / "files", output=tmp_path)
    quarantined_df = table(
        spark, tmp_path / "files" / "_quarantine" / RUN_FILE_NAME
    ).drop("problem")
    loaded_df = table(spark, tmp_path / "reviews").drop("file_name")
    reviews_df = read_table(spark, awkward_dir, "reviews")
    assert_same_rows(loaded_df.union(quarantined_df).fillna(""), reviews_df.fillna(""))


def test_load_corpus_quarantines_malformed_lines_with_file_name(
    spark, run, corpus, tmp_path
):
    run("load-corpus", corpus=corpus, output=tmp_path)
    assert collect_sorted_rows(table(spark, tmp_path / "reviews"), "body") == [
        ("bare",),
        ("body",),
    ]
    assert collect_sorted_rows(table(spark, tmp_path / "quarantine")) == [
        ("a.csv.gz", "2;cut", "not seven well-formed fields")
    ]


def test_classify_writes_report_and_unknown_terms(spark, run, corpus, tmp_path):
    data_dir = write_tables(
        tmp_path, {"phrases": [(1, "Worst film, film!"), (2, "awesome")]}
    )
    run("classify", corpus=corpus, data=data_dir, output=tmp_path)
    assert read_output_lines(tmp_path / "report") == [
        "Result for 'Worst film, film!': 1.0",
        "Result for 'awesome': 3.0",
    ]
    predictions_df = table(spark, tmp_path / "predictions")
    assert collect_sorted_rows(predictions_df, "phrase_id", "unknown_terms") == [
        (1, ["film"]),
        (2, []),
    ]
    assert collect_sorted_rows(table(spark, tmp_path / "unknown_terms")) == [
        (1, "film")
    ]
    assert collect_sorted_rows(table(spark, tmp_path / "quarantine"), "raw_line") == [
        ("2;cut",)
    ]


def test_restart_rebuilds_partial_corpus_and_reuses_complete_corpus(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    partial_dir = tmp_path / "corpus" / RUN_FILE_NAME
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-00000.txt").write_text(line(0, "half written", 9))
    expected = run_sql(classifier_sql.PAGES_TO_PREDICTIONS, awkward_dir)
    for _ in range(2):
        run(
            "pages-to-predictions", data=awkward_dir, output=tmp_path, run_time=RUN_TIME
        )
        assert_same_rows(table(spark, tmp_path / "predictions"), expected)
        monkeypatch.setattr(training, "build_corpus", stop)


def test_saved_model_preserves_settings(spark, run, awkward_dir, tmp_path):
    run(
        "train",
        "--negation",
        "--stemming",
        data=awkward_dir,
        model=tmp_path,
        smoothing=0.5,
    )
    model = load_model(spark, tmp_path)
    assert (model.rules, model.summary.smoothing) == (
        TokenRules(negation=True, stemming=True),
        0.5,
    )


def test_ask_prints_weighted_model_predictions_in_input_order(run, tmp_path, capsys):
    titles = {1: "the worst movie ever", 3: "pure awesome"}
    reviews = [
        (label, "m", "u", 5, label, title, "") for label, title in titles.items()
    ]
    data_dir = write_tables(tmp_path, {"reviews": reviews})
    run("train", data=data_dir, model=tmp_path / "model", tf="binary", idf="all")
    texts = ["Awesome, awesome, awesome? Worst movie ever", "So awesome!"]
    run("ask", *texts, model=tmp_path / "model")
    assert capsys.readouterr().out.splitlines() == [
        "Result for 'Awesome, awesome, awesome? Worst movie ever': 1.0",
        "Result for 'So awesome!': 3.0",
        "  unknown term: 'so'",
    ]


def test_handles_corpus_with_1000_labels(spark, run, tmp_path):
    rng = random.Random(0)
    file_names = ("comments-20240301-0900.csv", "comments-20240304-0900.csv")
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(3)) for _ in range(1510)]
    lines = [
        (file_names[n >= 20], n, line(n, text, n % 1000))
        for n, text in enumerate(texts[10:])
    ]
    posts = [
        (n, n, None, at(5 * n), None, "en", text) for n, text in enumerate(texts[:10])
    ]
    phrases = list(enumerate([*texts[:10], "unheard"]))
    data_dir = write_tables(
        tmp_path, {"corpus_lines": lines, "posts": posts, "phrases": phrases}
    )
    for query, sql in [
        (classifier.update_model_by_run, classifier_sql.UPDATE_MODEL_BY_RUN),
        (streams.stream_with_model_refresh, streams_sql.STREAM_WITH_MODEL_REFRESH),
    ]:
        assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))

    (tmp_path / "all.csv").write_text("\n".join(raw_line for _, _, raw_line in lines))
    run("classify", corpus=tmp_path / "all.csv", data=data_dir, output=tmp_path / "out")
    examples = [(n % 1000, text) for n, text in enumerate(texts[10:])]
    assert collect_sorted_rows(
        table(spark, tmp_path / "out/predictions"), "phrase_id", "prediction"
    ) == [(n, ReferenceNaiveBayes(examples).predict(text)) for n, text in phrases]


def test_pending_files_are_batched_with_large_history_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "FILES_PER_DELIVERY", 2)
    files_df = spark.range(100_005).selectExpr(
        "format_string('%06d.csv', id) AS file_name"
    )
    files_df.filter("file_name < '100000'").write.parquet(
        f"{tmp_path}/files/delivery=1"
    )
    VersionedTable(spark, tmp_path).replace(files_df.limit(0), delivery=1)
    pending = deliveries.iter_pending_batches(files_df, tmp_path, n_deliveries=1)
    assert [(batch.number, batch.lines.count()) for batch in pending] == [
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_retraining_supersedes_previous_files(run, awkward_dir, tmp_path, capsys):
    run("train", data=awkward_dir, model=tmp_path)
    previous_files = sorted(map(str, tmp_path.glob("data/*/*.parquet")))
    run(
        "train",
        "--text",
        "title",
        "body",
        data=awkward_dir,
        model=tmp_path,
        hash_slots=64,
    )
    run("superseded", table=tmp_path)
    assert previous_files and capsys.readouterr().out.split() == previous_files


def test_model_from_interrupted_training_is_rejected(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    paths = {"data": awkward_dir, "model": tmp_path / "model"}
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("reelmood.sources.folders.Folder.create_text", stop)
        run("train", **paths)
    with pytest.raises(TableUnavailable):
        load_model(spark, paths["model"])
    with pytest.raises(SystemExit, match="1"):
        run("score", **paths, output=tmp_path)
    run("train", **paths)
    run("score", **paths, output=tmp_path)
    expected = run_sql(classifier_sql.SCORE_WITH_SAVED_MODEL, awkward_dir)
    assert_same_rows(table(spark, tmp_path / "scores"), expected)


def test_update_model_skips_processed_files(spark, run, corpus, tmp_path):
    model_dir = tmp_path / "model"
    run("update-model", corpus=corpus, model=model_dir)
    (corpus / "a.csv.gz").write_bytes(b"unreadable from now on")
    (corpus / "b.csv").write_text(
        line(0, "awesome awesome", "3.0") + "\n" + line(1, "ok", 2)
    )
    for _ in range(2):
        run("update-model", corpus=corpus, model=model_dir)
    counts_df = term_likelihoods(load_model(spark, model_dir)).filter(
        "occurrences > 0 AND label > 1"
    )
    assert collect_sorted_rows(counts_df, "label", "term", "occurrences") == [
        (2.0, "ok", 1),
        (3.0, "awesome", 3),
        (3.0, "pure", 1),
    ]
    assert VersionedTable(spark, model_dir).current().number == 2
    assert collect_sorted_rows(table(spark, model_dir / "quarantine"), "raw_line") == [
        ("2;cut",)
    ]


def test_newer_run_replaces_whole_pages(spark, run, corpus, tmp_path):
    run("merge-runs", corpus=corpus, output=tmp_path / "merged")
    (corpus / "a.csv.gz").write_bytes(b"unreadable from now on")
    (corpus / "b.csv").write_text(
        "\n".join([line(0, "new"), line(1, "newer"), line(0, "new")])
    )
    run("merge-runs", corpus=corpus, output=tmp_path / "merged")
    assert collect_sorted_rows(
        read_merged_reviews(spark, tmp_path / "merged"), "url", "pos", "title"
    ) == [
        ("u", 0, "new"),
        ("u", 1, "newer"),
        ("v", 0, "pure awesome"),
    ]


def test_merge_handles_out_of_order_runs_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, awkward_dir, "corpus_lines")
    merge_runs(lines_df.filter("file_name LIKE '%0306%'"), tmp_path)
    rows_before_failure = collect_sorted_rows(read_merged_reviews(spark, tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("reelmood.sources.folders.Folder.create_text", stop)
        merge_runs(lines_df, tmp_path)
    assert (
        collect_sorted_rows(read_merged_reviews(spark, tmp_path)) == rows_before_failure
    )

    merge_runs(lines_df, tmp_path)
    expected = run_sql(corpus_sql.MERGE_CORPUS_RUNS, awkward_dir)
    assert_same_rows(read_merged_reviews(spark, tmp_path), expected)
    invalid_counts = run_sql(corpus_sql.VALIDATE_CORPUS_FILES, awkward_dir)[
        "n_invalid"
    ].to_pylist()
    assert table(spark, tmp_path / "quarantine").count() == sum(invalid_counts)


def test_publishing_is_idempotent(spark, run, awkward_dir, tmp_path):
    paths = {"data": awkward_dir, "model": tmp_path / "model"}
    run("train", **paths)
    for command in ("daily-trend", "weekend-ranking") * 2:
        run(command, **paths, output=tmp_path)
    trend = run_sql(reception_sql.RECEPTION_DAILY_TREND, awkward_dir)
    assert (tmp_path / "daily_trend" / "post_day=2024-03-04").is_dir()
    assert_same_rows(
        table(spark, tmp_path / "daily_trend").select(trend.column_names), trend
    )
    ranking = run_sql(reception_sql.WEEKEND_PREMIERE_RANKING, awkward_dir)
    assert_same_rows(table(spark, tmp_path / "weekend_ranking"), ranking)


def test_query_command_writes_builtin_query_result(spark, run, awkward_dir, tmp_path):
    run("query", "select_titles", data=awkward_dir, output=tmp_path)
    expected = run_sql(crawl_sql.SELECT_TITLES, awkward_dir)
    assert_same_rows(table(spark, tmp_path / "select_titles"), expected)


def test_streaming_jobs_run_from_cli(spark, run, awkward_dir, corpus, tmp_path):
    model_dir = tmp_path / "model"
    run("train", data=awkward_dir, model=model_dir)
    run(
        "stream-reception",
        "running",
        data=awkward_dir,
        model=model_dir,
        output=tmp_path / "a",
    )
    run("stream-wording", data=awkward_dir, model=model_dir, output=tmp_path / "b")
    run("stream-pages", data=awkward_dir, output=tmp_path / "c")
    run("stream-refreshed", data=awkward_dir, corpus=corpus, output=tmp_path / "d")
    run(
        "stream-edits",
        data=awkward_dir,
        model=model_dir,
        output=tmp_path / "e",
        keep_versions=1,
    )
    run("backfill", data=awkward_dir, model=model_dir, table=tmp_path / "d/predictions")
    for table_path in ("a/totals", "b/rates", "c/pages", "d/predictions", "e/mentions"):
        assert VersionedTable(spark, tmp_path / table_path).read().count()
