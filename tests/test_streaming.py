"""Tests for streaming jobs with incremental, out-of-order and duplicate input, and restarts."""

import os
import random
import uuid
from contextlib import contextmanager
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reelmood.jobs.backfill import backfill_predictions
from reelmood.model.bayes import CLASSES_AS_COLUMNS, fit
from reelmood.queries import streams_sql
from reelmood.queries.inputs import read_crawled_pages
from reelmood.queries.reception_sql import RECEPTION_WITH_HASHTAG_EDITS
from reelmood.session import temporary_settings
from reelmood.sources.corpus_files import Corpus
from reelmood.sources.model_store import load_model
from reelmood.sources.tables import SCHEMAS, read_table, stream_table
from reelmood.streaming import reception
from reelmood.streaming.board import WeekendBoard
from reelmood.streaming.edits import EditedMentions
from reelmood.streaming.pages import PageUpsert
from reelmood.streaming.refresh import RefreshedSentiment
from reelmood.streaming.wording import UnknownTokenRate
from tests.compare import (
    assert_same_rows,
    iter_executed_plans,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import at, make_edge_case_tables, frame, line, write_rows


class FileStreamFeeder:
    """Feeds a streaming source by writing one Parquet file at a time to its directory."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.files = base_dir / f"{table}.parquet"
        self.files.mkdir()
        self.stream = stream_table(spark, base_dir, table, files_per_batch=1)

    def deliver(self, rows):
        write_rows(
            self.files / f"{len(list(self.files.iterdir()))}.parquet", self.table, rows
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return fit(read_table(spark, awkward_dir, "reviews"), "title")


@pytest.fixture
def posts(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path, "posts")


@pytest.fixture
def new_job(spark, awkward_dir, model, tmp_path):
    premieres_df = read_table(spark, awkward_dir, "premieres")
    return lambda job_cls: job_cls(model, premieres_df, tmp_path / "out")


def make_post(post_id, hours, text, received=None):
    return (
        post_id,
        post_id,
        at(hours),
        at(received or hours),
        None,
        "en",
        f"{text} #alpha",
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the query plans executed in the block."""
    plans, job_tag = [], uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield plans
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    plans.extend(iter_executed_plans(spark, job_tag))


def run_with_injected_failure(job_factory, feeder):
    """Stream a table in three shuffled batches, failing and restarting after the second write."""
    rows = make_edge_case_tables()[feeder.table]
    random.Random(0).shuffle(rows)
    feeder.deliver(rows[0::3])
    feeder.deliver(rows[1::3])
    failing_job = job_factory()
    original_process = failing_job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job.catch_up(feeder.stream)
    feeder.deliver(rows[2::3])
    restarted_job = job_factory()
    restarted_job.catch_up(feeder.stream)
    return restarted_job


@pytest.mark.parametrize(
    "kind, sql",
    [
        (reception.PostSentiment, streams_sql.STREAM_POST_SENTIMENT),
        (reception.RunningReception, streams_sql.STREAM_RUNNING_RECEPTION),
        (reception.SlidingReception, streams_sql.STREAM_SLIDING_RECEPTION),
        (reception.ReceptionSwings, streams_sql.STREAM_RECEPTION_SWINGS),
    ],
    ids=["sentiment", "running", "sliding", "swings"],
)
def test_streaming_reception_matches_batch_query(
    new_job, posts, awkward_dir, kind, sql
):
    job = run_with_injected_failure(partial(new_job, kind), posts)
    assert_same_rows(job.result(), run_sql(sql, awkward_dir))


def test_hourly_reception_quarantines_late_and_undated_posts(
    new_job, posts, awkward_dir
):
    job = run_with_injected_failure(partial(new_job, reception.HourlyReception), posts)
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_HOURLY_RECEPTION, awkward_dir)
    )
    quarantined_sql = """
        SELECT DISTINCT post_id, created_at, received_at, text FROM posts
        WHERE created_at IS NULL OR epoch(received_at) - epoch(created_at) > 3600"""
    assert_same_rows(job.set_aside(), run_sql(quarantined_sql, awkward_dir))


def test_unknown_token_rates(model, posts, awkward_dir, tmp_path, no_broadcasts):
    job = run_with_injected_failure(
        partial(UnknownTokenRate, model, tmp_path / "out"), posts
    )
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_UNKNOWN_TOKEN_RATE, awkward_dir)
    )


def test_upserts_pages_and_records_failed_fetches(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path, "review_pages")
    job = run_with_injected_failure(
        partial(PageUpsert, spark, tmp_path / "out"), feeder
    )
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_PAGES_UPSERT, awkward_dir)
    )
    failed_fetches_sql = (
        "SELECT * EXCLUDE (html) FROM review_pages WHERE coalesce(html, '') = ''"
    )
    assert_same_rows(job.failed_fetches(), run_sql(failed_fetches_sql, awkward_dir))


def test_persists_every_model_version_used(spark, posts, awkward_dir, tmp_path):
    read_lines = partial(read_table, spark, awkward_dir, "corpus_lines")
    job = run_with_injected_failure(
        partial(RefreshedSentiment, spark, read_lines, tmp_path / "out"), posts
    )
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_WITH_MODEL_REFRESH, awkward_dir)
    )
    saved_models = [load_model(spark, path) for path in tmp_path.glob("out/models/*")]
    training_sizes = {n for (n,) in collect_sorted_rows(job.result(), "n_examples")}
    assert training_sizes == {0, *(saved_model.n_docs for saved_model in saved_models)}


def test_corpus_file_added_mid_stream_takes_effect_next_day(spark, posts, tmp_path):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    (corpus_dir / "comments-20240303-0900.csv").write_text(line(0, "dull", 1))
    job = RefreshedSentiment(
        spark, partial(Corpus.in_folder, spark, corpus_dir), tmp_path / "out"
    )
    posts.deliver([make_post(1, 1, "fire")])
    job.catch_up(posts.stream)
    (corpus_dir / "comments-20240304-0900.csv").write_text(line(0, "fire", 3))
    posts.deliver([make_post(2, 23, "fire"), make_post(3, 24, "fire")])
    assert collect_sorted_rows(job.catch_up(posts.stream)) == [
        (1, 1, 1.0),
        (2, 1, 1.0),
        (3, 2, 3.0),
    ]


def test_late_files_refresh_model_and_backfill_rescores_posts(spark, posts, tmp_path):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    job = RefreshedSentiment(
        spark, partial(Corpus.in_folder, spark, corpus_dir), tmp_path / "out"
    )
    arrivals = [
        ("0303-0900", "dull", 1),
        ("0303-2300", "fire", 3),
        ("0301-0900", "fire fire", 2),
    ]
    for post_id, (crawl_start, title, label) in enumerate(arrivals):
        (corpus_dir / f"comments-2024{crawl_start}.csv").write_text(
            line(0, title, label)
        )
        posts.deliver([make_post(post_id, 100, "fire")])
        result_df = job.catch_up(posts.stream)
    assert collect_sorted_rows(result_df) == [(0, 1, 1.0), (1, 2, 3.0), (2, 3, 2.0)]

    posts_subset_df = read_table(spark, tmp_path, "posts").filter("post_id != 1")
    for _ in range(2):
        backfilled_df = backfill_predictions(
            tmp_path / "out/predictions", posts_subset_df, job.newest_model()
        )
        assert collect_sorted_rows(backfilled_df.drop("received_day")) == [
            (0, 1.0, 2.0, True),
            (1, 3.0, 3.0, False),
            (2, 2.0, 2.0, False),
        ]
    posts.deliver([make_post(3, 100, "dull")])
    assert collect_sorted_rows(job.catch_up(posts.stream), "prediction") == [
        (1.0,),
        (2.0,),
        (2.0,),
        (3.0,),
    ]


def test_counts_are_scanned_once_for_all_versions_and_once_per_model(
    spark, posts, tmp_path
):
    # Synthetic corpus lines and posts.
    rows = [
        (f"comments-2024030{day}-0900.csv", 1, line(0, "fire", day))
        for day in (3, 4, 5)
    ]
    read_lines = partial(frame, spark, rows, SCHEMAS["corpus_lines"])
    job = RefreshedSentiment(spark, read_lines, tmp_path / "out")
    posts.deliver([make_post(1, 1, "fire"), make_post(2, 25, "fire")])
    posts.deliver([make_post(3, 26, "fire")])
    with recorded_plans(spark) as plans:
        job.catch_up(posts.stream)
        posts_df = read_table(spark, tmp_path, "posts")
        backfill_predictions(tmp_path / "out/predictions", posts_df, job.newest_model())
    assert len(list(tmp_path.glob("out/models/*"))) == 3
    assert sum("ReadSchema: struct<day:date" in plan for plan in plans) == 1 + 3


@pytest.mark.parametrize("n_labels", [2, CLASSES_AS_COLUMNS, 2 * CLASSES_AS_COLUMNS])
def test_backfill_of_edge_case_posts_keeps_labels_from_all_days(
    spark, posts, tmp_path, n_labels
):
    # Synthetic corpus lines and posts, including malformed and duplicate records.
    first_day_lines = [
        line(0, "dull", "-0.5"),
        line(0, "dull", "-0.5"),
        None,
        "",
        "cut;short",
    ]
    lines_by_file = {
        "comments-20240303-0900.csv": first_day_lines,
        "comments-20240304-0900.csv": [line(0, f"word{n}", n) for n in range(n_labels)],
        "undated.csv": [line(0, "dull", 999)],
    }
    rows = [
        (name, *numbered_line)
        for name in lines_by_file
        for numbered_line in enumerate(lines_by_file[name], 1)
    ]
    read_lines = partial(frame, spark, rows, SCHEMAS["corpus_lines"])
    job = RefreshedSentiment(spark, read_lines, tmp_path / "out")
    valid_posts = [make_post(n, 1, f"word{n} " * 3) for n in range(n_labels)]
    posts.deliver(
        [
            *valid_posts,
            *valid_posts,
            (-1, 1, None, at(1), None, None, None),
            make_post(-2, -1, ""),
        ]
    )
    job.catch_up(posts.stream)
    posts_df = read_table(spark, tmp_path, "posts")
    backfilled_df = backfill_predictions(
        tmp_path / "out/predictions", posts_df, job.newest_model()
    )
    assert collect_sorted_rows(backfilled_df.drop("received_day")) == [
        (-2, None, -0.5, True),
        (-1, -0.5, -0.5, False),
        *((n, -0.5, n, True) for n in range(n_labels)),
    ]


def test_late_posts_retract_alert(new_job, posts):
    job = new_job(reception.ReceptionSwings)
    monday_posts = [make_post(n, 1, "great superb") for n in range(8)]
    tuesday_posts = [
        make_post(10 + n, 25, "great superb" if n else "awful worst") for n in range(8)
    ]
    posts.deliver(monday_posts + tuesday_posts)
    assert collect_sorted_rows(job.catch_up(posts.stream)) == [
        ("a", date(2024, 3, 5), 8, 0.75, 8, 1.0)
    ]
    posts.deliver([make_post(99, 25, "great superb", received=5000)])
    assert collect_sorted_rows(job.catch_up(posts.stream)) == []


def test_backdated_edit_adds_and_retracts_mentions(spark, model, posts, tmp_path):
    edits = FileStreamFeeder(spark, tmp_path, "hashtag_edits")
    premieres_df = frame(spark, [(1, "a", "PL", None, ["Alpha"])], SCHEMAS["premieres"])
    job = EditedMentions(model, premieres_df, edits.stream, tmp_path / "out")
    query = job.start(posts.stream, interval="100 milliseconds")

    def process_and_collect_mentions():
        query.processAllAvailable()
        return collect_sorted_rows(
            job.result(), "post_id", "movie_id", "matched_hashtags"
        )

    try:
        posts.deliver(
            [make_post(1, 1, "great #NEW #new"), make_post(2, 5, "awful #new")]
        )
        assert process_and_collect_mentions() == [
            (1, "a", ["alpha"]),
            (2, "a", ["alpha"]),
        ]
        edits.deliver([(1, "a", "New", True, at(0)), (3, "a", "ALPHA", False, at(5))])
        assert process_and_collect_mentions() == [
            (1, "a", ["alpha", "new"]),
            (2, "a", ["new"]),
        ]
        edits.deliver([(2, "a", "alpha", True, at(5)), (4, "a", "new", False, at(2))])
        assert process_and_collect_mentions() == [(1, "a", ["alpha", "new"])]
    finally:
        query.stop()


def test_batch_with_late_edits_computes_hashtag_states_once(
    spark, model, posts, tmp_path
):
    # Synthetic posts and edits.
    edits = FileStreamFeeder(spark, tmp_path, "hashtag_edits")
    write_rows(
        tmp_path / "premieres.parquet", "premieres", [(1, "a", "PL", None, ["alpha"])]
    )
    premieres_df = read_table(spark, tmp_path, "premieres")
    job = EditedMentions(model, premieres_df, edits.stream, tmp_path / "out")
    posts.deliver([make_post(1, 1, "great #new"), make_post(2, 9, "awful")])
    job.catch_up(posts.stream)
    edits.deliver([(1, "b", "new", True, at(0)), (2, "a", "alpha", False, at(9))])
    with recorded_plans(spark) as plans:
        result_df = job.catch_up(posts.stream)
    assert collect_sorted_rows(result_df, "post_id", "movie_id") == [(1, "a"), (1, "b")]
    assert sum("hashtags:array<string>" in plan for plan in plans) == 1
    # One scan caches the micro-batch, one reads its posts and one reads its edits.
    assert sum("InMemoryTableScan" in plan for plan in plans) == 3


def test_late_edits_with_nulls_duplicates_and_no_ops(spark, model, posts, tmp_path):
    # Synthetic posts and edits, including incomplete and duplicate records.
    edits = FileStreamFeeder(spark, tmp_path, "hashtag_edits")
    premieres_df = frame(
        spark, [(1, "a", "PL", None, ["alpha", None])], SCHEMAS["premieres"]
    )
    job = EditedMentions(model, premieres_df, edits.stream, tmp_path / "out")
    incomplete_posts = [
        (3, 3, None, at(1), None, "en", "#alpha"),
        (4, 4, at(1), at(1), None, "en", None),
    ]
    posts.deliver(
        [
            make_post(1, 1, ""),
            make_post(1, 1, ""),
            make_post(2, 9, "#ALPHA"),
            *incomplete_posts,
        ]
    )
    edits.deliver([(1, "b", "alpha", True, at(5))])
    job.catch_up(posts.stream)
    edits.deliver([(2, "c", "alpha", True, None)])
    expected = [(1, "a"), (2, "a"), (2, "b")]
    assert (
        collect_sorted_rows(job.catch_up(posts.stream), "post_id", "movie_id")
        == expected
    )
    edits.deliver(
        [
            (3, None, "alpha", True, at(0)),
            (4, "d", None, True, at(0)),
            *[(5, "a", "Alpha", True, at(2))] * 2,
            (6, "b", "alpha", None, at(7)),
            (7, "c", "alpha", True, at(8)),
        ]
    )
    expected = [(1, "a"), (1, "c"), (2, "a"), (2, "c")]
    assert (
        collect_sorted_rows(job.catch_up(posts.stream), "post_id", "movie_id")
        == expected
    )


def test_mention_counts_with_edits_match_batch_report(
    spark, awkward_dir, model, posts, tmp_path
):
    edits = FileStreamFeeder(spark, tmp_path, "hashtag_edits")
    rows = make_edge_case_tables()["hashtag_edits"]
    edits.deliver(rows[1::2])
    edits.deliver(rows[0::2])
    premieres_df = read_table(spark, awkward_dir, "premieres")
    job_factory = partial(
        EditedMentions, model, premieres_df, edits.stream, tmp_path / "out"
    )
    counts_df = (
        run_with_injected_failure(job_factory, posts)
        .result()
        .groupBy("movie_id")
        .count()
    )
    report_sql = (
        f"SELECT movie_id, n_posts AS count FROM ({RECEPTION_WITH_HASHTAG_EDITS})"
    )
    assert_same_rows(counts_df, run_sql(report_sql, awkward_dir))


def test_leaderboard_reuses_corpus_and_model_after_restart(
    spark, awkward_dir, posts, tmp_path
):
    movie_dfs = [
        read_table(spark, awkward_dir, name) for name in ("premieres", "title_catalog")
    ]
    job_args = (
        *read_crawled_pages(spark, awkward_dir),
        *movie_dfs,
        tmp_path / "out",
        at(0),
    )
    job = run_with_injected_failure(partial(WeekendBoard.from_pages, *job_args), posts)
    assert_same_rows(
        job.result(), run_sql(streams_sql.PAGES_TO_WEEKEND_BOARD, awkward_dir)
    )
    assert len(list(tmp_path.glob("out/models/*/versions/*.json"))) == 1
    assert not (tmp_path / "out/corpus/_replaced").exists()


def test_hot_key_is_deduplicated_before_shuffle(new_job, posts):
    job = new_job(reception.RunningReception)
    posts.deliver([make_post(1, 1, "great")] * 20_000)
    query = job.start(posts.stream)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted_rows(job.result(), "n_posts") == [(1,)]


def test_processes_new_file_with_old_modification_time(new_job, posts):
    job = new_job(reception.RunningReception)
    posts.deliver([make_post(1, 1, "great")])
    job.catch_up(posts.stream)
    posts.deliver([make_post(2, 1, "great")])
    os.utime(posts.files / "1.parquet", (1, 1))
    assert collect_sorted_rows(job.catch_up(posts.stream), "n_posts") == [(2,)]


def test_running_stream_writes_posts_incrementally(new_job, posts):
    job = new_job(reception.PostSentiment)
    query = job.start(posts.stream, interval="100 milliseconds")
    try:
        for post_id in (1, 2):
            posts.deliver([make_post(post_id, 1, "great")])
            query.processAllAvailable()
            assert job.result().count() == post_id
    finally:
        query.stop()
