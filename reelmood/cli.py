"""Command-line interface. Run with ``python -m reelmood <command> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs import corpus, reception, training
from reelmood.jobs.backfill import backfill_predictions
from reelmood.model.rules import TokenRules
from reelmood.model.weighting import IDF_KINDS, TF_KINDS, Weighting
from reelmood.queries import all_queries
from reelmood.queries.inputs import read_crawled_pages
from reelmood.session import build_session
from reelmood.sources.corpus_files import Corpus, write_reviews
from reelmood.sources.folders import Folder
from reelmood.sources.model_store import load_model
from reelmood.sources.tables import read_table, stream_table
from reelmood.sources.versioned import TableUnavailable, VersionedTable
from reelmood.streaming import reception as live
from reelmood.streaming.board import WeekendBoard
from reelmood.streaming.edits import EditedMentions
from reelmood.streaming.pages import PageUpsert
from reelmood.streaming.refresh import RefreshedSentiment
from reelmood.streaming.runner import StreamJob
from reelmood.streaming.wording import UnknownTokenRate

_RECEPTION_STREAMS = {
    "sentiment": live.PostSentiment,
    "running": live.RunningReception,
    "hourly": live.HourlyReception,
    "sliding": live.SlidingReception,
    "swings": live.ReceptionSwings,
}

_ARGUMENTS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "report": {"choices": list(_RECEPTION_STREAMS), "help": "what to keep current"},
    "texts": {"nargs": "+", "metavar": "text", "help": "a text to classify"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--corpus": {"required": True, "help": "folder of corpus files"},
    "--model": {"required": True, "help": "folder of the stored model"},
    "--output": {"required": True, "help": "folder for the results"},
    "--table": {"required": True, "help": "folder of a stored table or model"},
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "names the corpus file, such as 2024-03-05T07:40; repeat it to redo that run",
    },
    "--deliveries": {
        "type": int,
        "default": 1,
        "help": "commit the new files in this many steps",
    },
    "--text": {"nargs": "+", "choices": ["title", "body"], "default": ["title"]},
    "--smoothing": {"type": float, "default": 1.0},
    "--tf": {
        "choices": TF_KINDS,
        "default": "raw",
        "help": "how a term's repeats count",
    },
    "--idf": {
        "choices": IDF_KINDS,
        "default": "none",
        "help": "which terms to weight by rarity",
    },
    "--drop-empty": {"action": "store_true", "help": "ignore empty tokens"},
    "--negation": {"action": "store_true", "help": "read 'not good' as one term"},
    "--stemming": {
        "action": "store_true",
        "help": "read 'likes' and 'liked' as 'like'",
    },
    "--hash-slots": {
        "type": int,
        "help": "bound the model by hashing terms to this many slots",
    },
    "--interval": {
        "help": "keep running, with a batch every '1 minute', say; else just catch up"
    },
    "--files-per-batch": {"type": int, "help": "the most input files in one batch"},
    "--keep-versions": {
        "type": int,
        "help": "delete this run's files of older versions",
    },
}
_STREAM = ("--data", "--output", "--interval", "--files-per-batch", "--keep-versions")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_register_command("--data", "--output", "--run-time")
def build_corpus(spark: SparkSession, args: Namespace) -> None:
    """Build a corpus file from crawled listing and review pages."""
    print(
        corpus.build_corpus(
            *read_crawled_pages(spark, args.data), args.output, args.run_time
        )
    )


@_register_command("--data", "--output")
def backlog(spark: SparkSession, args: Namespace) -> None:
    """List the pages that an interrupted crawl still has to fetch."""
    corpus.write_backlog(*read_crawled_pages(spark, args.data), args.output)


@_register_command("--data", "--output", "--run-time")
def export_corpus(spark: SparkSession, args: Namespace) -> None:
    """Write the review table as a corpus file."""
    print(
        write_reviews(
            read_table(spark, args.data, "reviews"), args.output, args.run_time
        )
    )


@_register_command("--corpus", "--output")
def load_corpus(spark: SparkSession, args: Namespace) -> None:
    """Load corpus files into a typed table."""
    corpus.load_corpus(spark, args.corpus, args.output)


@_register_command("--corpus", "--output", "--deliveries", "--keep-versions")
def merge_runs(spark: SparkSession, args: Namespace) -> None:
    """Upsert new corpus files into the table of latest reviews per page."""
    files = Corpus.in_folder(spark, args.corpus, numbered=True)
    corpus.merge_runs(files, args.output, args.deliveries, args.keep_versions)


@_register_command(
    *("--data", "--model", "--text", "--smoothing", "--tf", "--idf"),
    *("--drop-empty", "--negation", "--stemming", "--hash-slots"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train on the review table and save the model."""
    rules = TokenRules(args.drop_empty, args.negation, args.stemming, args.hash_slots)
    reviews = read_table(spark, args.data, "reviews")
    weighting = Weighting(args.tf, args.idf)
    training.train_model(
        reviews, args.model, args.text, rules, args.smoothing, weighting
    )


@_register_command("--corpus", "--model", "--deliveries")
def update_model(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train a saved model on new corpus files."""
    training.update_model(
        Corpus.in_folder(spark, args.corpus), args.model, args.deliveries
    )


@_register_command("texts", "--model")
def ask(spark: SparkSession, args: Namespace) -> None:
    """Print each text's predicted class and out-of-vocabulary terms using a saved model."""
    for row in (
        training.classify_texts(spark, args.texts, args.model).orderBy("pos").collect()
    ):
        print(row.report_line)
        for term in row.unknown_terms:
            print(f"  unknown term: '{term}'")


@_register_command("--data", "--model", "--output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Compute per-class scores for each phrase using a saved model."""
    training.score_phrases(
        read_table(spark, args.data, "phrases"), args.model, args.output
    )


@_register_command("--corpus", "--data", "--output")
def classify(spark: SparkSession, args: Namespace) -> None:
    """Train on corpus files and write a report line for each phrase."""
    training.classify_from_files(
        args.corpus, read_table(spark, args.data, "phrases"), args.output
    )


@_register_command("--data", "--output", "--run-time")
def pages_to_predictions(spark: SparkSession, args: Namespace) -> None:
    """Build the corpus, train on it and classify the phrases."""
    inputs = (
        *read_crawled_pages(spark, args.data),
        read_table(spark, args.data, "phrases"),
    )
    training.pages_to_predictions(*inputs, args.output, args.run_time)


@_register_command("--data", "--model", "--output")
def daily_trend(spark: SparkSession, args: Namespace) -> None:
    """Publish each tracked movie's reception by day."""
    model = load_model(spark, args.model)
    reception.publish_daily_trend(
        *_read_posts_and_premieres(spark, args), model, args.output
    )


@_register_command("--data", "--model", "--output")
def weekend_ranking(spark: SparkSession, args: Namespace) -> None:
    """Publish the ranking of the movies that open each weekend."""
    model = load_model(spark, args.model)
    reception.publish_weekend_ranking(
        *_read_posts_and_premieres(spark, args), model, args.output
    )


@_register_command("report", "--model", *_STREAM)
def stream_reception(spark: SparkSession, args: Namespace) -> None:
    """Stream posts that mention tracked movies and update the selected report."""
    model = load_model(spark, args.model)
    premieres = read_table(spark, args.data, "premieres")
    job = _RECEPTION_STREAMS[args.report](model, premieres, args.output)
    _run_streaming_job(job, "posts", args)


@_register_command("--model", *_STREAM)
def stream_wording(spark: SparkSession, args: Namespace) -> None:
    """Monitor the out-of-vocabulary token rate of incoming posts."""
    model = load_model(spark, args.model)
    _run_streaming_job(UnknownTokenRate(model, args.output), "posts", args)


@_register_command("--corpus", *_STREAM)
def stream_refreshed(spark: SparkSession, args: Namespace) -> None:
    """Classify posts with a model that is refreshed from the corpus files."""
    corpus_loader = partial(Corpus.in_folder, spark, args.corpus)
    _run_streaming_job(
        RefreshedSentiment(spark, corpus_loader, args.output), "posts", args
    )


@_register_command("--data", "--model", "--table")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Restate the predictions that stream-refreshed has stored with another stored model."""
    rescored = backfill_predictions(
        args.table, read_table(spark, args.data, "posts"), args.model
    )
    print(
        f"{rescored.filter('is_changed').count()} posts differ from their first class"
    )


@_register_command("--model", *_STREAM)
def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Stream posts and hashtag edits, attributing posts to movies with a point-in-time lookup."""
    model = load_model(spark, args.model)
    premieres = read_table(spark, args.data, "premieres")
    edits = stream_table(spark, args.data, "hashtag_edits", args.files_per_batch)
    _run_streaming_job(
        EditedMentions(model, premieres, edits, args.output), "posts", args
    )


@_register_command("--run-time", *_STREAM)
def weekend_board(spark: SparkSession, args: Namespace) -> None:
    """Build the corpus, train on it and maintain a leaderboard of each weekend's premieres."""
    movies = (
        read_table(spark, args.data, name) for name in ("premieres", "title_catalog")
    )
    inputs = (*read_crawled_pages(spark, args.data), *movies)
    _run_streaming_job(
        WeekendBoard.from_pages(*inputs, args.output, args.run_time), "posts", args
    )


@_register_command(*_STREAM)
def stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Stream crawled pages and upsert their reviews."""
    _run_streaming_job(PageUpsert(spark, args.output), "review_pages", args)


@_register_command("--table")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List data files referenced only by earlier versions of a table or model."""
    for path in VersionedTable(spark, args.table).superseded_files():
        print(path)


@_register_command("name", "--data", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result to a table of the same name."""
    Folder(spark, args.output).write_table(
        args.name, all_queries()[args.name](spark, args.data)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "reelmood", description="Movie sentiment jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except TableUnavailable as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _read_posts_and_premieres(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.data, "posts"), read_table(
        spark, args.data, "premieres"
    )


def _run_streaming_job(job: StreamJob, table: str, args: Namespace) -> None:
    stream = stream_table(job.spark, args.data, table, args.files_per_batch)
    job.keep_versions = args.keep_versions
    job.start(stream, args.interval).awaitTermination()
