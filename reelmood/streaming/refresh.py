"""Classify posts with a model that is refreshed as the crawler adds training data."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.jobs.deliveries import iter_pending_batches
from reelmood.model.bayes import CLASSES_AS_COLUMNS, build_model_from_counts
from reelmood.model.tally import tally
from reelmood.plans.lineage import materialize
from reelmood.plans.small import literal_dataframe
from reelmood.sources.corpus_files import Corpus, parse_run_date
from reelmood.sources.corpus_format import parse_examples
from reelmood.sources.model_store import has_model, load_model, save_model
from reelmood.streaming.posts import deduplicate_stream
from reelmood.streaming.runner import StreamJob


class ModelVersion(NamedTuple):
    """Identifier of a model trained on the files up to a date. A late file changes ``n_examples``.

    ``labels`` holds all of the model's labels, or enough to show they exceed ``CLASSES_AS_COLUMNS``.
    """

    newest_file: date
    n_examples: int
    labels: frozenset[float] = frozenset()


_UNTRAINED_VERSION = ModelVersion(date.min, 0)


class RefreshedSentiment(StreamJob):
    """Classify each post with a model trained on all corpus files dated before its received day.

    ``corpus`` is called for every batch and returns the data crawled so far. Each file is
    aggregated once into the ``tallies`` table. Models are built lazily from those counts and stored
    immutably at ``models/<newest_file>-<n_examples>``, so a late-arriving file produces a new model
    for subsequent posts. Predicted classes are appended to the ``predictions`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus: Callable[[], Corpus | DataFrame],
        output_dir: str,
    ):
        super().__init__(spark, output_dir)
        self.corpus = corpus
        self._known_versions: list[ModelVersion] = []
        self._known_at_commit = 0

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        posts = deduplicate_stream(stream_df.select("post_id", "received_at", "text"))
        return posts.select(
            "post_id", utc_day("received_at").alias("received_day"), "text"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_behind("predictions", batch_id):
            return
        versions = self._versions()
        days_by_version = defaultdict(list)
        for (day,) in batch_df.select("received_day").distinct().collect():
            n_earlier = bisect_left(
                versions, day, key=lambda version: version.newest_file
            )
            days_by_version[
                versions[n_earlier - 1] if n_earlier else _UNTRAINED_VERSION
            ].append(day)
        prediction_dfs = [
            self._classify(batch_df.filter(F.col("received_day").isin(days)), version)
            for version, days in (days_by_version or {_UNTRAINED_VERSION: []}).items()
        ]
        self.table("predictions").append(
            reduce(DataFrame.union, prediction_dfs), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.table("predictions")
            .read()
            .select("post_id", "n_examples", "prediction")
        )

    def newest_model(self) -> str:
        """Return the path of the model trained on all dated files so far, building it if needed."""
        return self._stored_model(max(self._versions(), default=_UNTRAINED_VERSION))

    def _versions(self) -> list[ModelVersion]:
        """Ingest new corpus files and return a model version for each date that has examples."""
        table = self.table("tallies")
        for corpus_batch in iter_pending_batches(
            self.corpus(), self.output.path_of("tallies"), 1
        ):
            lines = corpus_batch.lines.withColumn("day", parse_run_date("file_name"))
            examples = parse_examples(lines.filter("day IS NOT NULL")).accepted
            table.merge(
                tally(examples, "text", by=["day"]),
                _cluster_by_day,
                delivery=corpus_batch.number,
            )
        commit = table.verified()
        if commit.number != self._known_at_commit:
            self._known_versions = _list_model_versions(table.read(version=commit))
            self._known_at_commit = commit.number
        return self._known_versions

    def _stored_model(self, version: ModelVersion) -> str:
        path = self.output.path_of(f"models/{version.newest_file}-{version.n_examples}")
        if not has_model(self.spark, path):
            counts = self.table("tallies").read()
            counts = counts.filter(
                f"{version.n_examples} > 0 AND day <= '{version.newest_file}'"
            )
            labels = [{"label": label} for label in version.labels]
            save_model(
                build_model_from_counts(
                    counts, literal_dataframe(self.spark, labels, "label double")
                ),
                path,
            )
        return path

    def _classify(self, posts: DataFrame, version: ModelVersion) -> DataFrame:
        if version == _UNTRAINED_VERSION:
            predictions = posts.drop("text").selectExpr(
                "*", "double(NULL) AS prediction"
            )
        else:
            # Materialize eagerly so that a multi-day backlog broadcasts only one model at a time.
            model = load_model(self.spark, self._stored_model(version))
            predictions = materialize(model.annotate(posts, "text"))
        n_examples_expr = f"{version.n_examples}L AS n_examples"
        return predictions.selectExpr(
            "*", n_examples_expr, "prediction AS first_prediction"
        )


def _cluster_by_day(tallies: DataFrame) -> DataFrame:
    """Cluster rows by day so that scans for an earlier model version can skip later days."""
    return tallies.hint("rebalance", "day")


def _list_model_versions(tallies: DataFrame) -> list[ModelVersion]:
    """Return one model version per day, oldest first, in a single pass over the class counts."""
    by_day = tallies.filter("term IS NULL").groupBy("day")
    capped_labels = F.slice(F.collect_set("label"), 1, CLASSES_AS_COLUMNS + 1)
    daily_stats = sorted(
        by_day.agg(F.sum("n").alias("n"), capped_labels.alias("labels")).collect()
    )
    running_totals = accumulate(round(row.n) for row in daily_stats)
    label_sets = accumulate(
        (frozenset(row.labels) for row in daily_stats), frozenset.union
    )
    return [
        ModelVersion(row.day, total, labels)
        for row, total, labels in zip(daily_stats, running_totals, label_sets)
    ]
