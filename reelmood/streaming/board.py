"""Pipeline from stored review pages to a live leaderboard of each weekend's premieres."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.jobs.corpus import build_corpus
from reelmood.jobs.training import train_model
from reelmood.model.classifier import Classifier
from reelmood.model.rules import TokenRules
from reelmood.operators import reception
from reelmood.plans.lineage import materialize
from reelmood.plans.lookup import skew_safe_join, checkpoint_with_size
from reelmood.sources.corpus_files import read_run, format_run_file_name
from reelmood.sources.folders import Folder
from reelmood.sources.model_store import has_model, load_model
from reelmood.streaming.reception import PostSentiment
from reelmood.streaming.runner import make_sum_combiner

_TOKEN_RULES = TokenRules(negation=True, stemming=True)
_SUM_BY_DAY = make_sum_combiner("movie_id", "post_day")


class WeekendBoard(PostSentiment):
    """Appends mentions to ``sentiment`` and maintains the ``board`` table of ranked premieres.

    The leaderboard is recomputed after every batch from the daily counts per movie in ``days``.
    """

    def __init__(
        self,
        model: Classifier,
        premieres: DataFrame,
        catalog: DataFrame,
        output_dir: str,
    ):
        super().__init__(model, premieres, output_dir)
        self.premieres = premieres
        premiere_movie_ids = checkpoint_with_size(
            premieres.select("movie_id").distinct()
        )
        movie_names = skew_safe_join(
            catalog.select("movie_id", "movie_name"),
            premiere_movie_ids,
            ["movie_id"],
            "semi",
        )
        self.names = checkpoint_with_size(movie_names)

    @classmethod
    def from_pages(
        cls,
        listing_pages: DataFrame,
        review_pages: DataFrame,
        premieres: DataFrame,
        catalog: DataFrame,
        output_dir: str,
        run_time: datetime,
    ) -> WeekendBoard:
        """Create the job with a model trained on crawled titles, with negation and stemming on.

        The ``corpus`` and the model are saved first. A restart with the same ``run_time`` reuses
        each of them if it was fully written.
        """
        spark = premieres.sparkSession
        run_name = format_run_file_name(run_time)
        output = Folder(spark, output_dir)
        corpus_dir = output.path_of("corpus")
        model_dir = output.path_of(f"models/{run_name}")
        if not output.is_complete(f"corpus/{run_name}"):
            build_corpus(listing_pages, review_pages, corpus_dir, run_time)
        if not has_model(spark, model_dir):
            titles = read_run(spark, corpus_dir, run_time).select("label", "title")
            train_model(materialize(titles), model_dir, rules=_TOKEN_RULES)
        return cls(load_model(spark, model_dir), premieres, catalog, output_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        daily_counts = (
            self.stored_mentions(batch_id)
            .filter("created_at IS NOT NULL")
            .groupBy("movie_id", utc_day("created_at").alias("post_day"))
            .agg(F.count("*").alias("n_posts"), *reception.class_counts("prediction"))
        )
        self.upsert("days", daily_counts, _SUM_BY_DAY, batch_id)
        if self.is_behind("board", batch_id):
            self.table("board").replace(self._board(), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table("board").read()

    def _board(self) -> DataFrame:
        count_cols = ("n_bad", "n_moderate", "n_good")
        daily_counts = (
            self.table("days")
            .read(_SUM_BY_DAY)
            .selectExpr("*", "n_good - n_bad AS balance")
        )
        ranked_df = reception.rank_premieres(daily_counts, self.premieres, *count_cols)
        return skew_safe_join(ranked_df, self.names, ["movie_id"], "left").select(
            "country",
            "friday",
            "movie_id",
            "movie_name",
            "n_posts",
            *count_cols,
            "net",
            "place",
        )
