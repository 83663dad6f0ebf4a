"""Monitor vocabulary drift between incoming posts and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.calendar import utc_day
from reelmood.model.classifier import Classifier
from reelmood.plans.lookup import skew_safe_join
from reelmood.streaming.posts import deduplicate_stream
from reelmood.streaming.runner import StreamJob, make_sum_combiner

UNDETERMINED_LANGUAGE = "und"

_SUM_BY_DAY_AND_LANGUAGE = make_sum_combiner("received_day", "lang")


class UnknownTokenRate(StreamJob):
    """Maintain the out-of-vocabulary token rate by received day and language in ``rates``."""

    def __init__(self, model: Classifier, output_dir: str):
        super().__init__(model.terms.sparkSession, output_dir)
        self.model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select("post_id", "received_at", "lang", "text")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rules = self.model.rules
        vocabulary = self.model.vocabulary()
        tokens = batch_df.select(
            utc_day("received_at").alias("received_day"),
            F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).alias("lang"),
            F.posexplode_outer(rules.tokens("text")).alias("pos", "term"),
        )
        known_terms = vocabulary.derive(
            vocabulary.rows.withColumn("is_known", F.lit(True))
        )
        totals = (
            skew_safe_join(rules.to_terms(tokens), known_terms, ["term"], "left")
            .groupBy("received_day", "lang")
            .agg(
                F.expr("count_if(coalesce(pos, 0) = 0) AS n_posts"),
                F.count("term").alias("n_tokens"),
                F.expr("count(term) - count(is_known) AS n_unknown"),
            )
        )
        self.upsert("rates", totals, _SUM_BY_DAY_AND_LANGUAGE, batch_id)

    def result(self) -> DataFrame:
        rate = F.try_divide("n_unknown", "n_tokens")
        return (
            self.table("rates")
            .read(_SUM_BY_DAY_AND_LANGUAGE)
            .withColumn("unknown_rate", rate)
        )
