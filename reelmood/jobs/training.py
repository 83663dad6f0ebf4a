"""Jobs that train, save and apply the sentiment model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.markup import DEFAULT_LAYOUT, SiteLayout
from reelmood.jobs.corpus import build_corpus
from reelmood.jobs.deliveries import iter_pending_batches
from reelmood.model.bayes import fit, fit_weighted, refit
from reelmood.model.classifier import Classifier
from reelmood.model.inspection import class_scores, prediction_report
from reelmood.model.rules import DEFAULT_TOKEN_RULES, TokenRules
from reelmood.model.weighting import RAW_COUNTS, Weighting
from reelmood.plans.lineage import materialize
from reelmood.plans.overlap import run_concurrently
from reelmood.plans.small import literal_dataframe
from reelmood.sources.corpus_files import Corpus, read_lines, format_run_file_name
from reelmood.sources.corpus_format import parse_examples
from reelmood.sources.folders import Folder
from reelmood.sources.model_store import has_model, load_model, save_model


def train_model(
    examples: DataFrame,
    model_dir: str,
    texts: Sequence[str] = ("title",),
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    smoothing: float = 1.0,
    weighting: Weighting = RAW_COUNTS,
) -> Classifier:
    """Train on labelled rows, save the model for other jobs and return the reloaded model."""
    settings = {"rules": rules, "smoothing": smoothing}
    if weighting == RAW_COUNTS:
        model = fit(examples, *texts, **settings)
    else:
        (model,) = fit_weighted(examples, *texts, weightings=[weighting], **settings)
    save_model(model, model_dir)
    return load_model(examples.sparkSession, model_dir)


def train_weighted_models(
    reviews: DataFrame, models_dir: str, weightings: Sequence[Weighting]
) -> list[str]:
    """Train and save a model per weighting in one pass over the titles; return the model paths."""
    paths = [
        f"{models_dir}/{weighting.tf_kind}-{weighting.idf_kind}"
        for weighting in weightings
    ]
    for model, path in zip(
        fit_weighted(reviews, "title", weightings=weightings), paths
    ):
        save_model(model, path)
    return paths


def update_model(
    corpus: Corpus | DataFrame, model_dir: str, n_deliveries: int = 1
) -> Classifier:
    """Incrementally train the saved model on unprocessed corpus files.

    New counts are added to the saved counts, so earlier files are not reread. The model is saved
    after each batch, and the result is equivalent to training on all files at once.
    """
    spark = Corpus.of(corpus).files.sparkSession
    for batch in iter_pending_batches(corpus, model_dir, n_deliveries):
        examples = batch.accept(parse_examples(batch.lines).keeping("label", "text"))
        if has_model(spark, model_dir):
            model = refit(load_model(spark, model_dir), examples, "text")
        else:
            model = fit(examples, "text")
        save_model(model, model_dir, delivery=batch.number)
    return load_model(spark, model_dir)


def classify_texts(
    spark: SparkSession, texts: Sequence[str], model_dir: str
) -> DataFrame:
    """Return the saved model's ``prediction_report`` for ``texts``; ``pos`` is the input index."""
    rows = [{"pos": pos, "text": text} for pos, text in enumerate(texts)]
    docs = literal_dataframe(spark, rows, "pos int, text string")
    return prediction_report(load_model(spark, model_dir), docs, "text")


def classify_with_models(
    phrases: DataFrame, model_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Classify the phrases with each saved model and write the ``predictions`` table."""
    spark, phrases = phrases.sparkSession, phrases.select("phrase_id", "text")

    def predict(model: Classifier) -> DataFrame:
        weighting_cols = (
            F.lit(kind).alias(name) for name, kind in vars(model.weighting).items()
        )
        # Materialize eagerly so that only one model is broadcast at a time.
        predictions = model.classify(phrases, "text")
        return materialize(
            predictions.select(*weighting_cols, "phrase_id", "prediction", "score")
        )

    results = [predict(load_model(spark, model_dir)) for model_dir in model_dirs]
    return Folder(spark, output_dir).write_table(
        "predictions", reduce(DataFrame.union, results)
    )


def score_phrases(phrases: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write each phrase's per-class score and probability to the ``scores`` table."""
    spark = phrases.sparkSession
    scores = class_scores(
        load_model(spark, model_dir), phrases.select("phrase_id", "text"), "text"
    )
    return Folder(spark, output_dir).write_table("scores", scores)


def classify_from_files(
    corpus_dir: str, phrases: DataFrame, output_dir: str
) -> DataFrame:
    """Train on the titles in a directory of corpus files, then classify the phrases.

    Writes a text ``report`` with one line per phrase, and the tables ``predictions``,
    ``unknown_terms`` and ``quarantine``.
    """
    spark = phrases.sparkSession
    phrases = phrases.select("phrase_id", "text")
    output = Folder(spark, output_dir)
    model = _fit_on_files(spark, corpus_dir, output_dir)
    report = prediction_report(model, phrases, "text")
    results = output.write_table("predictions", report.drop("text"))
    unknown_terms = results.selectExpr("phrase_id", "explode(unknown_terms) AS term")
    run_concurrently(
        spark,
        lambda: output.write_table("unknown_terms", unknown_terms),
        lambda: output.write_lines("report", results.select("report_line")),
    )
    n_unknown_expr = "bigint(size(unknown_terms)) AS n_unknown"
    return results.selectExpr("phrase_id", "prediction", "report_line", n_unknown_expr)


def pages_to_predictions(
    listing_pages: DataFrame,
    review_pages: DataFrame,
    phrases: DataFrame,
    output_dir: str,
    run_time: datetime,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build a corpus from crawled pages, train on the written corpus and classify the phrases.

    Writes the ``corpus`` directory and the tables ``predictions`` and ``quarantine``. A rerun with
    the same ``run_time`` reuses the corpus if it is complete.
    """
    spark = phrases.sparkSession
    output = Folder(spark, output_dir)
    corpus_subpath = f"corpus/{format_run_file_name(run_time)}"
    if not output.is_complete(corpus_subpath):
        build_corpus(
            listing_pages, review_pages, output.path_of("corpus"), run_time, layout
        )
    model = _fit_on_files(spark, output.path_of(corpus_subpath), output_dir)
    predictions = model.classify(
        phrases.select("phrase_id", "text"), "text"
    ).selectExpr(
        "phrase_id", "prediction", "score", f"{round(model.n_docs)}L AS n_examples"
    )
    return output.write_table("predictions", predictions)


def _fit_on_files(spark: SparkSession, corpus_path: str, output_dir: str) -> Classifier:
    parsed = parse_examples(read_lines(spark, corpus_path)).keeping("label", "text")
    examples, rejected = parsed.computed_once()
    model, _ = run_concurrently(
        spark,
        lambda: fit(examples, "text"),
        lambda: Folder(spark, output_dir).write_table("quarantine", rejected),
    )
    return model
