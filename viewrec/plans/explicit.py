"""Jobs for the explicit model, which predicts the fraction of a program that a subscriber will watch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.models import SquaredError, fit_explicit
from viewrec.models.biases import fit_biases
from viewrec.operators.holdout import (
    get_held_out_pairs,
    mark_holdout,
    mask_test_ratings,
)
from viewrec.operators.logs import to_watch_events
from viewrec.operators.matrices import build_holdout_histories
from viewrec.operators.metrics import compute_quality_metrics, rmse
from viewrec.operators.pairs import is_rated, get_rated_pairs
from viewrec.operators.recommend import Recommender
from viewrec.plans.prepare import build_ratings_table
from viewrec.sources import Sources
from viewrec.sources.list_documents import read_list_documents, write_list_document
from viewrec.sources.scratch import materialize

RECOMMENDATIONS_FILE = "recommendation.json"


def run_explicit_recommendation(
    sources: Sources,
    output: str,
    subscriber: int,
    learner: SquaredError = SquaredError(),
) -> DataFrame:
    """Fit three quarters of the ratings and overwrite `recommendation.json` with one subscriber's top ten.

    Returns the entries as read back. Programmes that the subscriber has only in the test quarter can appear.
    """
    train = mask_test_ratings(mark_holdout(build_ratings_table(sources), is_rated()))
    recommendations = Recommender(fit_explicit(train, learner), train).single_list(
        subscriber, train, is_rated()
    )
    write_list_document(recommendations, f"{output}/{RECOMMENDATIONS_FILE}")
    entries = read_list_documents(
        sources.spark, [f"{output}/{RECOMMENDATIONS_FILE}"], one_per_file=True
    )
    return entries.select(
        "subsr_id", (F.col("list_index") + 1).alias("rank"), "program_id", "pred_rating"
    )


def run_explicit_trial(
    sources: Sources, learner: SquaredError = SquaredError()
) -> DataFrame:
    """Train on 75% of the ratings and report RMSE, precision and recall on the holdout.

    `mean_rmse` is the error of always predicting the training mean, a baseline that the model's `rmse` should beat.
    """
    split_pairs = mark_holdout(build_ratings_table(sources), is_rated())
    model = fit_explicit(mask_test_ratings(split_pairs), learner)
    rmse_struct = F.struct(
        rmse(model.global_mean).alias("mean_rmse"),
        rmse(F.col("pred_rating")).alias("rmse"),
    )
    errors = model.predict(get_held_out_pairs(split_pairs)).agg(rmse_struct).scalar()
    metrics_df = compute_quality_metrics(
        Recommender(model, split_pairs).lists(
            build_holdout_histories(split_pairs, is_rated())
        )
    )
    report = metrics_df.withColumn("errors", errors)
    return report.select(
        "test_pairs", "test_subscribers", "errors.*", "precision", "recall"
    )


def run_baseline_trial(sources: Sources) -> DataFrame:
    """Report the bias baseline's holdout RMSE on the same split, as a benchmark for the factor model."""
    split_pairs = mark_holdout(
        materialize(get_rated_pairs(to_watch_events(sources.watches))), is_rated()
    )
    train = mask_test_ratings(split_pairs).filter(is_rated())
    predictions = fit_biases(train).predict(get_held_out_pairs(split_pairs))
    errors = predictions.agg(
        F.count("*").alias("test_pairs"), rmse(F.col("pred_rating")).alias("rmse")
    )
    return errors.select(
        (split_pairs.agg(F.count("*")).scalar() - F.col("test_pairs")).alias(
            "train_pairs"
        ),
        "*",
    )
