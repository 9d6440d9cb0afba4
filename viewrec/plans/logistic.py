"""Snapshot job: train a logistic factor model on the full logs and write its six metrics to one JSON file."""

from functools import partial

from pyspark.sql import DataFrame

from viewrec.models import Logistic, fit_ranking
from viewrec.operators.catalog import (
    patch_genres,
    filter_valid_catalog,
    with_click_totals,
)
from viewrec.operators.pairs import is_rated
from viewrec.plans.evaluation import SNAPSHOT_FILE, evaluate_and_refit
from viewrec.plans.prepare import build_ratings_table, load_source_events
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store, dashboard


def run_logistic_snapshot(
    sources: Sources, output: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Store the corrected `catalog` with click totals, overwrite `metrics.json`, and return its figures.

    Unlike in the weekly job, every rated pair counts as observed, also with a rating of zero or less.
    """
    catalog_with_clicks = with_click_totals(
        filter_valid_catalog(sources.catalog), load_source_events(sources)
    )
    catalog = patch_genres(catalog_with_clicks, sources.genre_patches)
    subscribers = sources.subscribers
    fit = partial(fit_ranking, observed=is_rated(), learner=learner)
    result, _ = run_concurrently(
        sources.spark,
        [
            lambda: evaluate_and_refit(
                build_ratings_table(sources), is_rated(), subscribers, fit
            ),
            lambda: Store(sources.spark, output).publish({"catalog": catalog}),
        ],
    )
    dashboard.write_snapshot(sources.spark, f"{output}/{SNAPSHOT_FILE}", result.metrics)
    return result.as_row("rated_pairs")
