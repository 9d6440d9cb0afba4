"""Champion/challenger promotion: replace the published model only if next-week recall improves."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.models import FactorModel, Warp, fit_ranking
from viewrec.models.gradient import GradientLearner
from viewrec.operators.logs import filter_to_week, to_watch_events
from viewrec.operators.matrices import build_holdout_histories
from viewrec.operators.metrics import with_ranking_metrics
from viewrec.operators.pairs import is_watched, watched_pairs
from viewrec.operators.recommend import Recommender
from viewrec.plans.cursor import WeekCursor
from viewrec.plans.prepare import build_ratings_table
from viewrec.schemas import PAIR
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store
from viewrec.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _build_next_week_targets(
    sources: Sources, cut: DataFrame, cursor: WeekCursor
) -> DataFrame:
    """Build `targets` and `seen` histories for subscribers who watched a new program in the week after the cutoff."""
    seen_pairs = cut.filter(is_watched()).select(*PAIR, F.lit(False).alias("is_test"))
    next_week_pairs = watched_pairs(
        filter_to_week(to_watch_events(sources.watches), *cursor.following())
    )
    new_pairs = next_week_pairs.select(*PAIR, F.lit(True).alias("is_test")).join(
        seen_pairs, PAIR, "left_anti"
    )
    return materialize(
        build_holdout_histories(seen_pairs.unionByName(new_pairs), F.lit(True))
    )


def _recall(model: FactorModel, cut: DataFrame, tested: DataFrame) -> float | None:
    """Compute mean recall with decimal arithmetic, so summation order cannot break a tie between models."""
    subscriber_metrics = with_ranking_metrics(Recommender(model, cut).lists(tested))
    return subscriber_metrics.agg(
        F.avg(F.col("recall").cast("decimal(19,18)")).cast("double")
    ).first()[0]


def promote_if_better(
    sources: Sources,
    output: str,
    week: int,
    year: int | None = None,
    learner: GradientLearner = Warp(),
) -> DataFrame:
    """Train a challenger on data through `week` and publish it only if it improves next-week recall.

    An empty `output` is initialized with the stored model. Returns one row: the number of test `subscribers`, both
    recalls, whether the challenger was `promoted`, and the recall of the model reloaded from `output`.
    """
    spark = sources.spark
    store = Store(sources.spark, output)
    if "model" not in store.state:
        FactorModel.from_sources(sources).save(store)
    ratings = build_ratings_table(sources, week, year)
    fit = partial(fit_ranking, ratings, is_watched(), learner)
    build_targets = partial(_build_next_week_targets, sources, ratings)
    challenger, test_histories = run_concurrently(
        spark, [fit, lambda: build_targets(WeekCursor(week, year))]
    )
    models = FactorModel.load(store), challenger
    champion_recall, challenger_recall = run_concurrently(
        spark, [partial(_recall, model, ratings, test_histories) for model in models]
    )
    promoted = challenger_recall is not None and challenger_recall > champion_recall
    logger.info(
        "the published model recalls %s and the challenger %s; promoted: %s",
        champion_recall,
        challenger_recall,
        promoted,
    )
    if promoted:
        challenger.trained_through(week, year).save(store)
    published_recall = _recall(
        FactorModel.load(Store(spark, output)), ratings, test_histories
    )
    return test_histories.agg(
        F.count("*").alias("subscribers"),
        F.lit(champion_recall).cast("double").alias("stored_recall"),
        F.lit(challenger_recall).cast("double").alias("challenger_recall"),
        F.lit(promoted).alias("promoted"),
        F.lit(published_recall).cast("double").alias("published_recall"),
    )
