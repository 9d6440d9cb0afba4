"""Train the gradient-based models on a table of subscriber-programme pairs.

Each function scans its pairs more than once, so pass a stored or materialised table. Models are keyed by
the original 64-bit ids, and their tables also record each id's number of training `examples`.
"""

import logging
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.models.blocks import BlockLayout, TrainingRun, train_in_blocks
from viewrec.models.factors import (
    RATING_RANGE,
    SIDE_ID_KEYS,
    SIDES,
    FactorModel,
    split_sides,
    stack_sides,
)
from viewrec.models.gradient import GradientLearner, SquaredError, gradient_unit
from viewrec.operators.logs import get_distinct_ids
from viewrec.operators.matrices import to_weighted_interactions
from viewrec.operators.pairs import is_rated

logger = logging.getLogger(__name__)


def _build_ranking_training(
    pairs: DataFrame,
    observed: Column,
    learner: GradientLearner,
    is_warm_start: bool = False,
) -> TrainingRun:
    max_rating = F.max(F.when(observed, F.col("rating")))
    num_examples, num_programs, max_rating = pairs.agg(
        F.count_if(observed), F.count_distinct("program_id"), max_rating
    ).first()
    return TrainingRun(
        learner,
        BlockLayout.of(num_examples, num_programs),
        gradient_unit(max_rating or 0.0),
        is_warm_start,
    )


def _ids(pairs: DataFrame) -> DataFrame:
    return stack_sides(*(get_distinct_ids(pairs, key) for key in SIDES.values()))


def _get_ids_with_null_vectors(pairs: DataFrame) -> DataFrame:
    return _ids(pairs).withColumn("vector", F.lit(None).cast("array<float>"))


def _build_positive_examples(pairs: DataFrame, observed: Column) -> DataFrame:
    return to_weighted_interactions(pairs, observed).withColumn(
        "value", F.greatest("weight", F.lit(0.0))
    )


def _to_factor_model(fitted: DataFrame, learner: GradientLearner) -> FactorModel:
    return FactorModel(
        *split_sides(fitted),
        learner.components,
        parameters={"loss": learner.loss} | asdict(learner),
    )


def fit_explicit(
    pairs: DataFrame, learner: SquaredError = SquaredError()
) -> FactorModel:
    """Fit a model to all ratings, mean-centred. Ids without a rating get no row, and so contribute zero to a score."""
    rated = pairs.filter(is_rated())
    agg_exprs = (
        F.count("*"),
        F.count_distinct("program_id"),
        F.avg("rating"),
        F.max(F.abs("rating")),
    )
    num_examples, num_programs, mean, max_abs_rating = rated.agg(*agg_exprs).first()
    mean = round(mean or 0.0, 12)
    if not RATING_RANGE[0] <= mean <= RATING_RANGE[1]:
        logger.warning(
            "ratings up to %g put the mean at %g, so most predictions will be clipped",
            max_abs_rating,
            mean,
        )
    training = TrainingRun(
        learner,
        BlockLayout.of(num_examples, num_programs),
        gradient_unit(max_abs_rating or 0.0),
    )
    fitted = train_in_blocks(
        rated.withColumn("value", F.col("rating") - mean),
        _get_ids_with_null_vectors(rated),
        training,
    )
    return replace(
        _to_factor_model(fitted, learner), global_mean=mean, rating_range=RATING_RANGE
    )


def fit_ranking(
    pairs: DataFrame, observed: Column, learner: GradientLearner
) -> FactorModel:
    """Fit a ranking model with the `observed` pairs as positives, weighted by their rating floored at 0.

    Every id in `pairs` gets a row, and every programme is eligible for negative sampling.
    """
    examples = _build_positive_examples(pairs, observed)
    return _to_factor_model(
        train_in_blocks(
            examples,
            _get_ids_with_null_vectors(pairs),
            _build_ranking_training(pairs, observed, learner),
        ),
        learner,
    )


def continue_training(
    model: FactorModel, pairs: DataFrame, observed: Column, learner: GradientLearner
) -> FactorModel:
    """Train like `fit_ranking`, but warm-start from `model`, anchoring its programmes to their existing vectors.

    Ids not in `pairs` are left unchanged.
    """
    if learner.components != model.components:
        raise ValueError(
            f"the model has {model.components} components, the learner {learner.components}"
        )
    existing = model.stacked().withColumn("examples", F.lit(0))
    vectors = existing.select(
        *SIDE_ID_KEYS, F.concat(F.array("bias"), "factors").alias("vector")
    )
    ids = _ids(pairs).join(vectors, SIDE_ID_KEYS, "left")
    training = _build_ranking_training(pairs, observed, learner, is_warm_start=True)
    fitted = train_in_blocks(_build_positive_examples(pairs, observed), ids, training)
    return _to_factor_model(
        fitted.unionByName(existing.join(fitted, SIDE_ID_KEYS, "left_anti")), learner
    )
