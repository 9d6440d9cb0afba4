"""Baseline rating model: the global mean plus a regularised bias for each programme and each subscriber."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.models.factors import RATING_RANGE, FactorModel
from viewrec.operators.links import STEPS_PER_CHECKPOINT, links_by_subscriber
from viewrec.sources.scratch import materialize

SHRINKAGE = 10


def _estimate_biases(
    ratings: DataFrame, key: str, residual: Column, shrinkage: float
) -> DataFrame:
    count = F.count("*")
    return ratings.groupBy(key).agg(
        count.alias("ratings"), (F.sum(residual) / (count + shrinkage)).alias("bias")
    )


def fit_biases(
    ratings: DataFrame, passes: int = 1, shrinkage: float = SHRINKAGE
) -> FactorModel:
    """Fit a bias-only model whose tables also include each id's number of `ratings`.

    Each pass estimates the programme biases from the residuals after subtracting the mean and subscriber biases,
    then the subscriber biases likewise. `shrinkage` acts as a pseudo-count of extra ratings with zero residual.
    """
    with links_by_subscriber(ratings) as links:
        deviation = F.col("rating") - links.mean_rating
        residual = deviation - F.col("bias")
        by_subscriber = Window.partitionBy("subsr_id")
        subscriber_bias = F.sum(residual).over(by_subscriber) / (
            F.count("*").over(by_subscriber) + shrinkage
        )
        programs = _estimate_biases(links.table, "program_id", deviation, shrinkage)
        for iteration in range(1, passes):
            if iteration % STEPS_PER_CHECKPOINT == 0:
                programs = materialize(programs)
            adjusted = links.with_program_values(programs.drop("ratings")).withColumn(
                "bias", subscriber_bias
            )
            programs = _estimate_biases(adjusted, "program_id", residual, shrinkage)
        programs = materialize(programs)
        subscribers = materialize(
            _estimate_biases(
                links.with_program_values(programs), "subsr_id", residual, shrinkage
            )
        )
    empty_factors = F.array().cast("array<float>")
    return FactorModel(
        subscribers.withColumn("factors", empty_factors),
        programs.withColumn("factors", empty_factors),
        components=0,
        global_mean=links.mean_rating,
        rating_range=RATING_RANGE,
        parameters={"passes": passes, "shrinkage": shrinkage},
    )
