"""Extend a factor model with genres, so that cold-start programmes with few or no viewers can be ranked.

Each genre gets a vector in the model's latent space, learnt from the programmes that have viewers. A programme's
vector is then shrunk towards the mean of its genres, more strongly the fewer viewers it has (after Gantner et al.
2010, "Learning Attribute-to-Feature Mappings for Cold-Start Recommendations").
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.models.factors import FactorModel

# The viewer count at which a programme's own vector and its mean genre vector have equal weight.
GENRE_PRIOR = 3.0


def _mean_vector(width: int, weight: Column) -> list[Column]:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    factors = F.array(
        *(weighted_mean(F.col("factors")[index]) for index in range(width))
    )
    return [
        weighted_mean(F.col("bias")).alias("bias"),
        factors.cast("array<float>").alias("factors"),
    ]


def genre_vectors(
    model: FactorModel, genres: DataFrame, prior: float = GENRE_PRIOR
) -> DataFrame:
    """Average `bias` and `factors` over each genre's trained programmes, giving popular ones more weight."""
    viewer_count = F.col("examples")
    weight = viewer_count / (viewer_count + prior) / F.col("genre_count")
    trained_programs = genres.join(
        model.programs.filter(viewer_count > 0), "program_id"
    )
    return trained_programs.groupBy("genre").agg(
        *_mean_vector(model.components, weight)
    )


def blend_genres(
    model: FactorModel,
    vectors: DataFrame,
    genres: DataFrame,
    prior: float = GENRE_PRIOR,
) -> FactorModel:
    """Return the model with genre `vectors` blended into its programmes, adding new programmes that have genres."""
    genre_means = (
        genres.join(vectors, "genre")
        .groupBy("program_id")
        .agg(*_mean_vector(model.components, F.lit(1.0)))
        .toDF("program_id", "genre_bias", "genre_factors")
    )
    programs = model.programs.join(genre_means, "program_id", "full").fillna(
        0, ["examples"]
    )
    genre_weight = prior / (prior + F.col("examples"))

    def blend(program_value: Column, genre_value: Column) -> Column:
        return program_value + genre_weight * (genre_value - program_value)

    blended_factors = F.zip_with("factors", "genre_factors", blend)
    blended = programs.select(
        "program_id",
        "examples",
        F.coalesce(blend(F.col("bias"), F.col("genre_bias")), "bias", "genre_bias")
        .cast("float")
        .alias("bias"),
        F.coalesce(blended_factors, "factors", "genre_factors")
        .cast("array<float>")
        .alias("factors"),
    )
    return replace(
        model, programs=blended, parameters=model.parameters | {"genre_prior": prior}
    )
