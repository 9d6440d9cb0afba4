"""Jobs that train a model on the full logs and overwrite the model in their output directory.

Each job returns the reloaded model, with one row per `side` and `id`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.models import (
    FactorModel,
    ImplicitLeastSquares,
    Logistic,
    SquaredError,
    Warp,
)
from viewrec.models.factors import SIDE_ID_KEYS
from viewrec.models.genres import blend_genres, genre_vectors
from viewrec.models.least_squares import fit_implicit, fold_in
from viewrec.models.training import continue_training, fit_explicit, fit_ranking
from viewrec.operators.catalog import (
    patch_genres,
    explode_program_genres,
    filter_valid_catalog,
)
from viewrec.operators.logs import to_watch_events
from viewrec.operators.pairs import is_rated, is_watched, get_rated_pairs, watched_pairs
from viewrec.plans.prepare import build_ratings_table
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store
from viewrec.sources.scratch import materialize


def _replace_model(model: FactorModel, output: str, **tables: DataFrame) -> DataFrame:
    store = Store(model.programs.sparkSession, output)
    model.save(store, tables)
    return (
        FactorModel.load(store)
        .stacked()
        .withColumn("bias", F.col("bias").cast("double"))
    )


def _flag_new_ids(factors: DataFrame, previous_model: FactorModel) -> DataFrame:
    flagged = factors.join(
        previous_model.stacked().select(*SIDE_ID_KEYS, F.lit(True).alias("stored")),
        SIDE_ID_KEYS,
        "left",
    )
    return flagged.select(
        *SIDE_ID_KEYS, F.col("stored").isNull().alias("is_new"), "bias", "factors"
    )


def train_explicit(
    sources: Sources, output: str, learner: SquaredError = SquaredError()
) -> DataFrame:
    """Train the explicit-feedback model on all ratings."""
    model = fit_explicit(
        materialize(get_rated_pairs(to_watch_events(sources.watches))), learner
    )
    stat_columns = F.col("examples").alias("ratings"), F.lit(model.global_mean).alias(
        "global_mean"
    )
    return _replace_model(model, output).select(
        *SIDE_ID_KEYS, *stat_columns, "bias", "factors"
    )


def train_logistic(
    sources: Sources, output: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Train the logistic model on all rated pairs."""
    model = fit_ranking(build_ratings_table(sources), is_rated(), learner)
    return _replace_model(model, output).withColumnRenamed("examples", "ratings")


def train_warp(sources: Sources, output: str, learner: Warp = Warp()) -> DataFrame:
    """Train the WARP ranking model on all watched pairs."""
    model = fit_ranking(build_ratings_table(sources), is_watched(), learner)
    return _replace_model(model, output).withColumnRenamed("examples", "watched_pairs")


def train_implicit(
    sources: Sources,
    output: str,
    learner: ImplicitLeastSquares = ImplicitLeastSquares(),
) -> DataFrame:
    """Train the implicit least-squares baseline, which has no bias terms, on all watched pairs."""
    model = fit_implicit(build_ratings_table(sources), learner)
    return (
        _replace_model(model, output)
        .withColumnRenamed("examples", "watched_pairs")
        .drop("bias")
    )


def train_genre_model(
    sources: Sources, output: str, learner: Warp = Warp()
) -> DataFrame:
    """Train the ranking model and blend in genre vectors for catalog programs with few or no views.

    The genre vectors are saved as `genre_factors`, so new releases can be embedded without retraining.
    """
    catalog = patch_genres(filter_valid_catalog(sources.catalog), sources.genre_patches)
    model, genres = run_concurrently(
        sources.spark,
        [
            lambda: fit_ranking(build_ratings_table(sources), is_watched(), learner),
            lambda: materialize(explode_program_genres(catalog)),
        ],
    )
    vectors = materialize(genre_vectors(model, genres))
    factors = _replace_model(
        blend_genres(model, vectors, genres), output, genre_factors=vectors
    )
    return factors.withColumnRenamed("examples", "watched_pairs")


def update_stored_model(
    sources: Sources, output: str, epochs: int = Warp.epochs
) -> DataFrame:
    """Warm-start training from the stored model on current watch data; `is_new` flags newly added IDs."""
    stored_model = FactorModel.from_sources(sources)
    learner = Warp(components=stored_model.components, epochs=epochs)
    updated_model = continue_training(
        stored_model, build_ratings_table(sources), is_watched(), learner
    )
    return _flag_new_ids(_replace_model(updated_model, output), stored_model)


def add_new_subscribers(sources: Sources, output: str) -> DataFrame:
    """Fold new subscribers with watch history into the stored model without retraining; `is_new` flags them."""
    stored_model = FactorModel.from_sources(sources)
    new_subscribers = fold_in(
        stored_model, watched_pairs(to_watch_events(sources.watches))
    ).withColumns(
        {
            "bias": F.lit(0.0).cast("float"),
            "factors": F.col("factors").cast("array<float>"),
        }
    )
    extended_model = replace(
        stored_model, subscribers=stored_model.subscribers.unionByName(new_subscribers)
    )
    return _flag_new_ids(_replace_model(extended_model, output), stored_model)
