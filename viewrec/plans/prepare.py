"""Data preparation jobs that build training tables from the raw sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from viewrec.operators import holdout
from viewrec.operators.catalog import (
    patch_genres,
    filter_valid_catalog,
    with_audience_size,
)
from viewrec.operators.logs import union_log_events
from viewrec.operators.matrices import build_indexed_matrix
from viewrec.operators.pairs import is_rated, aggregate_pair_ratings, watched_flag
from viewrec.operators.subscribers import filter_below_max_logged_id
from viewrec.operators.validation import build_validation_report
from viewrec.sources import Sources, Store
from viewrec.sources.scratch import materialize


def load_source_events(
    sources: Sources, week: int | None = None, year: int | None = None
) -> DataFrame:
    """Load watch and click events, up to and including `week` if given."""
    return union_log_events(sources.watches, sources.clicks, week, year)


def build_ratings_table(
    sources: Sources,
    week: int | None = None,
    year: int | None = None,
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Materialize each logged pair's rating and extra aggregates (`figures`) in a scratch table for reuse.

    The table is partitioned by subscriber, so grouping by subscriber shuffles only one row for each.
    """
    ratings = aggregate_pair_ratings(load_source_events(sources, week, year), *figures)
    return materialize(ratings.repartition("subsr_id").sortWithinPartitions("subsr_id"))


def build_serving_tables(sources: Sources, ratings: DataFrame) -> dict[str, DataFrame]:
    """Build the `catalog` with audience sizes and the eligible `subscribers` from a weekly cutoff's stored ratings."""
    return {
        "catalog": with_audience_size(filter_valid_catalog(sources.catalog), ratings),
        "subscribers": filter_below_max_logged_id(sources.subscribers, ratings),
    }


def prepare_week(
    sources: Sources, output: str, week: int, year: int | None = None
) -> DataFrame:
    """Overwrite `ratings`, `catalog` and `subscribers` in `output` with data through `week`; return the ratings."""
    transaction = Store(sources.spark, output).change()
    transaction.replace(
        "ratings",
        aggregate_pair_ratings(load_source_events(sources, week, year)).select(
            "*", watched_flag()
        ),
    )
    ratings = transaction.read("ratings")
    transaction.replace_all(build_serving_tables(sources, ratings))
    transaction.commit(run_week=week, run_year=year)
    return ratings


def prepare_train_test(
    sources: Sources,
    output: str,
    fraction: float = holdout.TEST_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Store `train` (all pairs, test ratings masked) and `test`; return all pairs with original and masked ratings."""
    split_pairs = holdout.mark_holdout(
        build_ratings_table(sources), is_rated(), fraction, seed
    )
    tables = {
        "train": holdout.mask_test_ratings(split_pairs),
        "test": holdout.get_held_out_pairs(split_pairs),
    }
    Store(sources.spark, output).publish(tables, fraction=fraction, seed=seed)
    return split_pairs.withColumn("train_rating", holdout.train_rating())


def prepare_indexed_matrix(sources: Sources, output: str) -> DataFrame:
    """Store the rated pairs as indexed `interactions` with `subscriber_index` and `program_index`."""
    store = Store(sources.spark, output)
    store.publish(vars(build_indexed_matrix(build_ratings_table(sources), is_rated())))
    return store.read("interactions")


def correct_catalog(sources: Sources, output: str) -> DataFrame:
    """Apply editorial genre corrections to the valid catalog rows and overwrite the stored `catalog`."""
    store = Store(sources.spark, output)
    store.publish(
        {
            "catalog": patch_genres(
                filter_valid_catalog(sources.catalog), sources.genre_patches
            )
        }
    )
    return store.read("catalog")


def validate_sources(sources: Sources, output: str) -> DataFrame:
    """Validate the schemas of the four source tables and store a `report` of their invalid rows."""
    store = Store(sources.spark, output)
    store.publish(
        {
            "report": build_validation_report(
                sources.watches, sources.clicks, sources.catalog, sources.subscribers
            )
        }
    )
    return store.read("report")
