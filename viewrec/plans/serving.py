"""Jobs that publish the stored model's recommendations for the front end."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.models import FactorModel
from viewrec.models.biases import fit_biases
from viewrec.operators.catalog import get_program_titles, filter_valid_catalog
from viewrec.operators.logs import get_distinct_ids, to_watch_events
from viewrec.operators.matrices import build_histories, collect_programs_where
from viewrec.operators.pairs import (
    is_rated,
    is_watched,
    get_pair_first_weeks,
    watched_pairs,
)
from viewrec.operators.popularity import recommend_from_global_ranking, count_viewers
from viewrec.operators.recommend import (
    Recommender,
    diff_lists,
    explode_lists,
    find_target_audiences,
)
from viewrec.operators.subscribers import filter_below_max_logged_id
from viewrec.plans.evaluation import build_serving_lists
from viewrec.plans.prepare import build_ratings_table, load_source_events
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store
from viewrec.sources.feeds import Feed
from viewrec.sources.list_documents import read_list_documents, write_list_documents
from viewrec.sources.scratch import materialize, materialize_all

LONG_TAIL_MAX_VIEWERS = 3
AUDIENCE_SIZE = 100


def recommend_from_stored_model(
    sources: Sources, is_seen: Column, week: int | None = None, year: int | None = None
) -> DataFrame:
    """Return the stored model's recommendations for every subscriber in the logs, through `week` if given.

    Without a cutoff, finding candidates needs only a narrow scan of IDs. A cutoff also requires filtering on
    timestamps, so events are aggregated once to one row per subscriber and reused for histories and candidates.
    """
    events = load_source_events(sources, week, year)
    model = FactorModel.from_sources(sources)
    if week is None:
        return Recommender(model, events).lists(build_histories(events, is_seen))
    histories = materialize(
        build_histories(
            events,
            is_seen,
            collect_programs_where(~is_seen.eqNullSafe(True)).alias("others"),
        )
    )
    candidates = histories.select(
        F.explode(F.concat("seen", "others")).alias("program_id")
    )
    # History rows are small, so coalescing partitions by size would put more subscribers in each ranking task.
    num_partitions = int(sources.spark.conf.get("spark.sql.shuffle.partitions"))
    return Recommender(model, candidates).lists(
        histories.drop("others").repartition(num_partitions, "subsr_id")
    )


def recommend_weekly_from_stored_model(sources: Sources, week: int) -> DataFrame:
    """Return the stored model's recommendations for eligible subscribers in the logs through `week`."""
    pairs = build_ratings_table(sources, week)
    eligible_subscribers = filter_below_max_logged_id(sources.subscribers, pairs)
    return build_serving_lists(
        FactorModel.from_sources(sources), pairs, is_watched(), eligible_subscribers
    )


def diff_stored_model_lists(
    sources: Sources, old_week: int, new_week: int
) -> DataFrame:
    """Diff the stored model's recommendations between two cutoff weeks, so a cache can be updated incrementally."""
    model = FactorModel.from_sources(sources)
    first_weeks = materialize(
        get_pair_first_weeks(load_source_events(sources, new_week))
    )

    def recommend_as_of(week: int) -> DataFrame:
        pairs = first_weeks.filter(F.col("log_week") <= week)
        return Recommender(model, pairs).lists(
            build_histories(pairs, F.col("watched_week") <= week)
        )

    return diff_lists(
        *run_concurrently(
            sources.spark,
            [partial(recommend_as_of, week) for week in (old_week, new_week)],
        )
    )


def recommend_from_baseline(sources: Sources) -> DataFrame:
    """Return bias baseline recommendations for every subscriber in the logs. No stored model is required.

    Program biases are rounded to nine decimal places for ranking, so floating-point noise does not break ties.
    """
    pairs = build_ratings_table(sources)
    model = fit_biases(pairs.filter(is_rated()))

    def lookup_biases(join_key: str, bias_df: DataFrame, output_col: str) -> DataFrame:
        return (
            get_distinct_ids(pairs, join_key)
            .join(bias_df, join_key, "left")
            .select(join_key, F.coalesce("bias", F.lit(0.0)).alias(output_col))
        )

    subscriber_biases = lookup_biases("subsr_id", model.subscribers, "patience")
    program_biases = lookup_biases("program_id", model.programs, "appeal")
    entries = recommend_from_global_ranking(
        subscriber_biases,
        pairs.filter(is_watched()),
        program_biases,
        F.round("appeal", 9),
    )
    prediction = model.global_mean + F.col("patience") + F.col("appeal")
    return entries.select(
        "subsr_id", "rank", "program_id", prediction.alias("pred_rating")
    )


def recommend_long_tail(
    sources: Sources, model: FactorModel, max_viewers: int = LONG_TAIL_MAX_VIEWERS
) -> DataFrame:
    """For each viewer, recommend valid catalog programs that have at most `max_viewers` viewers.

    Long-tail programs rarely outscore popular ones, so they are ranked separately. Requires a genre-aware model.
    """
    watched = materialize(watched_pairs(to_watch_events(sources.watches)))
    popular_programs = count_viewers(watched).filter(F.col("viewers") > max_viewers)
    catalog_programs = model.programs.join(
        filter_valid_catalog(sources.catalog), "program_id", "left_semi"
    )
    candidates = catalog_programs.join(popular_programs, "program_id", "left_anti")
    return Recommender(model, candidates).lists(build_histories(watched, is_watched()))


def publish_discovery_lists(
    sources: Sources, output: str, max_viewers: int = LONG_TAIL_MAX_VIEWERS
) -> DataFrame:
    """Overwrite `lists` with long-tail recommendations from a stored genre-aware model."""
    store = Store(sources.spark, output)
    store.publish(
        {
            "lists": explode_lists(
                recommend_long_tail(
                    sources, FactorModel.from_sources(sources), max_viewers
                )
            )
        }
    )
    return store.read("lists")


def publish_list_documents(sources: Sources, output: str) -> DataFrame:
    """Overwrite the JSON files in `output` with one line per subscriber and return the entries read back.

    A program counts as seen here if it has any rating, including zero.
    """
    Feed(sources.spark, output).replace(
        recommend_from_stored_model(sources, is_rated()), write_list_documents
    )
    return read_list_documents(sources.spark, [output])


def publish_target_audiences(
    sources: Sources, output: str, audience_size: int = AUDIENCE_SIZE
) -> DataFrame:
    """Overwrite the campaign `audiences` with the top-scoring registered subscribers for each catalog program.

    Only IDs known to the stored model are included, and subscribers are never targeted for a program they have watched.
    """
    model = FactorModel.from_sources(sources)
    programs = model.programs.join(
        filter_valid_catalog(sources.catalog), "program_id", "left_semi"
    )
    subscriber_ids = model.subscribers.select("subsr_id").join(
        sources.subscribers, "subsr_id", "left_semi"
    )
    histories = build_histories(
        to_watch_events(sources.watches).filter(is_watched()), is_watched()
    )
    audiences = find_target_audiences(
        model,
        programs,
        subscriber_ids.join(histories, "subsr_id", "left"),
        audience_size,
    )
    store = Store(sources.spark, output)
    store.publish({"audiences": audiences})
    return store.read("audiences")


def publish_titled_lists(sources: Sources, output: str) -> DataFrame:
    """Overwrite `lists` with recommendations and titles from the valid catalog for all registered subscribers.

    Subscribers known to the model get personalized lists; cold-start subscribers get the most-watched programs.
    """
    model = FactorModel.from_sources(sources)
    subscriber_ids = get_distinct_ids(sources.subscribers, "subsr_id")
    watched, titles = watched_pairs(
        to_watch_events(sources.watches)
    ), get_program_titles(filter_valid_catalog(sources.catalog))
    watched, titles = materialize_all(watched, titles)

    def recommend_personalized() -> DataFrame:
        known_ids = subscriber_ids.join(model.subscribers, "subsr_id", "left_semi")
        histories = known_ids.join(
            build_histories(watched, is_watched()), "subsr_id", "left"
        )
        entries = explode_lists(Recommender(model, titles).lists(histories))
        return entries.withColumnRenamed("pred_rating", "score").withColumn(
            "source", F.lit("model")
        )

    def recommend_popular() -> DataFrame:
        viewer_counts = titles.join(count_viewers(watched), "program_id", "left")
        programs = viewer_counts.select(
            "program_id", F.coalesce("viewers", F.lit(0)).cast("double").alias("score")
        )
        cold_start_ids = subscriber_ids.join(model.subscribers, "subsr_id", "left_anti")
        return recommend_from_global_ranking(
            cold_start_ids, watched, programs, F.col("score")
        ).withColumn("source", F.lit("popular"))

    personalized_entries, popular_entries = run_concurrently(
        sources.spark, [recommend_personalized, recommend_popular]
    )
    entries_with_titles = personalized_entries.unionByName(popular_entries).join(
        titles, "program_id"
    )
    store = Store(sources.spark, output)
    store.publish(
        {
            "lists": entries_with_titles.select(
                "subsr_id", "rank", "program_id", "program_name", "source", "score"
            )
        }
    )
    return store.read("lists")
