"""Similarity and clustering queries over the watch graph and the stored model's factor vectors."""

from pyspark.sql import DataFrame, SparkSession

from viewrec.operators import cowatch, graph, similarity
from viewrec.operators.clustering import segment_subscribers
from viewrec.operators.logs import to_watch_events
from viewrec.operators.pairs import watched_pairs
from viewrec.queries.lists import SAMPLE_SUBSCRIBER
from viewrec.schemas import STORED_COMPONENTS
from viewrec.sources import Sources
from viewrec.sources.scratch import materialize


def _load_watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return watched_pairs(to_watch_events(Sources.from_parquet(spark, data_dir).watches))


def cowatch_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each program's 10 nearest neighbours by shared viewers, for "viewers also watched" recommendations."""
    return cowatch.find_cowatch_neighbours(
        materialize(_load_watched_pairs(spark, data_dir))
    )


def cowatch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 programs per viewer by co-watch similarity, each with its top contributing watched program."""
    watched = materialize(_load_watched_pairs(spark, data_dir))
    return cowatch.recommend_from_neighbours(
        watched, materialize(cowatch.find_cowatch_neighbours(watched))
    )


def watch_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the subscriber-program watch graph."""
    return graph.connected_components(_load_watched_pairs(spark, data_dir))


def random_walk_scores(
    spark: SparkSession, data_dir: str, subscriber: int = SAMPLE_SUBSCRIBER
) -> DataFrame:
    """Score programs for one subscriber using personalized PageRank on the watch graph."""
    return graph.compute_personalized_pagerank(
        materialize(_load_watched_pairs(spark, data_dir)), subscriber
    )


def similar_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each program's 10 nearest neighbours in the stored model, for "more like this" recommendations."""
    program_factors = Sources.from_parquet(spark, data_dir).program_factors
    return similarity.find_exact_neighbours(
        program_factors, "program_id", STORED_COMPONENTS
    )


def approx_similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours per subscriber in the stored model, avoiding an all-pairs comparison."""
    subscriber_factors = Sources.from_parquet(spark, data_dir).subscriber_factors
    return similarity.find_approximate_neighbours(
        subscriber_factors, "subsr_id", STORED_COMPONENTS
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into 10 segments by their stored factors, for shared recommendations and campaigns."""
    return segment_subscribers(
        Sources.from_parquet(spark, data_dir).subscriber_factors, STORED_COMPONENTS
    )
