"""Tests that the weekly feed job builds its recommendation lists from a single scan of the logs."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, rows
from viewrec.models import FactorModel
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_rated
from viewrec.operators.recommend import Recommender
from viewrec.plans.feeds import FeedJob
from viewrec.plans.prepare import load_source_events
from viewrec.plans.serving import recommend_from_stored_model
from viewrec.schemas import CLICKS, WATCHES
from viewrec.sources import Sources


def test_scans_each_log_once_per_dependent_feed(spark, awkward, output):
    rows_read = {
        log.name: spark.sparkContext.accumulator(0) for log in (WATCHES, CLICKS)
    }

    def read_with_row_counter(log):
        accumulator = rows_read[log.name]

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return awkward.read(log).mapInArrow(count_rows, log.schema)

    sources = awkward.replacing(
        {log.name: read_with_row_counter(log) for log in (WATCHES, CLICKS)}
    )
    FeedJob(sources, f"{output}/viewings", f"{output}/lists").run(41)
    assert rows_read[WATCHES.name].value == 2 * awkward.watches.count()
    assert rows_read[CLICKS.name].value == awkward.clicks.count()


@pytest.mark.parametrize(
    "seen",
    ["rating IS NOT NULL", "rating > 0.5"],
    ids=["never null", "null for clicks"],
)
def test_recommendations_at_cutoff_match_direct_ranking_from_events(awkward, seen):
    duplicated_sources = awkward.replacing(
        {
            log.name: awkward.read(log).union(awkward.read(log))
            for log in (WATCHES, CLICKS)
        }
    )
    events = load_source_events(awkward, 41)
    expected = Recommender(FactorModel.from_sources(awkward), events).lists(
        build_histories(events, F.expr(seen))
    )
    assert_same_rows(
        recommend_from_stored_model(duplicated_sources, F.expr(seen), 41), expected
    )


def test_clicks_alone_produce_candidates_unless_missing_id_or_outside_cutoff(
    spark, empty_dir
):
    clicks = spark.sql(
        """SELECT subsr_id, program_id, string(NULL) AS program_name, string(NULL) AS episode_num,
                  to_timestamp_ntz(day) AS log_dt, 10 AS month, 0 AS e_bool
        FROM VALUES (1, 10, '2023-10-02'), (1, 10, '2023-10-02'), (2, 11, '2023-10-09'), (NULL, 12, '2023-10-02'),
                    (3, NULL, '2023-10-02'), (4, 13, NULL), (5, 14, '2023-10-16') AS (subsr_id, program_id, day)"""
    )
    sources = Sources.from_parquet(spark, empty_dir).replacing({CLICKS.name: clicks})
    assert rows(
        recommend_from_stored_model(sources, F.col("rating") > 0, 41).drop("scores")
    ) == [(1, [10, 11]), (2, [10, 11])]
    assert recommend_from_stored_model(sources, is_rated(), 39).isEmpty()
