"""Queries for extracts, exports and stored tables. Several simulate a failure or rerun that the job must tolerate."""

from pyspark.sql import DataFrame, SparkSession

from viewrec.plans import ingest
from viewrec.plans.bundle import ModelBundle, publish_stored_model
from viewrec.plans.extract import WeekExtractJob, export_query
from viewrec.plans.feeds import FeedJob
from viewrec.plans.incremental import merge_pair_totals
from viewrec.plans.weekly import FIRST_WEEK
from viewrec.schemas import PAIR
from viewrec.sources import Sources
from viewrec.sources.scratch import new_scratch_path

VALID_WATCH_ROWS = "SELECT * FROM vods_sumut WHERE e_bool = 0"


def week_cursor_extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of three weekly extracts, where the second is interrupted after writing and retried."""
    job = WeekExtractJob(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "weeks"),
        logs_complete=True,
    )
    job.run()
    job.write_next_week()
    job.run()
    return job.run()


def query_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid watch rows to headerless CSV and read them back."""
    return export_query(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "csv"),
        VALID_WATCH_ROWS,
    )


def consumer_feed_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of both feeds after two weekly runs and a third that is interrupted before publishing."""
    job = FeedJob(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "csv"),
        new_scratch_path(spark, "json"),
    )
    job.run(FIRST_WEEK)
    job.run(FIRST_WEEK + 1)
    job.write(FIRST_WEEK + 2)
    return job.contents()


def watch_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw text lines and return each with its validation status and typed values."""
    return ingest.ingest_lines(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "ingested")
    )


def watch_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming lines into the stored watch log and return the merged watch events."""
    merged_df = ingest.merge_corrections(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "merged")
    )
    return merged_df.select(*PAIR, "log_dt", "use_tms", "line_id")


def pair_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pair totals after the initial load and two weekly increments, replaying the last one."""
    sources = Sources.from_parquet(spark, data_dir)
    output_path = new_scratch_path(spark, "totals")
    for weeks in (range(FIRST_WEEK + 1), [FIRST_WEEK + 1], [FIRST_WEEK + 2]):
        merge_pair_totals(sources, output_path, weeks)
    return merge_pair_totals(sources, output_path, [FIRST_WEEK + 2])


def model_bundle_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored model for two consecutive weeks, then load the bundle and return its inventory."""
    sources = Sources.from_parquet(spark, data_dir)
    output_path = new_scratch_path(spark, "bundle")
    for week in (FIRST_WEEK, FIRST_WEEK + 1):
        publish_stored_model(sources, output_path, week)
    return ModelBundle.load(spark, output_path).inventory()
