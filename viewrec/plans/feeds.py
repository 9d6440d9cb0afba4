"""Weekly feeds for external systems: watch logs up to the cutoff as CSV and recommendations as JSON."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.operators.logs import is_excluded, has_null_id, filter_through_week
from viewrec.operators.pairs import is_rated
from viewrec.plans.serving import recommend_from_stored_model
from viewrec.schemas import WATCHES
from viewrec.session import run_concurrently
from viewrec.sources import Sources
from viewrec.sources.csv_files import read_csv, write_csv
from viewrec.sources.feeds import Feed
from viewrec.sources.list_documents import read_documents, write_list_documents


@dataclass(frozen=True)
class FeedJob:
    """Maintains the feeds in `csv_folder` and `json_folder`. Neither is published until both are written."""

    sources: Sources
    csv_folder: str
    json_folder: str

    def write(self, week: int, year: int | None = None) -> dict[Feed, str]:
        """Stage both feeds with data through `week`, without publishing them."""
        spark = self.sources.spark
        watches = filter_through_week(
            self.sources.watches.filter(~is_excluded() & ~has_null_id()), week, year
        )
        csv_feed, json_feed = feeds = Feed(spark, self.csv_folder), Feed(
            spark, self.json_folder
        )
        writes = [
            partial(csv_feed.write, watches.select(WATCHES.columns), write_csv),
            lambda: json_feed.write(
                recommend_from_stored_model(self.sources, is_rated(), week, year),
                write_list_documents,
            ),
        ]
        return dict(zip(feeds, run_concurrently(spark, writes)))

    def run(self, week: int, year: int | None = None) -> None:
        """Write and publish both feeds with data through `week`, replacing the previous versions."""
        for feed, staged_run in self.write(week, year).items():
            feed.publish(staged_run)

    def contents(self) -> DataFrame:
        """Summarize the published feeds per subscriber: `csv_rows` and `documents` counts and `recommended` IDs."""
        spark = self.sources.spark
        watches = read_csv(spark, [self.csv_folder], WATCHES.schema).select("subsr_id")
        program_ids = F.transform("data", lambda entry: entry[0].cast("long")).alias(
            "listed"
        )
        documents = read_documents(spark, [self.json_folder]).select(
            "subsr_id", program_ids
        )
        return (
            watches.unionByName(documents, allowMissingColumns=True)
            .groupBy("subsr_id")
            .agg(
                F.count_if(F.col("listed").isNull()).alias("csv_rows"),
                F.count("listed").alias("documents"),
                F.flatten(F.collect_list("listed")).alias("recommended"),
            )
        )


def publish_feeds(
    sources: Sources, output: str, week: int, year: int | None = None
) -> DataFrame:
    """Overwrite the `viewings` (CSV) and `lists` (JSON) feeds with data through `week` and return a summary."""
    job = FeedJob(sources, f"{output}/viewings", f"{output}/lists")
    job.run(week, year)
    return job.contents()
