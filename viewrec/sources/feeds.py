"""Publish results to a fixed directory where downstream consumers see only the current run's output.

Each run stages its files in `<folder>.runs/<run>/`, which is not visible to consumers. Publishing moves the
previous run's files back to their staging directory and the new files into the feed. Nothing is deleted, and
files added to the feed by other writers are left untouched.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewrec.sources import files
from viewrec.sources.store import Store, Writer

_SUCCESS_MARKER = "_SUCCESS"


class Feed:
    """An output feed in `folder`. The `_SUCCESS` marker means it is complete and is absent while files are moved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._runs = f"{self.folder}.runs"

    def write(self, df: DataFrame, writer: Writer) -> str:
        """Write `df` to a staging directory without modifying the feed, and return the run ID."""
        run = uuid4().hex
        writer(df, f"{self._runs}/{run}")
        return run

    def publish(self, run: str) -> None:
        """Publish a staged run. Its ID is committed first so that the next run can clean up after a failure."""
        state_store = Store(self.spark, self._runs)
        previous_runs = [
            previous_run
            for previous_run in state_store.state.get("in_feed", [])
            if previous_run != run
        ]
        state_store.change().commit(in_feed=[*previous_runs, run])
        for previous_run in previous_runs:
            self._move_marker(self.folder, f"{self._runs}/{previous_run}")
            for name in files.list_names(
                self.spark, self.folder, f"part-{previous_run}-*"
            ):
                files.move(
                    self.spark,
                    f"{self.folder}/{name}",
                    f"{self._runs}/{previous_run}/{name}",
                )
        for name in files.list_names(self.spark, f"{self._runs}/{run}", "part-*"):
            files.move(
                self.spark,
                f"{self._runs}/{run}/{name}",
                f"{self.folder}/part-{run}{name.removeprefix('part')}",
            )
        self._move_marker(f"{self._runs}/{run}", self.folder)
        state_store.change().commit(in_feed=[run])

    def replace(self, df: DataFrame, writer: Writer) -> None:
        """Stage `df` as a new run and publish it."""
        self.publish(self.write(df, writer))

    def _move_marker(self, source: str, target: str) -> None:
        if files.exists(self.spark, f"{source}/{_SUCCESS_MARKER}") and not files.exists(
            self.spark, f"{target}/{_SUCCESS_MARKER}"
        ):
            files.move(
                self.spark, f"{source}/{_SUCCESS_MARKER}", f"{target}/{_SUCCESS_MARKER}"
            )
