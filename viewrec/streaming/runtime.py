"""Shared streaming utilities: the file source, triggers, and an idempotent upsert sink."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewrec.schemas import Table
from viewrec.sources.keyed import KeyedTable
from viewrec.sources.scratch import releasing_scratch

logger = logging.getLogger(__name__)

# Without a watermark, state outgrows the executor heap, so store it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `<inbox>/<table name>`, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{inbox}/{table.name}")


def configure_trigger(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: every `interval` (e.g. "5 minutes") if given, else `availableNow`."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def upsert_batches(
    updates: DataFrame,
    table: KeyedTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that applies `transform` to each micro-batch of `updates` and upserts the result into `table`.

    The batch ID is committed with the rows. A batch replayed after a restart is still computed, so the streaming
    state catches up, but is not upserted again. Any other out-of-sequence batch ID means the checkpoint or the
    table was replaced, and fails the query to avoid losing or duplicating rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_id = table.store.state.get("last_batch", -1)
        if batch_id == last_id + 1:
            with releasing_scratch(updates.sparkSession):
                table.upsert(transform(batch), last_batch=batch_id)
        elif batch_id == last_id:
            logger.info("batch %d is already in %s", batch_id, table.name)
            batch.count()
        else:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, but table {table.name} is at batch {last_id}"
            )

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    with _apply_state_defaults(updates.sparkSession, interval):
        return configure_trigger(
            writer, f"{table.store.root}/_checkpoint", interval
        ).start()


@contextmanager
def _apply_state_defaults(spark: SparkSession, interval: str | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so a query can copy them at startup.

    Long-running queries use changelog checkpointing. An `availableNow` query would replay the changelogs
    row by row on every start, so it checkpoints incremental state snapshots instead.
    """
    defaults = _STATE_SETTINGS | {
        _CHANGELOG_CHECKPOINTING_KEY: "true" if interval else "false"
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
