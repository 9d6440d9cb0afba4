"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewrec.session import run_concurrently
from viewrec.sources import files

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which may be left unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="viewrec-"))
    return context.getCheckpointDir()


@cache
def _get_session_folder(spark: SparkSession, root: str) -> str:
    return files.create_temporary_folder(spark, root, "viewrec")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder, cleaned up no later than application exit."""
    return f"{_step_folder.get() or _get_session_folder(spark, get_checkpoint_root(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the `with` block. Use in long-running applications."""
    with files.transient_folder(
        spark, _get_session_folder(spark, get_checkpoint_root(spark)), "step"
    ) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner an accurate size for join selection.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(materialize, frame) for frame in frames]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block, preserving its partitioning."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
