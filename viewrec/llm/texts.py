"""Helpers for processing whole texts within a task in size-bounded chunks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.batches import offsets, run_starts, to_vector

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most `limit` bytes each, excluding the last text in the slice."""
    sizes = to_vector(pc.binary_length(texts).fill_null(0))
    starts = run_starts(offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


@contextmanager
def batches_of(spark: SparkSession, limit: int) -> Iterator[None]:
    """Limit Arrow batches to about `limit` bytes for actions run inside the `with` block.

    Executors hold several off-heap copies of each batch, so batches larger than a chunk waste memory.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, limit)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text into lowercase alphanumeric words as UTF-8 bytes. A null text gives an empty list."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    cleaned = pc.replace_substring_regex(
        lowercased, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    return (
        text.translate(_WORD_BYTES).split()
        for text in cleaned.cast(pa.large_binary()).to_pylist()
    )


def make_text_udf(
    return_type: str, make_transform: Callable[[], Callable[[pa.Array], pa.Array]]
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `make_transform` once per task and applies the result to each chunk of texts."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            yield from (transform(texts[chunk]) for chunk in chunk_slices(texts))

    # Mark as nondeterministic, or Spark inlines the UDF into every filter on its result and processes each text twice.
    return F.arrow_udf(transform_batches, return_type).asNondeterministic()
