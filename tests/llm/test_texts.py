"""Tests for passing whole texts to Python workers in size-limited Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from viewrec.llm.texts import batches_of, chunk_slices


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "", "x" * 50, "de", "f"])
    assert list(chunk_slices(texts, 10)) == [slice(0, 4), slice(4, 6)]
    assert list(chunk_slices(texts[:0], 10)) == []


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    def get_batch_sizes():
        texts_df = spark.range(100, numPartitions=1).select(
            F.repeat(F.lit("x"), 1000).alias("text")
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n bigint",
        )
        return [row.n for row in sizes_df.collect()]

    with batches_of(spark, 10_000):
        limited_sizes = get_batch_sizes()
    assert sum(limited_sizes) == 100 and max(limited_sizes) <= 11
    assert get_batch_sizes() == [100]
