"""Token counting, cached by content digest to avoid re-encoding a text within or across runs."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.llm.rows import document_key
from viewrec.llm.texts import chunk_slices
from viewrec.llm.tokenizing import ENCODE_BYTES, TextEncoder, TokenizerFile
from viewrec.sources import files
from viewrec.sources.scratch import materialize

# Use large tasks, because each task has to encode every distinct word in its input.
BYTES_PER_TASK = 256 << 20

_COUNTS_SCHEMA = "digest binary, n_tokens bigint"


def content_digest(text: Column, tokenizer: TokenizerFile) -> Column:
    """Return the SHA-256 of the text, applying only normalization that preserves this tokenizer's token count."""
    normalized = F.coalesce(text, F.lit(""))
    if tokenizer.drops_white_space:
        normalized = F.trim(F.regexp_replace(normalized, r"\s{2,}|[\t-\r]", " "))
    return F.unhex(F.sha2(normalized, 256))


def read_cached_counts(
    spark: SparkSession, cache: str, tokenizer: TokenizerFile
) -> DataFrame:
    """Read the cached `digest` and `n_tokens` for this tokenizer version.

    Concurrent runs may append the same digest, so duplicates are possible but always have the same count.
    """
    paths = [cache] if files.exists(spark, cache) else []
    cached_counts = spark.read.schema(f"{_COUNTS_SCHEMA}, tokenizer string").parquet(
        *paths
    )
    return cached_counts.filter(F.col("tokenizer") == tokenizer.digest).drop(
        "tokenizer"
    )


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer)
            for chunk in chunk_slices(batch["text"], ENCODE_BYTES):
                digests = batch["digest"][chunk].unique()
                _, lengths = encoder.encode(
                    batch["text"][chunk].take(
                        pc.index_in(digests, batch["digest"][chunk])
                    )
                )
                yield pa.record_batch(
                    {"digest": digests, "n_tokens": pa.array(lengths, pa.int64())}
                )

    return (
        texts.select("digest", "text")
        .mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)
        .distinct()
    )


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `was_cached` for each input row.

    `cache` is a Parquet directory partitioned by tokenizer version and does not need to exist yet. One text
    is fetched and encoded per uncached digest, and the new counts are appended to the cache. Null texts are
    treated as empty, duplicate rows are preserved, and columns other than `doc_id` and `text` are ignored.
    """
    spark = documents.sparkSession
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    doc_key = document_key().alias("document")
    digest = content_digest(F.col("text"), tokenizer).alias("digest")
    digests = materialize(documents.select(doc_key, n_bytes, digest))
    unique_digests = digests.groupBy("digest").agg(
        F.min("document").alias("document"), F.max("n_bytes").alias("size")
    )
    cached_counts = read_cached_counts(spark, cache, tokenizer)
    lookups = materialize(
        unique_digests.join(cached_counts, "digest", "left").distinct()
    )
    # Materialize cache misses separately so Spark knows their size and avoids shuffling the texts when there are few.
    misses = materialize(lookups.filter(F.col("n_tokens").isNull()).drop("n_tokens"))
    n_tasks = ceil((misses.agg(F.sum("size")).first()[0] or 0) / BYTES_PER_TASK)
    texts = documents.select(doc_key, "text").join(misses, "document")
    new_counts = materialize(
        _encode(
            texts.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism)),
            tokenizer,
        )
    )
    new_counts.withColumn("tokenizer", F.lit(tokenizer.digest)).write.partitionBy(
        "tokenizer"
    ).parquet(cache, mode="append")
    hits = lookups.filter(F.col("n_tokens").isNotNull()).select(
        "digest", "n_tokens", F.lit(True).alias("was_cached")
    )
    counts = hits.unionByName(new_counts.withColumn("was_cached", F.lit(False)))
    return digests.join(counts, "digest").select(
        "document.doc_id", "n_bytes", "n_tokens", "was_cached"
    )
