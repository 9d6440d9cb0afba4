"""Read and write a corpus's token ids as compressed, checksummed files sorted by `doc_id`.

`<folder>/blocks` contains Parquet files with one row per block: a few million range-coded token ids (see
`range_coder`) plus the ids and lengths of its documents. Documents never span blocks, and each block can
be decoded independently. `<folder>/index` stores each file's token offset in the corpus, and
`manifest.json` is written last to mark the output as complete.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrec.functions.batches import offsets, pack_ragged, to_vector
from viewrec.llm.range_coder import CorruptBlockError, decode_block, encode_block
from viewrec.llm.texts import batches_of, chunk_slices
from viewrec.llm.tokenizing import ENCODE_BYTES, TextEncoder, TokenizerFile
from viewrec.sources import files

BLOCK_TOKENS = 1 << 22
BYTES_PER_FILE = 256 << 20
MAX_FILES = 1_000_000

_BLOCKS_SCHEMA = "file int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, code binary"
_INDEX_SCHEMA = "file int, file_start bigint"
# Estimated per-row overhead, so that large numbers of empty texts are also split across tasks.
_ROW_BYTES = 256
# Blocks are already compressed, and large enough that the writer must check the row group size after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

EncodedDocument = tuple[int | None, np.ndarray]


def _encode_documents(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> Iterator[EncodedDocument]:
    for chunk in chunk_slices(batch["text"], ENCODE_BYTES):
        token_ids, lengths = encoder.encode(batch["text"][chunk])
        terminated_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
        yield from zip(
            batch["doc_id"][chunk].to_pylist(),
            np.split(terminated_ids, np.cumsum(lengths + 1)[:-1]),
        )


def _group_into_blocks(
    documents: Iterable[EncodedDocument], block_tokens: int
) -> Iterator[list[EncodedDocument]]:
    """Group consecutive documents into blocks of at least `block_tokens` tokens. The last block may be smaller."""
    block, n_tokens = [], 0
    for document in documents:
        block.append(document)
        if (n_tokens := n_tokens + len(document[1])) >= block_tokens:
            yield block
            block, n_tokens = [], 0
    if block:
        yield block


def _file_count(documents: DataFrame) -> int:
    """Return a file (and task) count that uses every core and limits each file to about `BYTES_PER_FILE` of text."""
    n_rows, n_bytes = documents.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    n_files = ceil((n_bytes + n_rows * _ROW_BYTES) / BYTES_PER_FILE)
    return min(
        max(documents.sparkSession.sparkContext.defaultParallelism, n_files), MAX_FILES
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each `text` without truncation, append `end_id`, and write the token ids to a new `folder`.

    A null or empty text produces only `end_id`. Duplicate rows are preserved, including documents upsampled
    by a data mix. Rows with the same `doc_id` are ordered by text hash, and null ids sort last. Other
    columns are ignored, and empty input produces a complete output folder with no blocks.
    """
    spark = documents.sparkSession
    # The input partition id is the last sort key only so that many identical rows can be split across partitions.
    rows = documents.select(
        F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    sorted_rows = rows.repartitionByRange(
        _file_count(documents), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = TextEncoder(tokenizer), 0
        encoded_docs = (
            document
            for batch in batches
            for document in _encode_documents(batch, encoder, end_id)
        )
        for block in _group_into_blocks(encoded_docs, block_tokens):
            doc_ids, token_arrays = zip(*block)
            token_ids = np.concatenate(token_arrays)
            yield pa.record_batch(
                {
                    "start": [start],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [list(map(len, token_arrays))],
                    "code": [encode_block(token_ids, encoder.vocabulary)],
                }
            )
            start += len(token_ids)

    blocks = sorted_rows.drop("origin").mapInArrow(
        encode_partition, _BLOCKS_SCHEMA.removeprefix("file int, ")
    )
    blocks_with_file_id = blocks.select(F.spark_partition_id().alias("file"), "*")
    with batches_of(spark, ENCODE_BYTES):
        blocks_with_file_id.write.options(**_BLOCK_WRITE_OPTIONS).parquet(
            f"{folder}/blocks"
        )
    written_blocks = _read_blocks(spark, folder)
    tokens_per_file = written_blocks.groupBy("file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    tokens_per_file.select("file", file_start.alias("file_start")).write.parquet(
        f"{folder}/index"
    )
    manifest = {
        "tokenizer": tokenizer.digest,
        "end_id": end_id,
        "n_tokens": _total_tokens(written_blocks),
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _total_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, stored_lengths, payload in zip(*batch.columns):
            token_ids = decode_block(payload.as_py())
            lengths = to_vector(stored_lengths.values)
            if len(token_ids) != lengths.sum():
                raise CorruptBlockError(
                    "the lengths of a block's documents do not add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": pack_ragged(token_ids, lengths),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus, and `ids` holds its token ids as little-endian
    uint32 values. Missing blocks raise immediately, while a corrupt block fails the task that reads it.
    """
    blocks = _read_blocks(spark, folder)
    if (
        _total_tokens(blocks)
        != files.read_json(spark, f"{folder}/manifest.json")["n_tokens"]
    ):
        raise CorruptBlockError(
            f"{folder} does not hold the blocks that its manifest counts"
        )
    index = F.broadcast(spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index"))
    indexed_blocks = blocks.join(index, "file", "left").withColumn(
        "start", F.col("file_start") + F.col("start")
    )
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return indexed_blocks.select("start", "doc_ids", "lengths", "code").mapInArrow(
        _decode_blocks, output_schema
    )
