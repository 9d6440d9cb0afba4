"""Read and write recommendation lists as the JSON documents consumed by the front end.

{"subsr_id": 7, "columns": ["program_id", "pred_rating"], "index": [0, 1], "data": [[12, 0.9], [5, 0.8]]}
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.sources import files

ENTRY_COLUMNS = ["program_id", "pred_rating"]

# Each entry holds an ID and a score. Both are read as strings because a double would lose precision on 64-bit IDs.
DOCUMENT_SCHEMA = "subsr_id bigint, columns array<string>, index array<int>, data array<array<string>>"


def _build_document_json() -> Column:
    index = F.transform("program_ids", lambda _, position: position)
    entries = F.zip_with(
        "program_ids",
        "scores",
        lambda program_id, score: F.format_string("[%s,%s]", program_id, score),
    )
    return F.format_string(
        '{"subsr_id":%s,"columns":%s,"index":%s,"data":[%s]}',
        "subsr_id",
        F.lit(json.dumps(ENTRY_COLUMNS, separators=(",", ":"))),
        F.to_json(index),
        F.array_join(entries, ","),
    )


def write_list_documents(lists: DataFrame, path: str) -> None:
    """Write one JSON line per non-empty list to a new folder."""
    lists.filter(F.size("program_ids") > 0).select(_build_document_json()).write.text(
        path
    )


def write_list_document(list_df: DataFrame, path: str) -> None:
    """Write one subscriber's recommendation list to a single JSON file, overwriting any existing file."""
    (document_json,) = list_df.select(_build_document_json()).first()
    files.write_json(list_df.sparkSession, path, json.loads(document_json))


def read_documents(
    spark: SparkSession, paths: list[str], one_per_file: bool = False
) -> DataFrame:
    """Recursively read all documents under `paths`, failing on malformed records."""
    return spark.read.json(
        paths,
        DOCUMENT_SCHEMA,
        multiLine=one_per_file,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def read_list_documents(
    spark: SparkSession, paths: list[str], one_per_file: bool = False
) -> DataFrame:
    """Read documents and explode them to one row per entry: `subsr_id`, `list_index`, `program_id`, `pred_rating`."""
    documents = read_documents(spark, paths, one_per_file)
    return documents.select("subsr_id", F.inline(F.arrays_zip("index", "data"))).select(
        "subsr_id",
        F.col("index").alias("list_index"),
        F.col("data")[0].cast("long").alias("program_id"),
        F.col("data")[1].cast("double").alias("pred_rating"),
    )
