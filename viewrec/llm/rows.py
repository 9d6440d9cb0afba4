"""Helpers for building document keys and passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.sources.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Return a non-null key that is equal for rows with the same `doc_id` and `text`. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_distinct_random_keys(df: DataFrame) -> DataFrame:
    """Salt `draw` with each row's input position, materializing the result so that the keys stay stable."""
    return materialize(
        df.withColumn("draw", F.xxhash64("draw", F.monotonically_increasing_id()))
    )


def nest_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_columns` at the top level."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unnest_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, replacing columns of the same name (case-insensitive)."""
    input_columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(input_columns | {name: F.col(name) for name in result_columns}).values()
    )
