"""Assign contiguous global row numbers without shuffling the table into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.operators.logs import get_distinct_ids
from viewrec.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Return `df` as a scratch table with zero-based row numbers sorted by `order_by`, which must have no ties.

    Each range partition of the sort numbers its rows locally. Per-partition offsets then convert these to
    global row numbers, so only one summary row per partition is collected to the driver.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    offsets, preceding_rows = [], 0
    for partition_id, row_count, min_row_id in sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_slot")).collect()
    ):
        offsets += [preceding_rows - min_row_id] * (partition_id + 1 - len(offsets))
        preceding_rows += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_df.select(*df.columns, (F.col("_slot") + offset).alias(output_column))


def build_dense_index(df: DataFrame, id_column: str, output_column: str) -> DataFrame:
    """Build a scratch table mapping each distinct id in `id_column` to a zero-based index in ascending order."""
    return number_rows(get_distinct_ids(df, id_column), [id_column], output_column)
