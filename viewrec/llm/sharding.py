"""A seeded two-pass shuffle of a corpus into shards of equal row count, using only built-in DataFrame functions.

The first pass hash-partitions the rows into buckets. The second permutes each bucket with Fisher-Yates.
Concatenating the buckets gives a uniformly random order, which is split into equal contiguous shards.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.llm.rows import nest_columns, unnest_columns, with_distinct_random_keys
from viewrec.sources.scratch import materialize

BUCKET_ROWS = 1024
BUCKET_BYTES = 64 << 20
MAX_TASKS = 1_000_000


def fisher_yates_position(index: Column, size: Column, seed: Column) -> Column:
    """Return the final position of the element at `index` after a Fisher-Yates shuffle of `size` elements.

    Step `i` swaps element `i` with the one at a random index from 0 to `i`. That index is a hash of the seed
    and the step, so each row can track its own position through the swaps without building an array of rows.
    """

    def swap(position: Column, step: Column) -> Column:
        swap_index = F.pmod(F.xxhash64(seed, step), step + 1)
        return (
            F.when(position == step, swap_index)
            .when(position == swap_index, step)
            .otherwise(position)
        )

    return F.aggregate(
        F.sequence(index.cast("bigint"), size - 1), index.cast("bigint"), swap
    )


def _assign_buckets(df: DataFrame, num_buckets: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `bucket`, and a materialized table of the row `count` per bucket."""
    bucketed = df.withColumn("bucket", F.pmod("draw", F.lit(num_buckets)))
    return bucketed, materialize(bucketed.groupBy("bucket").count())


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    The order depends on the seed and `key_columns`, not on the input partitioning. Buckets average at most
    `bucket_rows` rows and `BUCKET_BYTES` of `text`, which may be null. Rows with equal or null keys share a
    bucket but get distinct slots. If they produce an oversized bucket, every key is salted with the row's
    input position to remove the skew.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    num_buckets = max(1, ceil(num_rows / bucket_rows), ceil(total_bytes / BUCKET_BYTES))
    keyed = nest_columns(documents, draw=F.xxhash64(F.lit(seed), *key_columns))
    bucketed, counts = _assign_buckets(keyed, num_buckets)
    if counts.filter(F.col("count") > 2 * bucket_rows + 32).count():
        bucketed, counts = _assign_buckets(
            with_distinct_random_keys(keyed), num_buckets
        )

    # Assign consecutive buckets to each task, so that it writes a contiguous range of rows to one or two files.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        num_buckets,
        MAX_TASKS,
        max(num_partitions, ceil(total_bytes / (4 * BUCKET_BYTES))),
    )
    task = F.expr(f"int(bucket * {num_tasks} div {num_buckets})").alias("task")
    task_counts = counts.groupBy(task).agg(F.sum("count").alias("count"))
    task_start = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    task_starts = F.broadcast(
        task_counts.select("task", task_start.alias("task_start"))
    )

    sort_keys = [F.col("draw"), F.xxhash64("row.text")]
    bucket_window = Window.partitionBy("task", "bucket").orderBy(*sort_keys)
    numbered = (
        bucketed.select("*", task)
        .repartitionById(num_tasks, "task")
        .withColumns(
            {
                "in_task": F.row_number().over(
                    Window.partitionBy("task").orderBy("bucket", *sort_keys)
                )
                - 1,
                "index": F.row_number().over(bucket_window) - 1,
                "size": F.count("*").over(
                    bucket_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "bucket_seed": F.xxhash64(F.lit(seed), "bucket", F.lit("swaps")),
            }
        )
    )
    bucket_start = F.col("task_start") + F.col("in_task") - F.col("index")
    position = bucket_start + fisher_yates_position(
        F.col("index"), F.col("size"), F.col("bucket_seed")
    )
    shuffled = numbered.join(task_starts, "task").select(
        "row", position.alias("position")
    )
    shuffled = shuffled.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div {max(num_rows, 1)})")
    )
    slot = F.expr(
        f"position - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
    )
    return unnest_columns(shuffled.withColumn("slot", slot), "shard", "slot")


def write_shards(
    documents: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write the shuffled rows to a new `folder` and return the written table.

    Each non-empty shard is a `shard=<n>` partition directory. Reading its files in name order gives slot order.
    """
    sharded = assign_shards(documents, num_shards, seed, key_columns)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(folder)
