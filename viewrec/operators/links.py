"""Partition pairs by subscriber for algorithms that propagate values between programmes and subscribers.

The pairs are shuffled by subscriber once. Each iteration then joins one value per programme, aggregates by
subscriber within partitions, and shuffles only the partial sums per programme.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.sources.scratch import cached

MAX_BROADCAST_PROGRAMS = 1_000_000
STEPS_PER_CHECKPOINT = 10
ROWS_PER_TASK = 5_000_000


def repartition_by_subscriber(pairs: DataFrame, fan_out: int) -> DataFrame:
    """Repartition a stored pairs table by subscriber for a step that expands each pair into `fan_out` rows.

    Adaptive query execution sizes partitions by input size alone and would give such a step too few tasks.
    """
    min_partitions = math.ceil(pairs.count() * fan_out / ROWS_PER_TASK)
    return pairs.repartition(
        max(pairs.sparkSession.sparkContext.defaultParallelism, min_partitions),
        "subsr_id",
    )


@dataclass(frozen=True)
class CachedPairs:
    """Cached pairs with their distinct programme count and mean rating (0 if there are no ratings)."""

    table: DataFrame
    programs: int
    mean_rating: float

    def with_program_values(self, values: DataFrame) -> DataFrame:
        """Left join the pairs to `values`, a narrow table with at most one row per programme in the pairs."""
        can_broadcast = self.programs <= MAX_BROADCAST_PROGRAMS
        return self.table.join(
            F.broadcast(values) if can_broadcast else values, "program_id", "left"
        )


@contextmanager
def links_by_subscriber(
    rated: DataFrame, extend: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
) -> Iterator[CachedPairs]:
    """Cache `rated`, partitioned by subscriber, within a `with` block. `extend` may add per-subscriber columns."""
    with cached(
        extend(rated.repartition("subsr_id").sortWithinPartitions("subsr_id"))
    ) as table:
        program_stats = table.groupBy("program_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        program_count, mean_rating = program_stats.agg(
            F.count("*"), F.sum("total") / F.sum("n")
        ).first()
        yield CachedPairs(table, program_count, mean_rating or 0.0)
