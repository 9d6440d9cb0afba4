"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.llm.rows import nest_columns, unnest_columns, with_distinct_random_keys
from viewrec.operators.numbering import number_rows
from viewrec.sources.scratch import materialize

ROWS_PER_CELL = 1_000_000
MIN_LANES = 16

# Expected copies use fixed-point arithmetic (multiples of 2^-24), so sums are exact in any order.
_FRACTION_BITS = 24
_CLASSES_PER_DOUBLING = 16
_CELL_KEYS = ["origin", "size_class", "lane"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the target size is `share` times the corpus, with each source capped at `max_repeats` epochs."""

    share: float = 1.5
    max_repeats: float = 2
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("origin")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order with null last."""
    numbered = number_rows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(F.col("number") % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources to the others."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = weight * size_per_weight < cap
        total_size, uncapped_count, uncapped_weight, capped_size = sources.agg(
            F.sum("source_size"),
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(is_uncapped, 0.0).otherwise(cap)),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = max(
            size_per_weight, (config.share * total_size - capped_size) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _assign_cells(df: DataFrame, num_lanes: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their cell keys, and a materialized table of `documents` count and total `size` per cell."""
    rows = df.withColumns(
        {
            "size_class": -F.coalesce(
                F.floor(F.log2(F.col("size") + 1) * _CLASSES_PER_DOUBLING), F.lit(0)
            ),
            "lane": F.pmod("draw", F.lit(num_lanes)),
        }
    )
    return rows, materialize(
        rows.groupBy(_CELL_KEYS).agg(
            F.count("*").alias("documents"), F.sum("size").alias("size")
        )
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and the number of `copies` to sample.

    A document's expected copy count is `target / source_size`. Systematic sampling rounds it up or down: the
    counts are cumulatively summed per source from a random offset, and a document gets one copy for each integer
    boundary it crosses. Documents are ordered longest first, so a source misses its target by about one long
    document at most. The sum is computed in cells of bounded size rather than over a whole source at once.

    `size` defaults to the word count of `text`; null counts as 0. A null source is its own group. Sources with
    no words or no positive `weight` get no copies, and duplicate weight entries are summed. Duplicate rows count
    as separate documents. The result depends on the seed and `doc_id`, not on the partitioning; equal or null
    ids are ordered by text hash. If they produce an oversized cell, keys are salted with the input position.
    """
    size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    num_lanes = max(MIN_LANES, ceil(documents.count() / ROWS_PER_CELL))
    keyed = nest_columns(
        documents,
        origin=_null_safe_source_key(),
        size=size,
        draw=F.xxhash64(F.lit(config.seed), "doc_id"),
    )
    rows, cells = _assign_cells(keyed, num_lanes)
    if cells.filter(F.col("documents") > 2 * ROWS_PER_CELL).count():
        rows, cells = _assign_cells(with_distinct_random_keys(keyed), num_lanes)
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = (
        cells.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = _allocate_targets(
        materialize(sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))),
        config,
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn(
        "expected", F.round(sampling_rate * (1 << _FRACTION_BITS)).cast("bigint")
    )

    cell_total = F.col("documents") * F.col("expected")
    offset = F.pmod(
        F.xxhash64(F.lit(config.seed), "origin"), F.lit(1 << _FRACTION_BITS)
    )
    cell_start = (
        offset
        + F.sum(cell_total).over(
            Window.partitionBy("origin").orderBy("size_class", "lane")
        )
        - cell_total
    )
    cell_starts = cells.join(sources, "origin").select(
        *_CELL_KEYS, "source_size", "target", "expected", cell_start.alias("before")
    )
    tiebreakers = [F.xxhash64("row.text")] if "text" in documents.columns else []
    cell_window = (
        Window.partitionBy(_CELL_KEYS)
        .orderBy(F.desc("size"), "draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = rows.join(cell_starts, _CELL_KEYS).withColumn(
        "reached", F.col("before") + F.sum("expected").over(cell_window)
    )
    prev_total = F.col("reached") - F.col("expected")
    copies = F.shiftright("reached", _FRACTION_BITS) - F.shiftright(
        prev_total, _FRACTION_BITS
    )
    return unnest_columns(
        running_totals.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row of `plan_mix` `copies` times, adding a zero-based `copy` index."""
    sampled = plan_mix(documents, weights, config, size).filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
