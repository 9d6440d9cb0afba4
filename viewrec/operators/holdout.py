"""Deterministic train/test split with an exact test set size.

The test set consists of the pairs with the lowest hash of the seed and ids. The split is therefore
independent of row order and partitioning, and is stable across task retries.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import offsets, to_vector
from viewrec.functions.numbers import clip
from viewrec.schemas import PAIR

TEST_FRACTION = 0.25

# Number of leading hex digits used as a hash's numeric position, which must fit in a 64-bit integer.
POSITION_DIGITS = 15
GROUPS_PER_DOUBLING = 1024
SEARCH_RADIUS_DIVISOR = 32


def pair_hash(seed: int) -> Column:
    """Return a pair's pseudorandom sort key: the MD5 hex digest of `seed:subscriber:programme`."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *(F.col(name).cast("string") for name in PAIR)
        )
    )


def _build_hash_histogram(hashes: DataFrame, estimate: int, radius: int) -> pa.Table:
    """Count hashes per position bucket, using at most 113,000 buckets regardless of input size.

    Buckets are narrow near `estimate` and widen with distance. Beyond `radius`, each side is a single bucket.
    """
    distance = clip(F.col("position") - estimate, -radius, radius)
    buckets = hashes.groupBy(
        F.signum(distance) * F.floor(F.log2(F.abs(distance) + 1) * GROUPS_PER_DOUBLING)
    )
    histogram = buckets.agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.count("*").alias("size"),
    )
    return histogram.select("low", "high", "size").toArrow().sort_by("low")


def _find_test_threshold(hashes: DataFrame, fraction: float) -> str:
    """Find an inclusive upper bound that selects exactly ceil(`fraction` * n) of n hashes, without a global sort.

    Hashes are uniformly distributed, so the threshold can be estimated closely. Each pass builds a histogram
    around the estimate and narrows the search to the bucket containing the threshold. This usually takes one
    pass for a million pairs and two for a trillion.
    """
    hashes = hashes.withColumn(
        "position", F.conv(F.substring("hash", 1, POSITION_DIGITS), 16, 10).cast("long")
    )
    low, high = 0, 16**POSITION_DIGITS
    remaining, estimate = None, round(fraction * high)
    while True:
        histogram = _build_hash_histogram(
            hashes, estimate, (high - low) // SEARCH_RADIUS_DIVISOR + 1
        )
        bucket_offsets = offsets(to_vector(histogram["size"]))
        if remaining is None:
            remaining = math.ceil(Fraction(str(fraction)) * int(bucket_offsets[-1]))
        if remaining == 0:
            return ""
        bucket_index = int(bucket_offsets.searchsorted(remaining)) - 1
        low, high, size = (column[bucket_index].as_py() for column in histogram.columns)
        remaining -= int(bucket_offsets[bucket_index])
        if remaining == size:
            return f"{high:0{POSITION_DIGITS}x}".ljust(32, "f")
        # Use a single comparison because `between` would hash every row twice.
        hashes = hashes.filter(
            F.abs(2 * F.col("position") - (low + high)) <= high - low
        )
        if low == high:
            return hashes.orderBy("hash").limit(remaining).agg(F.max("hash")).first()[0]
        estimate = low + (high - low) * remaining // size


def mark_holdout(
    pairs: DataFrame, eligible: Column, fraction: float = TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add an `is_test` flag that is true for exactly ceil(`fraction` * n) of the n `eligible` pairs.

    `pairs` is read several times, so pass a stored or materialised table.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the test fraction must lie between 0 and 1, not {fraction}")
    threshold = _find_test_threshold(
        pairs.filter(eligible).select(pair_hash(seed).alias("hash")), fraction
    )
    return pairs.withColumn(
        "is_test", F.coalesce(eligible & (pair_hash(seed) <= threshold), F.lit(False))
    )


def train_rating() -> Column:
    """Return the rating for training pairs and null for held-out pairs."""
    return F.when(~F.col("is_test"), F.col("rating"))


def mask_test_ratings(split_pairs: DataFrame) -> DataFrame:
    """Set test ratings to null, keeping all pairs so that every id is present in the training data."""
    return split_pairs.withColumn("rating", train_rating()).drop("is_test")


def get_held_out_pairs(split_pairs: DataFrame) -> DataFrame:
    """Return the test pairs with their ratings."""
    return split_pairs.filter("is_test").drop("is_test")
