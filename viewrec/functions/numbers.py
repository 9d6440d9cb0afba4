"""Numeric column expressions that represent missing values as null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def watch_ratio(
    watch_time: Column | str = "use_tms", running_time: Column | str = "disp_rtm_sec"
) -> Column:
    """Return the unclipped fraction watched, or null if the ratio is not finite."""
    ratio = F.try_divide(watch_time, running_time)
    return F.when(F.abs(ratio) < math.inf, ratio)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def cap_at(value: Column, cap: Column) -> Column:
    """Limit `value` to at most `cap`, preserving nulls."""
    return F.when(value.isNotNull(), F.least(value, cap))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_metric(value: Column) -> Column:
    """Round a metric for dashboards: five decimal places, half to even, with no negative zero."""
    return F.rint(value * 1e5) / 1e5 + 0.0


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly and deterministically into buckets 0 to `num_buckets - 1`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
