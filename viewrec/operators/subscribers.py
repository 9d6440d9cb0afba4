"""Select the subscribers that a weekly model serves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.operators.logs import get_distinct_ids


def filter_below_max_logged_id(subscribers: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the distinct ids in `subscribers` that are strictly below the maximum id in `log_df`.

    Ids are assigned in increasing order, so this excludes subscribers who joined after the cutoff.
    """
    max_id = log_df.agg(F.max("subsr_id")).scalar()
    return get_distinct_ids(subscribers.filter(F.col("subsr_id") < max_id), "subsr_id")


def flag_present(
    df: DataFrame, ids: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `join_key` exists in `ids`, which must be unique on that key."""
    joined = df.join(
        ids.select(join_key, F.lit(True).alias(flag_col)), join_key, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
