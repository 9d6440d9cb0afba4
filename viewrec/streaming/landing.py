"""Ingest log rows exactly once, partitioned by status and week for efficient weekly reads.

<output>/<log name>/status=ok/log_week=<week>/          valid rows
<output>/<log name>/status=<reason>/log_week=<week>/    quarantined rows
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewrec.functions.times import UNDATED_WEEK, sunday_week
from viewrec.operators.lines import STATUS_OK
from viewrec.operators.logs import is_excluded, has_null_id
from viewrec.schemas import CLICKS, WATCHES, Table
from viewrec.streaming.runtime import configure_trigger

LOGS = (WATCHES, CLICKS)


def row_status() -> Column:
    """Return a status column: `ok` for a valid log row, otherwise the first matching quarantine reason."""
    return (
        F.when(is_excluded(), "excluded")
        .when(has_null_id(), "missing_id")
        .when(F.col("log_dt").isNull(), "missing_time")
        .otherwise(STATUS_OK)
    )


def start_landing(
    rows: DataFrame, log: Table, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends log rows, unchanged and without a shuffle, to the valid or quarantine partitions."""
    tagged_rows = rows.withColumns(
        {"status": row_status(), "log_week": sunday_week("log_dt")}
    )
    writer = tagged_rows.writeStream.format("parquet").partitionBy("status", "log_week")
    return configure_trigger(
        writer, f"{output}/_checkpoints/{log.name}", interval
    ).start(f"{output}/{log.name}")


def _read_raw_rows(spark: SparkSession, log: Table, output: str) -> DataFrame:
    schema = (
        StructType(list(log.schema)).add("status", "string").add("log_week", "integer")
    )
    return spark.read.schema(schema).parquet(f"{output}/{log.name}")


def read_full_log(spark: SparkSession, log: Table, output: str) -> DataFrame:
    """Read all ingested rows, with the `log_week` partition column, as a drop-in replacement for the source table."""
    return _read_raw_rows(spark, log, output).drop("status")


def read_valid_rows(spark: SparkSession, log: Table, output: str) -> DataFrame:
    """Read the valid, timestamped rows, with the `log_week` partition column."""
    return (
        _read_raw_rows(spark, log, output)
        .filter(F.col("status") == STATUS_OK)
        .drop("status")
    )


def read_quarantined_rows(spark: SparkSession, log: Table, output: str) -> DataFrame:
    """Read the quarantined rows, with the reason in `status`."""
    return (
        _read_raw_rows(spark, log, output)
        .filter(F.col("status") != STATUS_OK)
        .drop("log_week")
    )


def read_landing_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return the ingested `row_count` and distinct `subscribers` count per `log_name`, `status` and `log_week`."""
    week = F.coalesce(sunday_week("log_dt"), F.lit(UNDATED_WEEK)).alias("log_week")
    logs = [
        _read_raw_rows(spark, log, output).withColumn("log_name", F.lit(log.name))
        for log in LOGS
    ]
    return (
        reduce(
            DataFrame.unionByName,
            (df.select("log_name", "status", week, "subsr_id") for df in logs),
        )
        .groupBy("log_name", "status", "log_week")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("subsr_id").alias("subscribers"),
        )
    )
