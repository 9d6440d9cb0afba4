"""Headerless CSV I/O. Values round-trip unchanged, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, preserve leading and trailing whitespace, and keep microsecond timestamp precision.
CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
ROWS_PER_FILE = 2_000_000


def write_csv(frame: DataFrame, path: str) -> None:
    """Write `frame` as CSV to a new directory.

    All fields are quoted if a line could otherwise be blank or a file could start with a byte order mark.
    """
    quote_all = len(frame.columns) == 1 or frame.dtypes[0][1] == "string"
    frame.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, quoteAll=quote_all
    )


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on malformed records instead of returning nulls."""
    return spark.read.options(**CSV_OPTIONS).csv(
        paths, schema, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
