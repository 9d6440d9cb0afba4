"""Parse unquoted, comma-separated watch log lines into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.text import (
    blank_to_null,
    parse_count,
    parse_id,
    parse_log_time,
    parse_seconds,
)
from viewrec.operators.logs import has_null_id
from viewrec.schemas import PAIR, WATCH_LINES, WATCHES

STATUS_OK = "ok"
VIEWING_KEY = [*PAIR, "log_dt"]

_NUMERIC_PARSERS = {
    "use_tms": parse_seconds,
    "disp_rtm_sec": parse_seconds,
    "count_watch": parse_count,
    "month": parse_count,
    "e_bool": parse_count,
}
_COLUMN_PARSERS = {
    "subsr_id": parse_id,
    "program_id": parse_id,
    "log_dt": parse_log_time,
} | _NUMERIC_PARSERS


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "fields", F.transform(F.split("line_text", ","), blank_to_null)
    )


def _get_field(column: str) -> Column:
    return F.get("fields", WATCHES.columns.index(column))


def _parse_fields() -> dict[str, Column]:
    raw_fields = {name: _get_field(name) for name in WATCHES.columns}
    return raw_fields | {
        name: parser(raw_fields[name]) for name, parser in _COLUMN_PARSERS.items()
    }


def _has_all_fields() -> Column:
    return F.size("fields") == len(WATCHES.columns)


def _any_malformed(*columns: str) -> Column:
    return F.array_contains(
        F.array(
            *(_get_field(name).isNotNull() & F.col(name).isNull() for name in columns)
        ),
        True,
    )


def parse_watch_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and the ten watch log columns, which are null unless the status is `ok`."""
    status = (
        F.when(~_has_all_fields(), "field_count")
        .when(_any_malformed(*PAIR), "bad_id")
        .when(_any_malformed("log_dt"), "bad_time")
        .when(_any_malformed(*_NUMERIC_PARSERS), "bad_number")
        .when(has_null_id(), "missing_id")
        .otherwise(STATUS_OK)
    )
    parsed = (
        _with_fields(lines).withColumns(_parse_fields()).withColumn("status", status)
    )
    masked_columns = [
        F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name)
        for name in WATCHES.columns
    ]
    return parsed.select(*WATCH_LINES.columns, "status", *masked_columns)


def parse_correction_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the ten watch log columns and flag valid corrections as `usable`.

    A correction requires only the viewing key (ids and timestamp) and a non-negative `use_tms`. Any other
    field that fails to parse becomes null.
    """
    parsed_fields = _parse_fields() | {
        "use_tms": parse_seconds(_get_field("use_tms"), signed=False)
    }
    is_usable = (
        _has_all_fields()
        & ~has_null_id()
        & F.col("log_dt").isNotNull()
        & F.col("use_tms").isNotNull()
    )
    return (
        _with_fields(lines)
        .withColumns(parsed_fields)
        .withColumn("usable", is_usable)
        .drop("fields")
    )


def get_latest_corrections(usable_lines: DataFrame) -> DataFrame:
    """Deduplicate usable corrections by viewing key, keeping the highest `line_id`."""
    value_columns = [name for name in WATCHES.columns if name not in VIEWING_KEY]
    latest = F.max_by(F.struct(*value_columns, "line_id"), "line_id").alias("latest")
    return (
        usable_lines.groupBy(VIEWING_KEY).agg(latest).select(*VIEWING_KEY, "latest.*")
    )


def apply_corrections(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the log: update `use_tms` on matching rows and insert unmatched corrections.

    Each row stores the `line_id` of its last update, so stale or replayed lines have no effect. A left join
    and an anti join replace a full outer join, for which Spark cannot split skewed keys.
    """
    updates = corrections.select(*VIEWING_KEY, "use_tms", "line_id").toDF(
        *VIEWING_KEY, "new_use_tms", "new_line_id"
    )
    is_newer = F.coalesce(
        F.col("new_line_id") > F.col("line_id"), F.col("new_line_id").isNotNull()
    )
    updated = log.join(updates, VIEWING_KEY, "left").withColumns(
        {
            "use_tms": F.when(is_newer, F.col("new_use_tms")).otherwise(
                F.col("use_tms")
            ),
            "line_id": F.greatest("line_id", "new_line_id"),
        }
    )
    matched_keys = (
        log.join(corrections, VIEWING_KEY, "left_semi").select(VIEWING_KEY).distinct()
    )
    inserted = corrections.join(matched_keys, VIEWING_KEY, "left_anti")
    return updated.select(log.columns).unionByName(inserted)
