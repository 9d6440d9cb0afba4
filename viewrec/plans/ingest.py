"""Jobs that ingest late-arriving text lines into stored tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.times import UNDATED_WEEK, sunday_week
from viewrec.operators.lines import (
    STATUS_OK,
    apply_corrections,
    parse_correction_lines,
    get_latest_corrections,
    parse_watch_lines,
)
from viewrec.schemas import WATCH_LINES, WATCHES
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store
from viewrec.sources.scratch import materialize


def _filter_new_lines(lines: DataFrame, store: Store, table: str) -> DataFrame:
    """Return lines not yet in `table`. IDs increase in arrival order, so the lower bound prunes most stored files."""
    if table not in store:
        return lines
    existing_lines = store.read(table).filter(
        F.col("line_id") >= lines.agg(F.min("line_id")).scalar()
    )
    return lines.join(existing_lines.select("line_id"), "line_id", "left_anti")


def ingest_lines(sources: Sources, output: str) -> DataFrame:
    """Append valid lines to the watch log and invalid lines to `quarantine`; return each parsed line with its status.

    Ingestion is idempotent because each `line_id` is recorded in `loaded_lines` in the same commit.
    """
    parsed_lines = materialize(parse_watch_lines(sources.watch_lines))
    store = Store(sources.spark, output)
    new_lines = _filter_new_lines(parsed_lines, store, "loaded_lines")
    is_valid = F.col("status") == STATUS_OK
    rows_by_table = {
        WATCHES.name: new_lines.filter(is_valid).select(WATCHES.columns),
        "quarantine": new_lines.filter(~is_valid).select(
            *WATCH_LINES.columns, "status"
        ),
        "loaded_lines": new_lines.select("line_id"),
    }
    transaction = store.change()
    run_concurrently(
        sources.spark,
        [partial(transaction.append, table, df) for table, df in rows_by_table.items()],
    )
    transaction.commit()
    return parsed_lines.drop("file_name", "line_text")


def _week_partition() -> Column:
    return F.coalesce(sunday_week("log_dt"), F.lit(UNDATED_WEEK))


def merge_corrections(sources: Sources, output: str) -> DataFrame:
    """Merge corrections into the stored watch log, initializing it from the source on the first run, and return it.

    The log is partitioned by week, and only affected partitions are read and rewritten. Each row records
    the `line_id` that last updated it. Invalid lines are appended to `unusable_lines`.
    """
    parsed_lines = materialize(parse_correction_lines(sources.watch_lines))
    corrections = materialize(get_latest_corrections(parsed_lines.filter("usable")))
    store = Store(sources.spark, output)
    if WATCHES.name in store:
        affected_weeks = {
            week
            for (week,) in corrections.select(_week_partition()).distinct().collect()
        }
        watch_log = store.read(
            WATCHES.name,
            [
                segment
                for segment in store.segments(WATCHES.name)
                if segment.part in affected_weeks
            ],
        )
    else:
        watch_log = sources.watches.select(
            *WATCHES.columns, F.lit(None).cast("long").alias("line_id")
        )
    invalid_lines = _filter_new_lines(
        parsed_lines.filter(~F.col("usable")), store, "unusable_lines"
    ).select(WATCH_LINES.columns)
    transaction = store.change()
    run_concurrently(
        sources.spark,
        [
            partial(
                transaction.replace_parts,
                WATCHES.name,
                apply_corrections(watch_log, corrections),
                _week_partition(),
            ),
            partial(transaction.append, "unusable_lines", invalid_lines),
        ],
    )
    transaction.commit()
    return store.read(WATCHES.name)
