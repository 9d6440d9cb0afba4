"""Data quality checks: count source rows that training would drop, have an invalid ratio or would fan out a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec import schemas
from viewrec.functions.numbers import watch_ratio
from viewrec.operators.logs import (
    get_distinct_ids,
    is_excluded,
    has_null_id,
    filter_valid_rows,
)
from viewrec.operators.subscribers import flag_present
from viewrec.schemas import Table


def _count_rows_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows per key as `copies`, so a heavily duplicated row or id is pre-aggregated before any shuffle or join."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def _row_count_when(condition: Column) -> Column:
    return F.when(condition, F.col("copies"))


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _summarize_rule_failures(
    table: Table, group_counts: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Return one report row per rule. Each rule expression counts the failing rows in a group of `copies` rows."""
    failures = (_sum_or_zero(count).alias(rule) for rule, count in rules.items())
    totals = group_counts.agg(_sum_or_zero("copies").alias("total_rows"), *failures)
    report = totals.unpivot("total_rows", list(rules), "rule", "failed_rows")
    return report.select(
        F.lit(table.name).alias("table_name"), "rule", "total_rows", "failed_rows"
    )


def _is_unknown_id(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col("listed")


def _validate_log(
    table: Table,
    log_df: DataFrame,
    subscribers: DataFrame,
    programs: DataFrame,
    **extra_conditions: Column
) -> DataFrame:
    """Evaluate all rules for a log in one scan. Failures are summed per subscriber before joining `subscribers`."""
    conditions = extra_conditions | {
        "excluded": is_excluded(),
        "null_id": has_null_id(),
        "null_time": F.col("log_dt").isNull(),
        "unknown_program": _is_unknown_id("program_id"),
    }
    rules = {rule: _row_count_when(condition) for rule, condition in conditions.items()}
    rules["repeated_row"] = F.col("copies") - 1
    per_subscriber = (
        flag_present(
            _count_rows_by(log_df, *table.columns), programs, "program_id", "listed"
        )
        .groupBy("subsr_id")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.sum(count).alias(rule) for rule, count in rules.items())
        )
    )
    subscriber_rules = {rule: F.col(rule) for rule in rules} | {
        "unknown_subscriber": _row_count_when(_is_unknown_id("subsr_id"))
    }
    return _summarize_rule_failures(
        table,
        flag_present(per_subscriber, subscribers, "subsr_id", "listed"),
        subscriber_rules,
    )


def _build_id_rules(column: str) -> dict[str, Column]:
    return {
        "null_id": _row_count_when(F.col(column).isNull()),
        "repeated_id": F.when(F.col(column).isNotNull(), F.col("copies") - 1),
    }


def build_validation_report(
    watches: DataFrame, clicks: DataFrame, catalog: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Report `total_rows` and `failed_rows` per `table_name` and `rule`, evaluating every rule against every row."""
    ratio = watch_ratio()
    catalog_counts = catalog.groupBy("program_id").agg(
        F.count("*").alias("copies"), F.count_if(is_excluded()).alias("flagged")
    )
    known_ids = get_distinct_ids(subscribers, "subsr_id"), get_distinct_ids(
        filter_valid_rows(catalog), "program_id"
    )
    reports = [
        _validate_log(
            schemas.WATCHES,
            watches,
            *known_ids,
            no_ratio=ratio.isNull(),
            odd_ratio=~ratio.between(0, 1)
        ),
        _validate_log(schemas.CLICKS, clicks, *known_ids),
        _summarize_rule_failures(
            schemas.CATALOG,
            catalog_counts,
            _build_id_rules("program_id") | {"excluded": F.col("flagged")},
        ),
        _summarize_rule_failures(
            schemas.SUBSCRIBERS,
            _count_rows_by(subscribers, "subsr_id"),
            _build_id_rules("subsr_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)
