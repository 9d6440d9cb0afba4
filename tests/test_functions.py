"""Tests for column expressions and declared schemas."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.tables import make_dataframe
from viewrec import schemas
from viewrec.functions import numbers, text, times


def evaluate_expression(spark, schema, inputs, expression):
    indexed_df = make_dataframe(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(inputs)]
    )
    return [value for _, value in rows(indexed_df.select("n", expression))]


def test_week_number_and_week_start_match_python_datetime(spark):
    starts = [
        datetime(1, 1, 8),
        datetime(1899, 6, 1),
        datetime(1965, 1, 1, 23, 59, 59, 999_999),
        datetime(2095, 1, 1),
    ]
    days = [start + timedelta(days=n) for start in starts for n in range(4000)] + [
        datetime.max
    ]
    days += [datetime(1995, 1, 1) + timedelta(days=n) for n in range(13_000)]
    week_struct = F.struct(times.sunday_week("t"), times.week_start("t"))
    actual = evaluate_expression(
        spark, "t timestamp_ntz", [(day,) for day in days], week_struct
    )
    for day, (week, start) in zip(days, (pair.values() for pair in actual)):
        assert week == int(day.strftime("%U"))
        assert start == day.date() - timedelta(days=day.isoweekday() % 7)


def test_each_day_falls_only_within_its_own_week_bounds():
    for day in (datetime(2021, 12, 1, 12) + timedelta(days=n) for n in range(1200)):
        bounds = [times.week_bounds(day.year, week) for week in range(54)]
        matching_weeks = [
            week for week, (start, end) in enumerate(bounds) if start <= day <= end
        ]
        assert matching_weeks == [int(day.strftime("%U"))]


def test_time_differences_use_wall_clock_time(spark):
    intervals = [
        (datetime(2023, 10, 6, 23), datetime(2023, 10, 7, 1)),
        (datetime(2023, 3, 11, 12), datetime(2023, 3, 12, 12)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 14, 2, 29, 59, 500_000)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    columns = (F.col("a"), F.col("b"))
    assert evaluate_expression(
        spark, schema, intervals, times.whole_days_between(*columns)
    ) == [0, 1, 1]
    assert evaluate_expression(
        spark, schema, intervals, times.seconds_between(*columns)
    ) == [7200, 86_400, 172_799.5]


def test_watch_ratio_is_unclipped_and_null_unless_finite(spark):
    valid_rows = [(1800.0, 1200.0), (-3.0, 6.0), (5.0, math.inf)]
    invalid_rows = [
        (1.0, 0.0),
        (0.0, 0.0),
        (math.nan, 1.0),
        (None, 1.0),
        (1e308, 1e-9),
        (-math.inf, 1.0),
    ]
    actual = evaluate_expression(
        spark,
        "use_tms double, disp_rtm_sec double",
        valid_rows + invalid_rows,
        numbers.watch_ratio(),
    )
    assert actual == [1.5, -0.5, 0.0] + [None] * len(invalid_rows)


def test_round_metric_breaks_ties_like_numpy(spark):
    midpoints = (np.arange(2000) + 0.5) / 1e5
    actual = evaluate_expression(
        spark,
        "x double",
        [(x,) for x in [*midpoints, -1e-17]],
        numbers.round_metric(F.col("x")),
    )
    assert actual[:-1] == list(midpoints.round(5))
    assert math.copysign(1, actual[-1]) == 1


def test_parses_ids_without_float_precision_loss(spark):
    raw_ids = ["999999999999999999.0", "007", "1.5", "-1", "1\n", "１", "1" * 19]
    actual = evaluate_expression(
        spark, "t string", [(raw_id,) for raw_id in raw_ids], text.parse_id(F.col("t"))
    )
    assert actual == [999_999_999_999_999_999, 7] + [None] * 5


def test_conform_rejects_missing_columns_and_type_mismatches(awkward):
    invalid_df = awkward.watches.drop("use_tms").withColumn(
        "log_dt", F.col("log_dt").cast("string")
    )
    with pytest.raises(
        schemas.SchemaError,
        match="log_dt is string, not timestamp_ntz; column use_tms is missing",
    ):
        schemas.WATCHES.conform(invalid_df)


def test_conform_accepts_narrower_types_different_case_and_extra_columns(spark):
    conformed_df = schemas.SUBSCRIBERS.conform(
        make_dataframe(spark, "note string, SUBSR_ID int", [("x", 1)])
    )
    assert conformed_df.dtypes == [("subsr_id", "bigint")]


def test_casts_float_ids_and_string_timestamps_when_conversion_is_enabled(awkward):
    clicks = awkward.clicks.filter("program_id IS NULL OR program_id < 100")
    mistyped_columns = {
        "program_id": F.coalesce("program_id", F.lit(math.nan)),
        "log_dt": F.col("log_dt").cast("string"),
    }
    assert rows(
        awkward.replacing({"contlog": clicks.withColumns(mistyped_columns)})
        .converting()
        .clicks
    ) == rows(clicks)
    with pytest.raises(Exception, match="column log_dt: soon is no timestamp_ntz"):
        rows(schemas.CLICKS.convert(clicks.withColumn("log_dt", F.lit("soon"))))
