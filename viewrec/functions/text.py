"""Strict parsers for string columns. Each returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value formats used by the source system.
ID_PATTERN = r"[0-9]{1,18}(\.0)?"
COUNT_PATTERN = r"[0-9]{1,9}"
UNSIGNED_PATTERN = r"[0-9]+(\.[0-9]+)?"
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
NULL_STRINGS = ("", "None")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def blank_to_null(text: Column) -> Column:
    """Replace the missing-value placeholders in `NULL_STRINGS` with null."""
    return F.when(~text.isin(*NULL_STRINGS), text)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id, including ids exported as floats such as `3162.0`."""
    return F.substring_index(_null_unless_matches(text, ID_PATTERN), ".", 1).cast(
        "long"
    )


def parse_count(text: Column) -> Column:
    """Parse a non-negative 32-bit integer."""
    return _null_unless_matches(text, COUNT_PATTERN).cast("int")


def parse_seconds(text: Column, signed: bool = True) -> Column:
    """Parse a plain decimal number, rejecting exponents and special values."""
    return _null_unless_matches(
        text, f"-?{UNSIGNED_PATTERN}" if signed else UNSIGNED_PATTERN
    ).cast("double")


def parse_log_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` wall-clock timestamp, rejecting invalid calendar dates."""
    return _null_unless_matches(text, TIME_PATTERN).try_cast("timestamp_ntz")


def parse_genres(genre_list: Column | str) -> Column:
    """Split a comma-separated genre list into distinct, trimmed, non-empty names."""
    names = F.transform(F.split(genre_list, ","), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))
