"""Schema definitions and validation for the source tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from viewrec.functions.numbers import nan_to_null

PAIR = ["subsr_id", "program_id"]
STORED_COMPONENTS = 30

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DOUBLE = DoubleType()
_FLOAT = FloatType()
_TIME = TimestampNTZType()

# Maps each declared type to the narrower types that can be losslessly upcast to it.
_UPCASTABLE_FROM = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """The name and schema of a source table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and upcast the declared columns of `df`, or raise `SchemaError` listing every mismatch.

        The `log_week` partition column is kept if present, so weekly filters can use partition pruning.
        """
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        errors = []
        for field in self.schema:
            expected_type = field.dataType.simpleString()
            actual_type = actual_types.get(field.name)
            if actual_type is None:
                errors.append(f"column {field.name} is missing")
            elif (
                actual_type != expected_type
                and actual_type not in _UPCASTABLE_FROM.get(expected_type, ())
            ):
                errors.append(
                    f"column {field.name} is {actual_type}, not {expected_type}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        if df.schema.simpleString() == self.schema.simpleString():
            return df
        columns = [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema
        ]
        return df.select(
            *columns, *(["log_week"] if "log_week" in actual_types else [])
        )

    def convert(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types, for exports that store IDs as floats or timestamps as strings.

        NaN becomes null; any other value that cannot be cast fails the job.
        """
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        present_fields = [field for field in self.schema if field.name in actual_types]
        mismatched_fields = [
            field
            for field in present_fields
            if actual_types[field.name] != field.dataType.simpleString()
        ]
        return df.withColumns(
            {
                field.name: _cast_or_raise(field, actual_types[field.name])
                for field in mismatched_fields
            }
        )


def _cast_or_raise(field: StructField, actual_type: str) -> Column:
    value = (
        nan_to_null(field.name)
        if actual_type in ("float", "double")
        else F.col(field.name)
    )
    message = F.format_string(
        f"column {field.name}: %s is no {field.dataType.simpleString()}",
        value.cast("string"),
    )
    return F.coalesce(
        value.try_cast(field.dataType),
        F.when(value.isNotNull(), F.raise_error(message)),
    )


def _table(name: str, **columns: DataType) -> Table:
    return Table(
        name,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
    )


WATCHES = _table(
    "vods_sumut",
    subsr_id=_LONG,
    program_id=_LONG,
    program_name=_TEXT,
    episode_num=_TEXT,
    log_dt=_TIME,
    use_tms=_DOUBLE,
    disp_rtm_sec=_DOUBLE,
    count_watch=_INT,
    month=_INT,
    e_bool=_INT,
)
CLICKS = _table(
    "contlog",
    subsr_id=_LONG,
    program_id=_LONG,
    program_name=_TEXT,
    episode_num=_TEXT,
    log_dt=_TIME,
    month=_INT,
    e_bool=_INT,
)
CATALOG = _table(
    "vodinfo",
    program_id=_LONG,
    program_name=_TEXT,
    ct_cl=_TEXT,
    program_genre=_TEXT,
    release_date=_TEXT,
    age_limit=_TEXT,
    e_bool=_INT,
)
SUBSCRIBERS = _table("userinfo", subsr_id=_LONG)
WATCH_LINES = _table("watch_lines", line_id=_LONG, file_name=_TEXT, line_text=_TEXT)
GENRE_PATCHES = _table(
    "genre_patches", patch_id=_LONG, program_id=_LONG, program_genre=_TEXT
)
SUBSCRIBER_FACTORS = _table(
    "user_factors", subsr_id=_LONG, bias=_FLOAT, factors=ArrayType(_FLOAT)
)
PROGRAM_FACTORS = _table(
    "program_factors", program_id=_LONG, bias=_FLOAT, factors=ArrayType(_FLOAT)
)

TABLES = (
    WATCHES,
    CLICKS,
    CATALOG,
    SUBSCRIBERS,
    WATCH_LINES,
    GENRE_PATCHES,
    SUBSCRIBER_FACTORS,
    PROGRAM_FACTORS,
)
