"""Cast each JSON value to its schema type independently. Values that cannot be cast become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.times import parse_utc_timestamp

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?0*[0-9]{1,4})?\z"
# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def cast_value(raw_value: Column, field: StructField) -> Column:
    """Cast a string to the field's type, treating quoted and unquoted JSON alike. Decimals round half away from zero."""
    numeric_string = F.when(raw_value.rlike(_JSON_NUMBER), raw_value)
    match field.dataType:
        case DecimalType():
            return numeric_string.try_cast(field.dataType)
        case IntegralType():
            decimal_value = numeric_string.try_cast("decimal(38,18)")
            in_range = (
                decimal_value.between(*_EPOCH_SECONDS)
                if field.name == "created_at"
                else F.lit(True)
            )
            return F.when((decimal_value % 1 == 0) & in_range, decimal_value).try_cast(
                field.dataType
            )
        case BooleanType():
            return F.when(
                F.lower(raw_value).isin("true", "false"), F.lower(raw_value) == "true"
            )
        case TimestampType():
            return parse_utc_timestamp(raw_value)
    return raw_value.try_cast(field.dataType)


def cast_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns listed in ``schema`` to their declared types."""
    return raw_df.withColumns(
        {field.name: cast_value(F.col(field.name), field) for field in schema}
    )


def summarize_cast_failures(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count non-null ``values`` and failed casts (``uncast``) per non-string field, with an ``example`` failure."""

    def build_field_summary(field: StructField) -> Column:
        invalid_value = F.when(
            cast_value(F.col(field.name), field).isNull(), F.col(field.name)
        )
        counts = F.count(field.name).alias("values"), F.count(invalid_value).alias(
            "uncast"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            *counts,
            F.min(invalid_value).alias("example"),
        )

    summaries = [
        build_field_summary(field) for field in schema if field.dataType != StringType()
    ]
    return raw_df.agg(F.array(*summaries).alias("findings")).select(
        F.inline("findings")
    )
