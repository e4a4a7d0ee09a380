"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use the same separator and null marker as dbt_utils, so existing warehouse keys stay valid.
SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*key_columns: Column | str) -> Column:
    """Return the MD5 hash of the columns as strings. A null marker keeps (a, null), (null, a) and (a, '') distinct."""
    columns = (
        F.col(column) if isinstance(column, str) else column for column in key_columns
    )
    string_columns = (
        F.coalesce(column.cast("string"), F.lit(NULL_MARKER)) for column in columns
    )
    return F.md5(F.concat_ws(SEPARATOR, *string_columns))
