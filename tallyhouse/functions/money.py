"""Exact monetary arithmetic. Amounts stay decimal; only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching the optional ``condition``, returning 0 if there are none."""
    filtered_amount = (
        _to_column(amount)
        if condition is None
        else F.when(condition, _to_column(amount))
    )
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return zero_if_null(ratio(numerator, denominator) * 100)
