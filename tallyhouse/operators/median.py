"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import (
    reverse_running_sum,
    running_sum,
    with_running_aggregates,
)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median`` of a non-null numeric column, averaging the two middle values for even counts.

    Spark's built-in ``median`` collects a group's values in one task. This uses running counts, computed in parallel,
    to find the values with at least half of the group at or below them and at least half at or above.
    """
    running_counts = {
        "at_most": running_sum(F.col("count")),
        "at_least": reverse_running_sum(F.col("count")),
    }
    ranked = with_running_aggregates(
        df.groupBy(*keys, value_col).count(), keys, [value_col], running_counts
    )
    return (
        ranked.filter("abs(at_most - at_least) <= count")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
