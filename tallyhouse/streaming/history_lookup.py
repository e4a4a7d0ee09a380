"""Look up the historical rows relevant to a micro-batch.

This avoids both a watermark, which would drop late rows, and an unbounded state store.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, add_seconds, time_bucket
from tallyhouse.operators.lookup import filter_by_keys

_MAX_TIME_RANGES = 64


def with_nearby_rows(
    batch_df: DataFrame,
    history_df: DataFrame,
    key_col: str,
    time_col: str,
    margin_seconds: int = 0,
) -> DataFrame:
    """Union a batch with the historical rows that match its keys and time ranges, and deduplicate the result.

    ``is_new`` flags rows found only in the batch. Only the days the batch covers are read, so a very late row adds
    one day to the scan rather than every day in between.
    """
    matched_df = filter_by_keys(
        history_df.filter(_build_time_range_filter(batch_df, time_col, margin_seconds)),
        batch_df,
        key_col,
    )
    combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        matched_df.withColumn("is_new", F.lit(False))
    )
    return combined_df.groupBy(*batch_df.columns).agg(
        F.bool_and("is_new").alias("is_new")
    )


def _build_time_range_filter(
    batch_df: DataFrame, time_col: str, margin_seconds: int
) -> Column:
    """Build a range filter for Parquet predicate pushdown, merging the closest ranges to cap their number."""
    covered_days = F.sequence(
        *(
            time_bucket(add_seconds(time_col, sign * margin_seconds), DAY)
            for sign in (-1, 1)
        )
    )
    days = sorted(
        day for (day,) in batch_df.select(F.explode(covered_days)).distinct().collect()
    )
    gaps = [
        (day, next_day)
        for day, next_day in zip(days, days[1:], strict=False)
        if next_day > day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    day_ranges = zip(
        [days[0], *(gap[1] for gap in largest_gaps)],
        [*(gap[0] for gap in largest_gaps), days[-1]],
        strict=True,
    )

    def get_day_start(day: int) -> Column:
        return F.timestamp_seconds(F.lit(day * DAY))

    predicates = (
        (F.col(time_col) >= get_day_start(first))
        & (F.col(time_col) < get_day_start(last + 1))
        for first, last in day_ranges
    )
    return reduce(operator.or_, predicates)
