"""Collapse each key's timeline into intervals without processing the whole timeline in one task.

Timelines are partitioned into time slices, reduced in parallel, and then merged at the slice boundaries. A task holds
either one slice of a key or at most two rows for each of its slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, MICROS_PER_SECOND, time_bucket


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Keep the last row of each consecutive run of equal ``state_cols``, adding ``valid_from`` and ``valid_to``.

    ``time_col`` must be non-null and unique within a key. A run is valid from its first timestamp until the next run
    starts, and ``next_state`` holds the next run's state. Both ``valid_to`` and ``next_state`` are null for the last
    run. State comparisons are null-safe.
    """
    spans = df.withColumns(
        {
            "_slice": time_bucket(time_col, slice_seconds),
            "valid_from": F.col(time_col),
            "valid_to": F.lit(None).cast("timestamp"),
            "next_state": F.lit(None),
        }
    )
    runs = _merge_adjacent_spans(spans, Window.partitionBy(*keys, "_slice"), state_cols)
    is_boundary = F.col("_leads") | F.col("valid_to").isNull()
    # Put the first and last runs of all slices in one partition per key. Interior runs stay partitioned by slice.
    boundary_window = Window.partitionBy(*keys, F.when(~is_boundary, F.col("_slice")))
    return _merge_adjacent_spans(runs, boundary_window, state_cols).drop(
        "_slice", "_leads"
    )


def _merge_adjacent_spans(
    spans: DataFrame, partition: WindowSpec, state_cols: Sequence[str]
) -> DataFrame:
    """Close each open span at the start of the next, merging the two if they have the same state."""
    window = partition.orderBy("valid_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*state_cols)
    is_open = F.col("valid_to").isNull()
    flagged = spans.withColumns(
        {
            "_continues": F.lag(F.when(is_open, state)).over(window).eqNullSafe(state),
            "_continued": is_open & F.lead(state).over(window).eqNullSafe(state),
            "_until": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            "next_state": F.coalesce("next_state", F.lead(state).over(window)),
            "_earliest": F.first("valid_from").over(running_window),
        }
    ).withColumn(
        "_since",
        F.max(F.when(~F.col("_continues"), F.col("valid_from"))).over(running_window),
    )
    merged = flagged.filter(~F.col("_continued")).withColumns(
        {
            "valid_from": F.col("_since"),
            "valid_to": F.col("_until"),
            "_leads": F.expr("_since = _earliest"),
        }
    )
    return merged.drop("_continues", "_continued", "_since", "_until", "_earliest")


def merge_spans_within_gap(
    spans: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``[started_at, ended_at]`` spans that overlap or are at most ``gap_seconds`` apart.

    ``sum_cols`` are summed. Spans starting in the same slice of ``gap_seconds`` always merge, so they are
    pre-aggregated and the window processes one row per slice. The result can be merged again with additional spans.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    slices = spans.groupBy(
        key, time_bucket("started_at", gap_seconds).alias("_slice")
    ).agg(*agg_exprs)
    window = Window.partitionBy(key).orderBy("_slice")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(max_prior_end)
    numbered = slices.withColumn(
        "_opens", gap_micros > gap_seconds * MICROS_PER_SECOND
    ).withColumn("_span", F.count_if("_opens").over(window))
    return numbered.groupBy(key, "_span").agg(*agg_exprs).drop("_span")
