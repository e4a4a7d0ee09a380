"""Skew-tolerant running aggregates, ``lag``, ``lead`` and as-of joins within a key.

A standard window sorts all rows of a skewed key, such as a reseller or crawler, in one task. This module detects those
keys first and range-partitions their rows into equal-sized slices, regardless of their distribution over time. Slices
are scanned in parallel, each seeded with a carryover row holding the aggregate of all preceding slices. All other keys
use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize, materialize_and_count

BUSY_KEY_ROWS = 50_000
MAX_LISTED_KEYS = 1_000
MAX_TASK_ROWS = 5_000_000

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLED_ROWS = 50


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the current and all preceding rows (following rows if ``backwards``).

    If ``adjacent`` is set, ``value`` must sort in row order, and the result is the neighbouring row's value.
    """

    aggregate: Callable[[str], Column]
    value: Column
    backwards: bool = False
    adjacent: bool = False

    def direction(self, order_by: Sequence[str]) -> list[Column]:
        """Return the sort expressions for this aggregate's scan direction."""
        return [F.desc(name) if self.backwards else F.asc(name) for name in order_by]

    def scan(self, name: str, window: WindowSpec) -> Column:
        """Return the window expression over column ``name``, which must already hold ``value``."""
        return (F.lag(name) if self.adjacent else self.aggregate(name)).over(window)


def running_sum(value: Column) -> RunningAggregate:
    """Define the sum of ``value`` up to and including each row."""
    return RunningAggregate(F.sum, value)


def reverse_running_sum(value: Column) -> RunningAggregate:
    """Define the sum of ``value`` from each row onward."""
    return RunningAggregate(F.sum, value, backwards=True)


def running_max(value: Column) -> RunningAggregate:
    """Define the maximum ``value`` up to each row. On a struct that starts with a timestamp, this is an as-of join."""
    return RunningAggregate(F.max, value)


def reverse_running_min(value: Column) -> RunningAggregate:
    """Define the minimum ``value`` from each row onward, the forward-looking counterpart of :func:`running_max`."""
    return RunningAggregate(F.min, value, backwards=True)


def previous_row(order_by: Sequence[str], *columns: str) -> RunningAggregate:
    """Define a ``lag`` that returns the previous row's ``order_by`` and ``columns`` as a struct.

    ``order_by`` must match the scan order and be unique within a key.
    """
    return RunningAggregate(F.max, F.struct(*order_by, *columns), adjacent=True)


def next_row(order_by: Sequence[str], *columns: str) -> RunningAggregate:
    """Define the ``lead`` counterpart of :func:`previous_row`."""
    return RunningAggregate(
        F.min, F.struct(*order_by, *columns), backwards=True, adjacent=True
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregate ``columns`` per key. ``rows`` is materialized, so pass only the required columns.

    Rows that tie on ``order_by`` share a window frame and a slice, so add an ID as a tiebreaker if ties are common.
    """
    rows, row_count = materialize_and_count(rows)
    is_skewed = _detect_skewed_keys(rows, keys) if row_count > BUSY_KEY_ROWS else None
    rows = rows.withColumns({name: agg.value for name, agg in columns.items()})

    def apply_window(
        df: DataFrame, window: WindowSpec, *sort_prefix: Column
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.scan(
                    name, window.orderBy(*sort_prefix, *agg.direction(order_by))
                )
                for name, agg in columns.items()
            }
        )

    if is_skewed is None:
        return apply_window(rows, Window.partitionBy(*keys))
    # Range boundaries come from a sample, so materialize the slices to keep them consistent across both reads.
    partitioned = rows.filter(is_skewed).repartitionByRange(*keys, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    seeded = sliced.unionByName(
        _compute_slice_carryover(sliced, keys, columns), allowMissingColumns=True
    )
    skewed = apply_window(
        seeded, Window.partitionBy(*keys, "_slice"), F.desc("_carry")
    ).filter("_carry IS NULL")
    return apply_window(rows.filter(~is_skewed), Window.partitionBy(*keys)).unionByName(
        skewed.drop("_slice", "_carry")
    )


def _detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching skewed keys, or ``None`` if there are none.

    The predicate matches all keys if there are too many oversized keys to list. Key sizes are estimated from a sample,
    which affects only partitioning, never results.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLED_ROWS / BUSY_KEY_ROWS)
    sizes = (
        rows.sample(fraction, seed=1)
        .groupBy(key_hash.alias("key"))
        .agg((F.count("*") / fraction).alias("size"))
    )
    largest = (
        sizes.filter(F.col("size") > BUSY_KEY_ROWS)
        .orderBy(F.desc("size"))
        .take(MAX_LISTED_KEYS)
    )
    if len(largest) == MAX_LISTED_KEYS and largest[-1].size > MAX_TASK_ROWS:
        return F.lit(True)
    return key_hash.isin([row.key for row in largest]) if largest else None


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one carryover row per key and slice, aggregating all preceding slices in scan order."""
    totals = (agg.aggregate(name).alias(name) for name, agg in columns.items())
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    carryover = {
        name: agg.aggregate(name).over(preceding.orderBy(*agg.direction(["_slice"])))
        for name, agg in columns.items()
    }
    return (
        sliced.groupBy(*keys, "_slice")
        .agg(*totals)
        .withColumns({**carryover, "_carry": F.lit(True)})
    )
