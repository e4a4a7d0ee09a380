"""Mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets take at most 8 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` supports only a few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
