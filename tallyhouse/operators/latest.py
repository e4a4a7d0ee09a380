"""Deduplicate by keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import bloom_prefilter


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("_loaded_at",)
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank last.

    Spark plans this as a window group limit before and after a single shuffle, so each task shuffles at most one row
    per key, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_per_mostly_unique_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, optimized for persisted data with few duplicate keys.

    Key hashes are counted first, so rows whose keys are known to be unique skip the shuffle.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    dup_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    candidates, unique = (
        bloom_prefilter(hashed, dup_hashes, "_hash", how=how).drop("_hash")
        for how in ("semi", "anti")
    )
    return latest_per_key(candidates, keys, order_by).unionByName(unique)
