"""Append-only tables written by streaming micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import create_small_df
from tallyhouse.storage.files import Files


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. A replay overwrites that partition, so the write is idempotent."""
    batch_df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches, or return an empty DataFrame if none have been written."""
    if not Files(spark, path).names(path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")
