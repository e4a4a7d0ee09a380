"""Route landed JSON lines to raw tables as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.json_values import parse_object
from tallyhouse.storage.raw import append_load, read_routed
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.streaming.landing import run_stream

QUARANTINE_TABLE = "quarantine"


def raw_load_writer(landed: DataFrame, folder: str) -> DataStreamWriter:
    """Append each JSON object to ``raw/table=<source>_raw``, and any other line to ``raw/table=quarantine``.

    One write serves all tables, so a new source needs no change. Lines are stored as they came, which no change
    in their keys or types can break.
    """
    is_object = parse_object(F.col("payload")).isNotNull()
    routed = landed.withColumn(
        "table",
        F.when(is_object, F.concat("source_name", F.lit("_raw"))).otherwise(
            QUARANTINE_TABLE
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rebalanced = batch.withColumnRenamed("run_date", "_partition_date").hint(
            "rebalance", "table", "_partition_date"
        )
        append_load(
            rebalanced, f"{folder}/raw", f"batch-{batch_id}", split_by=["table"]
        )

    return routed.writeStream.foreachBatch(process_batch)


def stream_raw_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Route landed JSON lines to each source's raw table exactly once, and return row counts per source and date."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(raw_load_writer, folder=folder)
    run_stream(
        spark,
        data_dir,
        ["landed_records"],
        build_writer,
        f"{folder}/streams/raw_load",
        landing_dir,
    )
    is_quarantined = F.col("table") == QUARANTINE_TABLE
    return (
        read_routed(spark, folder)
        .groupBy("source_name", F.col("_partition_date").alias("run_date"))
        .agg(
            F.count_if(~is_quarantined).alias("rows_loaded"),
            F.count_if(is_quarantined).alias("rows_quarantined"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
