"""File sources and runners for streaming queries.

A stream reads ``<landing folder>/<table>/``. Producers write a *delivery* (a folder of Parquet files containing
complete loads) to a staging location and then rename it into the landing folder. Each micro-batch reads all available
files, so a load is never split across batches, regardless of its file count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import prepare, run_concurrently
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.storage.files import Files
from tallyhouse.storage.scratch import cached

REPLAY_DELIVERIES = 3


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read a table's landing folder as a stream, using its declared schema."""
    reader = (
        prepare(spark)
        .readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(f"{landing_dir}/{table}")


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each non-empty micro-batch to ``batch_handler``, which must be idempotent.

    The batch is cached and counted first, so it can be read repeatedly while streaming state is updated only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                batch_handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def run_stream(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    state_dir: str,
    landing_dir: str | None = None,
) -> None:
    """Process all available data and stop. The next call resumes from the checkpoint in ``state_dir``.

    ``build_writer`` receives one stream for each of ``tables``. Without a ``landing_dir``, the tables in ``data_dir``
    are replayed one delivery at a time to backfill a new stream.
    """
    source_dir = landing_dir or f"{state_dir}/landing"
    for table in tables:
        Files(spark, source_dir).make_folder(f"{source_dir}/{table}")
    writer = build_writer(*(read_landing(spark, source_dir, table) for table in tables))
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    if landing_dir:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.start()
    try:
        query.processAllAvailable()
        for _ in replay(spark, data_dir, tables, source_dir, f"{state_dir}/replay"):
            query.processAllAvailable()
    finally:
        query.stop()


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    landing_dir: str,
    queue_dir: str,
) -> Iterator[str]:
    """Replay stored tables into ``landing_dir`` in load order, yielding after each delivery. Resumes if interrupted."""
    files = Files(spark, queue_dir)
    unqueued_tables = [
        table for table in tables if not files.exists(f"{queue_dir}/{table}/_SUCCESS")
    ]
    enqueue_tasks = (
        partial(
            _enqueue_deliveries,
            read_table(spark, data_dir, table),
            f"{queue_dir}/{table}",
        )
        for table in unqueued_tables
    )
    run_concurrently(spark, *enqueue_tasks)
    for delivery_index in range(REPLAY_DELIVERIES):
        delivery = f"delivery={delivery_index}"
        pending_tables = [
            table for table in tables if files.exists(f"{queue_dir}/{table}/{delivery}")
        ]
        for table in pending_tables:
            files.move(
                f"{queue_dir}/{table}/{delivery}", f"{landing_dir}/{table}/{delivery}"
            )
        if pending_tables:
            yield delivery


def _enqueue_deliveries(rows: DataFrame, path: str) -> None:
    """Write the rows unchanged, partitioned into equal-width arrival time buckets."""
    arrival_ts = F.unix_seconds(
        "_loaded_at" if "_loaded_at" in rows.columns else "landed_at"
    )
    min_ts, max_ts = (
        bound or 0 for bound in rows.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    delivery_index = F.floor(
        (arrival_ts - min_ts) * REPLAY_DELIVERIES / (max_ts - min_ts + 1)
    )
    rows.withColumn("delivery", delivery_index).write.parquet(
        path, mode="overwrite", partitionBy="delivery"
    )
