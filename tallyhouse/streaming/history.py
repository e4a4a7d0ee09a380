"""Incrementally maintain the SCD Type 2 customer history from contact versions that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.marts.customer_history import (
    INTERVAL_COLUMNS,
    intervals_table,
    build_state_intervals,
    with_closed_month,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import filter_by_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_empty_table
from tallyhouse.staging.contacts import (
    TRACKED_COLUMNS,
    get_contact_versions,
    get_timestamped_contacts,
)
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table
from tallyhouse.streaming.landing import for_each_batch, run_stream

_VERSION_KEYS = ("customer_id", "version_at")


def history_table(spark: SparkSession, folder: str) -> Table:
    """Return the customer history table. Partitions for past months rarely change."""
    return intervals_table(spark, folder, "customer_state_history")


def customer_history_writer(contacts_raw: DataFrame, folder: str) -> DataStreamWriter:
    """Build a stream writer that recomputes history only for the customers in each micro-batch.

    A late version can split or merge intervals, so all versions are kept in the append-only ``contact_versions`` table.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        versions_table = AppendOnlyTable(
            spark, folder, "contact_versions", batch_df.schema
        )
        versions_df = batch_df.unionByName(
            filter_by_keys(versions_table.read(batch_id), batch_df, "customer_id")
        )
        intervals_df = with_closed_month(
            build_state_intervals(latest_per_key(versions_df, _VERSION_KEYS)).select(
                *INTERVAL_COLUMNS
            )
        )
        run_concurrently(
            spark,
            lambda: versions_table.append(
                latest_per_key(batch_df, _VERSION_KEYS), batch_id
            ),
            lambda: history_table(spark, folder).merge(
                intervals_df, "customer_id", skip_unchanged=True
            ),
        )

    return for_each_batch(
        get_timestamped_contacts(contacts_raw).select(
            *_VERSION_KEYS, "_loaded_at", *TRACKED_COLUMNS
        ),
        upsert_batch,
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update and return the SCD Type 2 customer history from a stream of possibly out-of-order contact versions."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(customer_history_writer, folder=folder)
    run_stream(
        spark,
        data_dir,
        ["contacts_raw"],
        build_writer,
        f"{folder}/streams/customer_history",
        landing_dir,
    )
    history = history_table(spark, folder)
    intervals_df = (
        history.read()
        if history.exists()
        else build_state_intervals(
            get_contact_versions(create_empty_table(spark, "contacts_raw"))
        )
    )
    return intervals_df.select(*INTERVAL_COLUMNS)
