"""Incrementally update the revenue fact table and daily totals from payment loads that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import total
from tallyhouse.marts.revenue_fact import (
    CONTACT_ATTRIBUTES,
    dated_revenue,
    fact_table,
    revenue_fact,
    with_measures,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join, filter_by_keys
from tallyhouse.quality.validation import REQUIRED_KEYS, validate_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import create_empty_table
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.staging.payments import clean_payments, get_latest_payments
from tallyhouse.storage.batches import append_batch
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.raw import append_load, raw_path
from tallyhouse.storage.scratch import cached, materialize, resolve_output_folder
from tallyhouse.storage.table import Table
from tallyhouse.streaming.landing import for_each_batch, run_stream

_TOTALS_SCHEMA = "payment_date date, currency string, payment_count bigint, net_revenue decimal(28,2), mrr decimal(28,2)"


def revenue_fact_writer(
    payments_raw: DataFrame, contacts: DataFrame, folder: str
) -> DataStreamWriter:
    """Append valid loads to the raw table and upsert them into the fact table; record the rest in ``rejected_loads``.

    The fact table stores each row's ``_loaded_at``, so a late-arriving older load never overwrites a newer one.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        validation_results = validate_rows(
            batch, ["_loaded_at"], REQUIRED_KEYS["payments"]
        )
        with cached(validation_results.filter("errors IS NOT NULL")) as rejected_loads:
            append_batch(rejected_loads, f"{folder}/rejected_loads", batch_id)
            valid_payments = lookup_join(
                batch, rejected_loads, "_loaded_at", how="left_anti"
            ).select(*batch.columns)
            fact_rows = revenue_fact(
                get_latest_payments(valid_payments), contacts, "_loaded_at"
            )
            rebalanced = valid_payments.hint("rebalance", "_partition_date")
            run_concurrently(
                spark,
                lambda: append_load(
                    rebalanced, raw_path(folder, "payments"), f"batch-{batch_id}"
                ),
                lambda: fact_table(spark, folder).merge(
                    fact_rows, "revenue_key", newest_by="_loaded_at"
                ),
            )

    return for_each_batch(payments_raw, process_batch)


def totals_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of revenue totals per date and currency."""
    return Table(spark, folder, "daily_revenue")


def daily_revenue_writer(payments_raw: DataFrame, folder: str) -> DataStreamWriter:
    """Add each payment's newer version to the daily totals and retract its previous version.

    Versions already applied are stored in the append-only table ``counted_payments``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target_table = totals_table(batch.sparkSession, folder).for_batch(batch_id)
        if not target_table:
            return
        history_table = AppendOnlyTable(
            batch.sparkSession, folder, "counted_payments", batch.schema
        )
        applied_versions = filter_by_keys(
            history_table.read(batch_id), batch, "payment_id"
        )
        with cached(
            _find_newer_versions(
                applied_versions, latest_per_key(batch, ["payment_id"])
            )
        ) as updates:
            history_table.append(updates.drop("previous"), batch_id)
            target_table.replace(
                _apply_revenue_deltas(
                    target_table.read(if_missing=_TOTALS_SCHEMA), updates
                )
            )

    version = F.struct(
        "payment_date",
        "currency",
        "status",
        "net_revenue",
        F.col("mrr_contribution").alias("mrr"),
    )
    versions = with_measures(clean_payments(payments_raw)).select(
        "payment_id", "_loaded_at", version.alias("version")
    )
    return for_each_batch(versions, process_batch)


def _find_newer_versions(
    applied_versions: DataFrame, incoming_versions: DataFrame
) -> DataFrame:
    """Return incoming versions newer than those already applied, each with the ``previous`` one it replaces, if any."""
    current_versions = latest_per_key(applied_versions, ["payment_id"]).toDF(
        "payment_id", "previous_at", "previous"
    )
    joined = incoming_versions.join(current_versions, "payment_id", "left")
    return joined.filter("previous_at IS NULL OR _loaded_at > previous_at").drop(
        "previous_at"
    )


def _apply_revenue_deltas(totals: DataFrame, updates: DataFrame) -> DataFrame:
    entries = updates.selectExpr(
        "stack(2, version, 1, previous, -1) AS (entry, sign)"
    ).select("entry.*", "sign")
    deltas = dated_revenue(entries).selectExpr(
        "payment_date",
        "currency",
        "sign AS payment_count",
        "sign * net_revenue AS net_revenue",
        "sign * mrr AS mrr",
    )
    return (
        deltas.unionByName(totals)
        .groupBy("payment_date", "currency")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("net_revenue").alias("net_revenue"),
            total("mrr").alias("mrr"),
        )
        .filter("payment_count > 0")
    )


def stream_revenue_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Validate each incoming payment load, append it to the raw table and upsert it into the revenue fact table."""
    folder = resolve_output_folder(spark, output_dir)
    contacts = materialize(
        read_contacts(spark, data_dir).select("customer_id", *CONTACT_ATTRIBUTES)
    )
    build_writer = partial(revenue_fact_writer, contacts=contacts, folder=folder)
    run_stream(
        spark,
        data_dir,
        ["payments_raw"],
        build_writer,
        f"{folder}/streams/revenue_fact",
        landing_dir,
    )
    fact = fact_table(spark, folder)
    if not fact.exists():
        return revenue_fact(
            get_latest_payments(create_empty_table(spark, "payments_raw")), contacts
        )
    return fact.read().drop("_loaded_at")


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update daily revenue totals as charges arrive, settle and are refunded."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(daily_revenue_writer, folder=folder)
    run_stream(
        spark,
        data_dir,
        ["payments_raw"],
        build_writer,
        f"{folder}/streams/daily_revenue",
        landing_dir,
    )
    return totals_table(spark, folder).read(if_missing=_TOTALS_SCHEMA)
