"""Confirm shop orders as paid by joining the order stream with the charge stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import HOUR, MICROS_PER_SECOND, time_bucket
from tallyhouse.marts.revenue_fact import succeeded
from tallyhouse.staging.payments import clean_payments
from tallyhouse.storage.batches import append_batch, read_batches
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.scratch import cached, resolve_output_folder
from tallyhouse.streaming.history_lookup import with_nearby_rows
from tallyhouse.streaming.landing import for_each_batch, run_stream

PAYMENT_WINDOW_HOURS = 24

_CONFIRMATIONS_SCHEMA = "order_id bigint, payment_id string, ordered_at timestamp, paid_at timestamp, seconds_to_pay bigint"


def union_order_and_payment_events(
    orders_raw: DataFrame, payments_raw: DataFrame
) -> DataFrame:
    """Union all order versions with all succeeded charge versions. Charge rows have a null ``order_id``."""
    orders = orders_raw.select("order_id", "payment_id", "created_at")
    charges = succeeded(clean_payments(payments_raw)).select("payment_id", "created_at")
    return orders.unionByName(charges, allowMissingColumns=True).dropna(
        subset=["payment_id", "created_at"]
    )


def match_new_confirmations(events: DataFrame, window_seconds: int) -> DataFrame:
    """Join the orders and charges from :func:`union_order_and_payment_events` where at least one side ``is_new``.

    The join key includes a time bucket to avoid a Cartesian product of a payment's charge versions and orders.
    """
    orders = events.filter("order_id IS NOT NULL").toDF(
        "order_id", "payment_id", "ordered_at", "new_order"
    )
    charges = (
        events.filter("order_id IS NULL")
        .drop("order_id")
        .toDF("payment_id", "paid_at", "new_charge")
    )
    paid_bucket = time_bucket("paid_at", window_seconds)
    matches = orders.withColumn(
        "stretch", time_bucket("ordered_at", window_seconds)
    ).join(
        charges.withColumn("stretch", F.explode(F.array(paid_bucket, paid_bucket - 1))),
        ["payment_id", "stretch"],
    )
    delay_micros = F.unix_micros("paid_at") - F.unix_micros("ordered_at")
    return matches.filter(
        delay_micros.between(0, window_seconds * MICROS_PER_SECOND)
        & F.expr("new_order OR new_charge")
    ).select(
        "order_id",
        "payment_id",
        "ordered_at",
        "paid_at",
        F.floor(delay_micros / MICROS_PER_SECOND).alias("seconds_to_pay"),
    )


def confirmations_writer(
    orders_raw: DataFrame,
    payments_raw: DataFrame,
    folder: str,
    within_hours: int = PAYMENT_WINDOW_HOURS,
) -> DataStreamWriter:
    """Append each confirmation to ``paid_orders`` in the micro-batch that completes the match.

    Either side may arrive weeks late, so Spark's stream-stream join could never evict its state. Past events are
    stored in the append-only table ``order_sightings`` instead, and each micro-batch looks up the rows that match its
    payment IDs within the time window.
    """
    window_seconds = within_hours * HOUR

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history_table = AppendOnlyTable(
            batch.sparkSession,
            folder,
            "order_sightings",
            batch.schema,
            sort_by="created_at",
        )
        with cached(
            with_nearby_rows(
                batch,
                history_table.read(batch_id),
                "payment_id",
                "created_at",
                window_seconds,
            )
        ) as events:
            history_table.append(events.filter("is_new").drop("is_new"), batch_id)
            append_batch(
                match_new_confirmations(events, window_seconds),
                f"{folder}/paid_orders",
                batch_id,
            )

    return for_each_batch(
        union_order_and_payment_events(orders_raw, payments_raw), process_batch
    )


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    within_hours: int = PAYMENT_WINDOW_HOURS,
) -> DataFrame:
    """Confirm shop orders as paid as soon as both the order and its successful charge have arrived."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(
        confirmations_writer, folder=folder, within_hours=within_hours
    )
    source_tables = ["shop_orders_raw", "payments_raw"]
    run_stream(
        spark,
        data_dir,
        source_tables,
        build_writer,
        f"{folder}/streams/paid_orders",
        landing_dir,
    )
    return read_batches(spark, f"{folder}/paid_orders", _CONFIRMATIONS_SCHEMA)
