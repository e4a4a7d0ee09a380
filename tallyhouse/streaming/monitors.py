"""Streaming monitors for payments. Neither monitor drops late-arriving data."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import ratio
from tallyhouse.functions.times import truncate_to_month, to_utc_date
from tallyhouse.operators.lookup import filter_by_keys
from tallyhouse.quality.validation import MAX_NULL_RATE, REQUIRED_KEYS
from tallyhouse.staging.payments import clean_payments
from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.scratch import cached, resolve_output_folder
from tallyhouse.storage.table import Table, commit, date_partition_filter
from tallyhouse.streaming.landing import for_each_batch, run_stream

SETTLEMENT_DAYS = 2

_UNSETTLED_TABLES = ("watched_payments", "overdue_payments")
_NULL_RATES_SCHEMA = "run_date date, column_name string, total_rows bigint, null_rows bigint, null_rate double, alert boolean"
_PENDING_SCHEMA = "payment_id string, pending struct<_loaded_at timestamp, amount decimal(18,2)>, settled_on date"
_SETTLED_SCHEMA = "payment_id string, settled_on date"
_OVERDUE_SCHEMA = "payment_id string, pending_on date, settled_on date, days_pending int, amount decimal(18,2)"


def compute_null_rates(
    payments_raw: DataFrame, max_null_rate: float = MAX_NULL_RATE
) -> DataFrame:
    """Compute the null rate of each required column per load date, for a batch or streaming DataFrame."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in REQUIRED_KEYS["payments"]
    ]
    daily_counts = payments_raw.groupBy(F.col("_partition_date").alias("run_date")).agg(
        F.count("*").alias("total_rows"), F.array(*null_counts).alias("columns")
    )
    return (
        daily_counts.select("run_date", "total_rows", F.inline("columns"))
        .select("run_date", "column_name", "total_rows", "null_rows")
        .withColumn("null_rate", ratio("null_rows", "total_rows"))
        .withColumn("alert", F.col("null_rate") > max_null_rate)
    )


def null_rate_writer(
    payments_raw: DataFrame, report: Table, max_null_rate: float = MAX_NULL_RATE
) -> DataStreamWriter:
    """Overwrite the report after each micro-batch. Like the report, the streaming state is keyed by load date."""
    null_rates = compute_null_rates(payments_raw, max_null_rate)
    return null_rates.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: report.replace(batch)
    )


def find_settlements(status_events: DataFrame) -> DataFrame:
    """Return each payment's first ``pending`` event and the earliest ``settled_on`` on or after that date.

    Payments that were never pending are excluded.
    """
    # At most one entry per day. Collect them all, because the first pending event is only known after aggregating.
    settlement_dates = F.collect_set("settled_on").alias("days")
    per_payment = status_events.groupBy("payment_id").agg(
        F.min("pending").alias("pending"), settlement_dates
    )
    valid_dates = F.filter("days", lambda day: day >= to_utc_date("pending._loaded_at"))
    return per_payment.filter("pending IS NOT NULL").select(
        "payment_id", "pending", F.array_min(valid_dates).alias("settled_on")
    )


def unsettled_writer(
    payments_raw: DataFrame, folder: str, settlement_days: int = SETTLEMENT_DAYS
) -> DataStreamWriter:
    """Incrementally update ``overdue_payments``, keeping state only for payments that have been pending.

    A pending row can arrive after its settlement, so settlements are stored in an append-only table, which each
    micro-batch reads only from its earliest pending date onward. Every micro-batch advances the watermark and
    re-evaluates the unsettled payments, so a payment becomes overdue even if no more rows arrive for it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_table, overdue_table = (
            _settlement_partitioned_table(spark, folder, name).for_batch(batch_id)
            for name in _UNSETTLED_TABLES
        )
        if not state_table:
            return
        min_pending_date, max_load_date = batch.selectExpr(
            "min(if(pending IS NULL, NULL, seen_on))", "max(seen_on)"
        ).first()
        watermark = _advance_watermark(
            CommitLog(spark, folder, "settlement_clock"), max_load_date
        )
        settlements_table = AppendOnlyTable(
            spark, folder, "settlements", _SETTLED_SCHEMA, sort_by="settled_on"
        )
        settlements_table.append(
            batch.select("payment_id", "settled_on").dropna().distinct(), batch_id
        )
        recent_settlements = settlements_table.read(batch_id).filter(
            F.col("settled_on") >= min_pending_date
        )
        prior_settlements = filter_by_keys(
            recent_settlements, batch.filter("pending IS NOT NULL"), "payment_id"
        )
        state = state_table.read(if_missing=f"{_PENDING_SCHEMA}, settled_month date")
        with cached(filter_by_keys(state, batch, "payment_id")) as matched_state:
            status_events = batch.unionByName(matched_state, True).unionByName(
                prior_settlements, True
            )
            with cached(
                find_settlements(status_events).withColumn(
                    "settled_month", truncate_to_month("settled_on")
                )
            ) as updates:
                affected_months = {
                    None,
                    *(
                        row[0]
                        for row in updates.union(matched_state)
                        .select("settled_month")
                        .distinct()
                        .collect()
                    ),
                }
                unchanged = state.filter(
                    date_partition_filter("settled_month", affected_months)
                ).join(updates, "payment_id", "left_anti")
                staged_state = state_table.stage(
                    updates.union(unchanged), affected_months
                )
        with_days_pending = _compute_days_pending(
            staged_state.read().filter(
                date_partition_filter("settled_month", affected_months)
            ),
            watermark,
        )
        commit(
            staged_state,
            overdue_table.stage(
                with_days_pending.filter(F.col("days_pending") > settlement_days),
                affected_months,
            ),
        )

    load_date = to_utc_date("_loaded_at")
    status = F.col("status")
    status_events = clean_payments(payments_raw).select(
        "payment_id",
        F.when(status == "pending", F.struct("_loaded_at", "amount")).alias("pending"),
        F.when(status.isin("succeeded", "failed"), load_date).alias("settled_on"),
        load_date.alias("seen_on"),
    )
    return for_each_batch(status_events, process_batch)


def _settlement_partitioned_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return a table partitioned by settlement month.

    Unsettled payments have their own partition, and a past month is rewritten only when one of its payments changes.
    """
    return Table(spark, folder, name, partition_by="settled_month")


def _advance_watermark(watermark_log: CommitLog, load_date: date) -> date:
    watermark = max(
        load_date, date.fromisoformat(watermark_log.last().get("today", str(load_date)))
    )
    watermark_log.add({"today": str(watermark)})
    return watermark


def _compute_days_pending(payments: DataFrame, as_of_date: date) -> DataFrame:
    pending_on = to_utc_date("pending._loaded_at")
    days_pending = F.datediff(
        F.coalesce("settled_on", F.lit(as_of_date)), pending_on
    ).alias("days_pending")
    columns = (
        "payment_id",
        pending_on.alias("pending_on"),
        "settled_on",
        days_pending,
        "pending.amount",
    )
    return payments.select(*columns, "settled_month")


def stream_null_rate_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Monitor the null rates of required payment columns, and alert when a load date exceeds the threshold."""
    folder = resolve_output_folder(spark, output_dir)
    report = Table(spark, folder, "payment_null_rates")
    build_writer = partial(null_rate_writer, report=report, max_null_rate=max_null_rate)
    run_stream(
        spark,
        data_dir,
        ["payments_raw"],
        build_writer,
        f"{folder}/streams/null_rates",
        landing_dir,
    )
    return report.read(if_missing=_NULL_RATES_SCHEMA)


def stream_unsettled_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    settlement_days: int = SETTLEMENT_DAYS,
) -> DataFrame:
    """Flag pending charges that do not settle within ``settlement_days`` (two by default)."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(
        unsettled_writer, folder=folder, settlement_days=settlement_days
    )
    run_stream(
        spark,
        data_dir,
        ["payments_raw"],
        build_writer,
        f"{folder}/streams/unsettled",
        landing_dir,
    )
    return (
        _settlement_partitioned_table(spark, folder, "overdue_payments")
        .read(if_missing=_OVERDUE_SCHEMA)
        .drop("settled_month")
    )
