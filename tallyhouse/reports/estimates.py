"""Approximate metrics from compact mergeable sketches, where exact results would require a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.marts.revenue_fact import dated_revenue, read_measured_payments
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_daily_payer_sketches(payments: DataFrame) -> DataFrame:
    """Return each day's exact count of payments by known customers and a HyperLogLog sketch of their IDs."""
    return (
        dated_revenue(payments)
        .filter("customer_id IS NOT NULL")
        .groupBy("payment_date")
        .agg(
            F.count("*").alias("payment_count"),
            distinct_sketch("customer_id").alias("payers"),
        )
    )


def estimate_payers_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct ``payers`` over an inclusive date range by merging the daily sketches."""
    sketches_in_range = sketches.filter(F.col("payment_date").between(start, end))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers")
    )


def estimate_trailing_payers(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct payers over trailing windows of ``window_sizes`` days, ending on each day with payments."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < size, F.col("payers")))
        ).alias(f"payers_{size}d")
        for size in window_sizes
    )
    return (
        exploded.groupBy(F.date_add("payment_date", day_offset).alias("payment_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("payment_count"))).alias(
                "payment_count"
            ),
            *estimates,
        )
        .filter("payment_count IS NOT NULL")
    )


def estimate_amount_percentiles(payments: DataFrame) -> DataFrame:
    """Compute approximate payment amount percentiles and the exact count, min and max per month and currency."""
    monthly_stats = (
        dated_revenue(payments)
        .filter("amount IS NOT NULL")
        .groupBy(truncate_to_month("payment_date").alias("revenue_month"), "currency")
        .agg(
            F.count("*").alias("payment_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.percentile_approx(
                "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("found"),
        )
    )
    return monthly_stats.withColumns(
        {name: F.col("found")[i] for i, name in enumerate(PERCENTILES)}
    ).drop("found")


def approx_active_payers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate distinct payers per day and over trailing 7 and 30 days."""
    table = Table(
        spark, resolve_output_folder(spark, output_dir), "daily_payer_sketches"
    )
    return estimate_trailing_payers(
        table.replace(
            build_daily_payer_sketches(read_measured_payments(spark, data_dir))
        )
    )


def approx_payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 payment amounts per month and currency."""
    return estimate_amount_percentiles(read_measured_payments(spark, data_dir))
