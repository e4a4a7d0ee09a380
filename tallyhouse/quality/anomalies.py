"""Detect daily revenue anomalies, which often indicate a broken load rather than a business event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio, total
from tallyhouse.marts.revenue_fact import dated_revenue, read_measured_payments
from tallyhouse.operators.calendar import fill_gaps, max_value_subquery
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table


def score_daily_revenue(
    payments: DataFrame, baseline_days: int, max_z_score: float
) -> DataFrame:
    """Z-score each currency's daily net revenue against the preceding ``baseline_days``. Missing days count as 0."""
    revenue = dated_revenue(payments).filter("currency IS NOT NULL")
    daily_df = materialize(
        revenue.groupBy("currency", "payment_date").agg(
            total("net_revenue").alias("net_revenue")
        )
    )
    filled_df = fill_gaps(
        daily_df,
        ["currency"],
        "payment_date",
        "day",
        max_value_subquery(daily_df, "payment_date"),
    )

    baseline_window = (
        Window.partitionBy("currency")
        .orderBy("payment_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_variance = F.min("net_revenue").over(baseline_window) < F.max(
        "net_revenue"
    ).over(baseline_window)
    stats_df = filled_df.withColumns(
        {
            "baseline_mean": ratio(
                F.sum("net_revenue").over(baseline_window), F.lit(baseline_days)
            ),
            "baseline_stddev": F.when(
                has_variance, F.stddev_samp("net_revenue").over(baseline_window)
            ).otherwise(0.0),
            "days_known": F.count("*").over(baseline_window),
        }
    )
    return (
        stats_df.filter(F.col("days_known") == baseline_days)
        .drop("days_known")
        .withColumn(
            "z_score",
            ratio(F.col("net_revenue") - F.col("baseline_mean"), "baseline_stddev"),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > max_z_score, F.lit(False))
        )
    )


def build_alerts(scores: DataFrame) -> DataFrame:
    """Return one alert per anomaly, with a human-readable ``message``."""
    message = F.format_string(
        "%s net revenue on %s was %s, against a usual %.2f (z = %.1f)",
        "currency",
        F.col("payment_date").cast("string"),
        F.col("net_revenue").cast("string"),
        "baseline_mean",
        "z_score",
    )
    return scores.filter("is_anomaly").drop("is_anomaly").withColumn("message", message)


def revenue_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    baseline_days: int = 28,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Score daily net revenue against a trailing baseline (four weeks by default) and write alerts for anomalies."""
    scores = score_daily_revenue(
        read_measured_payments(spark, data_dir), baseline_days, max_z_score
    )
    Table(spark, resolve_output_folder(spark, output_dir), "revenue_alerts").replace(
        build_alerts(scores)
    )
    return scores
