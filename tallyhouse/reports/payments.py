"""Finance reports on payments: trends, failed payment recovery, USD conversion and CSV rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, ratio, total
from tallyhouse.functions.times import DAY, HOUR, truncate_to_month
from tallyhouse.marts.revenue_fact import (
    dated_revenue,
    read_measured_payments,
    with_contact,
)
from tallyhouse.operators.calendar import max_value_subquery
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import (
    reverse_running_min,
    previous_row,
    with_running_aggregates,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import materialize, resolve_output_folder


def compute_daily_trends(payments: DataFrame) -> DataFrame:
    """Compute volumes, failure and refund rates and trailing net revenue, per date and currency."""
    is_success = F.col("status") == "succeeded"
    succeeded_count = F.count_if(is_success)
    failed_count = F.count_if(F.col("status") == "failed")
    daily_metrics = (
        payments.filter("payment_date IS NOT NULL")
        .groupBy("payment_date", "currency")
        .agg(
            F.count("*").alias("payment_count"),
            succeeded_count.alias("succeeded_count"),
            failed_count.alias("failed_count"),
            ratio(failed_count, succeeded_count + failed_count).alias("failure_rate"),
            ratio(
                F.count_if(is_success & (F.col("amount_refunded") > 0)), succeeded_count
            ).alias("refund_rate"),
            total("net_revenue", is_success).alias("net_revenue"),
        )
    )
    currency_window = Window.partitionBy("currency").orderBy(
        F.unix_date("payment_date")
    )

    def trailing_revenue(days: int) -> Column:
        return (
            F.sum("net_revenue")
            .over(currency_window.rangeBetween(1 - days, 0))
            .cast(TOTAL_TYPE)
        )

    return daily_metrics.withColumns(
        {"net_revenue_7d": trailing_revenue(7), "net_revenue_30d": trailing_revenue(30)}
    )


def compute_payment_recovery(payments: DataFrame, within_days: int) -> DataFrame:
    """Compute recovery metrics for failed charges, per failure code and currency.

    A failure is recovered if a charge with the same customer, currency and amount succeeds within ``within_days``.
    The next success is found with a reverse running minimum, which avoids a self-join.
    """
    retry_keys = ["customer_id", "currency", "amount"]
    attempts = payments.filter("status IN ('succeeded', 'failed')").dropna(
        subset=[*retry_keys, "created_at"]
    )
    # Failures sort after successes with the same timestamp, so only strictly later successes count.
    order_cols = ["created_at", "is_failure", "payment_id"]
    attempts = attempts.withColumn("is_failure", F.col("status") == "failed").select(
        *retry_keys, *order_cols, "failure_code"
    )
    next_success = reverse_running_min(
        F.when(~F.col("is_failure"), F.col("created_at"))
    )
    with_next_success = with_running_aggregates(
        attempts, retry_keys, order_cols, {"next_success": next_success}
    )
    delay_seconds = F.unix_seconds("next_success") - F.unix_seconds("created_at")
    is_recovered = delay_seconds <= within_days * DAY
    return (
        with_next_success.filter("is_failure")
        .groupBy("failure_code", "currency")
        .agg(
            F.count("*").alias("failed_count"),
            total("amount").alias("failed_amount"),
            F.count_if(is_recovered).alias("recovered_count"),
            total("amount", is_recovered).alias("recovered_amount"),
            ratio(F.count_if(is_recovered), F.count("*")).alias("recovery_rate"),
            (F.avg(F.when(is_recovered, delay_seconds)) / HOUR).alias(
                "avg_hours_to_recover"
            ),
        )
    )


def find_duplicate_charges(payments: DataFrame, within_hours: int) -> DataFrame:
    """Find unrefunded charges made up to ``within_hours`` after one with the same customer, currency and amount."""
    match_keys = ["customer_id", "currency", "amount"]
    candidates = (
        dated_revenue(payments)
        .filter("amount > 0 AND is_refunded IS NOT TRUE")
        .dropna(subset=match_keys)
    )
    order_cols = ["created_at", "payment_id"]
    seconds_apart = F.unix_seconds("created_at") - F.unix_seconds("previous.created_at")
    return (
        with_running_aggregates(
            candidates.select(*match_keys, *order_cols),
            match_keys,
            order_cols,
            {"previous": previous_row(order_cols)},
        )
        .filter(seconds_apart <= within_hours * HOUR)
        .select(
            "payment_id",
            F.col("previous.payment_id").alias("repeats"),
            *match_keys,
            seconds_apart.alias("seconds_apart"),
        )
    )


def with_usd_rate(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest ``usd_rate`` published on or before each payment's date: 1 for USD, null if there is none.

    Rates are first forward-filled over missing dates, which turns the as-of join into an equi-join.
    """
    max_rate_date = max_value_subquery(rates, "rate_date")
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_intervals = rates.withColumn(
        "until", F.date_sub(next_rate_date, 1)
    ).withColumn("until", F.coalesce("until", max_rate_date))
    daily_rates = rate_intervals.select(
        "currency",
        F.explode(F.sequence("rate_date", "until")).alias("rate_date"),
        "usd_rate",
    )
    keyed_payments = payments.withColumn(
        "rate_date",
        F.when(F.isnotnull("payment_date"), F.least("payment_date", max_rate_date)),
    )
    joined = lookup_join(keyed_payments, daily_rates, "currency", "rate_date").drop(
        "rate_date"
    )
    return joined.withColumn("usd_rate", F.expr("if(currency = 'USD', 1, usd_rate)"))


def compute_usd_revenue(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum net revenue and its USD value per date and currency, rounding each converted payment to cents first."""
    net_revenue_usd = F.round(zero_if_null("net_revenue") * F.col("usd_rate"), 2)
    return (
        with_usd_rate(dated_revenue(payments), rates)
        .groupBy("payment_date", "currency")
        .agg(
            F.count("*").alias("payment_count"),
            total("net_revenue").alias("net_revenue"),
            F.max("usd_rate").alias("usd_rate"),
            F.sum(net_revenue_usd).cast(TOTAL_TYPE).alias("net_revenue_usd"),
        )
    )


def build_monthly_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate revenue per month and currency in four breakdowns: detail, by channel, by country and total."""
    base_keys = ["revenue_month", "currency"]
    channel = "acquisition_channel"
    country = "country"
    # Pre-aggregate to the detail grain so that payment rows are not replicated for each grouping set.
    detail = (
        dated_revenue(fact)
        .groupBy(
            truncate_to_month("payment_date").alias("revenue_month"),
            "currency",
            channel,
            country,
        )
        .agg(
            F.count("*").alias("payment_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )
    breakdowns = {
        "detail": [channel, country],
        "channel": [channel],
        "country": [country],
        "total": [],
    }
    rollup = detail.groupingSets(
        [[*base_keys, *dims] for dims in breakdowns.values()],
        *base_keys,
        channel,
        country,
    ).agg(
        F.get(F.lit(list(breakdowns)), F.grouping_id().cast("int")).alias("breakdown"),
        F.sum("payment_count").alias("payment_count"),
        total("net_revenue").alias("net_revenue"),
    )
    return rollup.select(
        *base_keys, "breakdown", channel, country, "payment_count", "net_revenue"
    )


def payment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payment trends per currency: volumes, failure and refund rates, and trailing net revenue."""
    return compute_daily_trends(read_measured_payments(spark, data_dir))


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Report how many failed charges are recovered by a later successful charge, by failure reason."""
    return compute_payment_recovery(
        read_measured_payments(spark, data_dir), within_days
    )


def double_charge_review(
    spark: SparkSession, data_dir: str, *, within_hours: int = 1
) -> DataFrame:
    """List suspected duplicate charges, which may overstate revenue."""
    return find_duplicate_charges(read_measured_payments(spark, data_dir), within_hours)


def revenue_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert revenue to USD at the daily exchange rate so that it can be summed across currencies."""
    return compute_usd_revenue(
        read_measured_payments(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def revenue_rollup_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export monthly revenue with subtotals by channel and country as CSV, partitioned by month."""
    fact = with_contact(
        read_measured_payments(spark, data_dir), read_contacts(spark, data_dir)
    )
    rollup = materialize(build_monthly_rollup(fact))
    partitioned = rollup.repartition("revenue_month").sortWithinPartitions(
        *rollup.columns
    )
    partitioned.write.partitionBy("revenue_month").option(
        "partitionOverwriteMode", "dynamic"
    ).csv(
        f"{resolve_output_folder(spark, output_dir)}/revenue_rollup",
        mode="overwrite",
        header=True,
        encoding="UTF-8",
        # Spreadsheets expect doubled quotes. Preserve whitespace so that keys differing only in padding stay distinct.
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return rollup
