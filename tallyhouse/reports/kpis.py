"""KPIs for the executive dashboard.

Two small summaries are aggregated from the marts, :func:`summarize_revenue` and :func:`summarize_customers`, and
every KPI is derived from those. Amounts are summed without currency conversion unless a report groups by currency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import zero_if_null, percentage, ratio, total
from tallyhouse.functions.times import utc_midnight
from tallyhouse.marts.revenue_fact import (
    read_measured_payments,
    succeeded,
    with_contact,
    with_measures,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import FUNNEL_STAGES, read_contacts
from tallyhouse.staging.payments import get_recent_payments

PERIOD_DAYS = 30
STAGE_LABELS = {"marketingqualifiedlead": "MQL", "salesqualifiedlead": "SQL"}


def summarize_revenue(
    fact: DataFrame,
    as_of: date,
    days: int = PERIOD_DAYS,
    by: Sequence[str] = ("currency", "acquisition_channel"),
) -> DataFrame:
    """Aggregate succeeded payments from ``as_of - days`` onward by date and ``by``. Null grouping keys are kept."""
    return (
        filter_current_period(succeeded(fact), as_of, days)
        .groupBy("payment_date", *by)
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("mrr_contribution").alias("mrr"),
        )
    )


def summarize_customers(customers: DataFrame) -> DataFrame:
    """Count customers by stage and channel, from staged contacts or from a dimension's current rows."""
    current = (
        customers.filter("is_current")
        if "is_current" in customers.columns
        else customers
    )
    return current.groupBy("lifecycle_stage", "acquisition_channel").agg(
        F.count("*").alias("customer_count")
    )


def filter_current_period(
    revenue: DataFrame, as_of: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Filter to the current period, which starts ``days`` before ``as_of`` and has no upper bound."""
    return revenue.filter(F.col("payment_date") >= as_of - timedelta(days))


def compare_periods(
    revenue: DataFrame, as_of: date, days: int = PERIOD_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Compare net revenue and average daily MRR between the current period and the preceding ``days`` days."""
    is_current = F.col("payment_date") >= as_of - timedelta(days)

    def avg_daily_mrr(in_period: Column) -> Column:
        dates = F.collect_set(F.when(in_period, F.col("payment_date")))
        return ratio(total("mrr", in_period), F.size(dates))

    current = total("net_revenue", is_current)
    prior = total("net_revenue", ~is_current)
    return (
        filter_current_period(revenue, as_of, 2 * days)
        .groupBy(*by)
        .agg(
            current.alias("net_revenue"),
            prior.alias("prior_net_revenue"),
            percentage(current - prior, prior).alias("change_pct"),
            avg_daily_mrr(is_current).alias("avg_daily_mrr"),
            avg_daily_mrr(~is_current).alias("prior_avg_daily_mrr"),
        )
    )


def sum_net_revenue_by_day(revenue: DataFrame) -> DataFrame:
    """Sum net revenue by date, oldest first. Days without revenue are not filled in."""
    return (
        revenue.groupBy("payment_date")
        .agg(total("net_revenue").alias("net_revenue"))
        .orderBy("payment_date")
    )


def sum_net_revenue_by_channel(
    revenue: DataFrame, include_unattributed: bool = False
) -> DataFrame:
    """Sum net revenue by channel, largest first. Payments without a contact are excluded by default."""
    filtered = (
        revenue
        if include_unattributed
        else revenue.filter("acquisition_channel IS NOT NULL")
    )
    channel_totals = filtered.groupBy("acquisition_channel").agg(
        total("net_revenue").alias("net_revenue")
    )
    # The unpartitioned window is safe: staging maps contacts to a few channels, and there is one row per channel.
    rank_window = Window.orderBy(F.desc("net_revenue"), "acquisition_channel")
    return channel_totals.withColumn(
        "channel_rank", F.row_number().over(rank_window)
    ).orderBy("channel_rank")


def compute_conversion_rate(customers: DataFrame) -> DataFrame:
    """Return the total contact count, and the count and percentage of contacts in the ``customer`` stage."""
    total_contacts = zero_if_null(F.sum("customer_count"))
    paying_customers = zero_if_null(
        F.expr("sum(customer_count) FILTER (WHERE lifecycle_stage = 'customer')")
    )
    return customers.agg(
        total_contacts.alias("total_contacts"),
        paying_customers.alias("paying_customers"),
        percentage(paying_customers, total_contacts).alias("conversion_pct"),
    )


def build_funnel(
    customers: DataFrame, labels: Mapping[str, str] = STAGE_LABELS
) -> DataFrame:
    """Count contacts per funnel stage, in funnel order, including stages with no contacts."""
    stages = [
        F.struct(
            F.lit(order).alias("stage_order"),
            F.lit(stage).alias("lifecycle_stage"),
            F.lit(labels.get(stage, stage)).alias("stage_label"),
            zero_if_null(
                F.sum(
                    F.when(F.col("lifecycle_stage") == stage, F.col("customer_count"))
                )
            ).alias("customer_count"),
        )
        for order, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    return customers.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def compute_channel_conversion(contacts: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute conversion rates per channel, based on both the CRM lifecycle stage and succeeded payments."""
    payers = (
        succeeded(payments)
        .select("customer_id")
        .distinct()
        .withColumn("has_paid", F.lit(True))
    )
    total_contacts = F.count("*")
    payer_count = F.count("has_paid")
    crm_customer_count = F.count_if(F.col("lifecycle_stage") == "customer")
    return (
        contacts.join(payers, "customer_id", "left")
        .groupBy("acquisition_channel")
        .agg(
            total_contacts.alias("total_contacts"),
            crm_customer_count.alias("paying_customers"),
            percentage(crm_customer_count, total_contacts).alias("conversion_pct"),
            payer_count.alias("contacts_with_payment"),
            percentage(payer_count, total_contacts).alias("payment_conversion_pct"),
        )
    )


def read_period_payments(
    spark: SparkSession, data_dir: str, as_of: date, days: int
) -> DataFrame:
    """Read payments from ``as_of - days`` onward and add their measures. Older loads are not read."""
    in_period = F.col("created_at") >= int(
        utc_midnight(as_of - timedelta(days)).timestamp()
    )
    return with_measures(
        get_recent_payments(read_table(spark, data_dir, "payments_raw"), in_period)
    )


def daily_revenue_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = periods.AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Summarise the current period's succeeded payments by date, currency and acquisition channel, newest first."""
    fact = with_contact(
        read_period_payments(spark, data_dir, as_of, days),
        read_contacts(spark, data_dir),
    )
    return summarize_revenue(fact, as_of, days).orderBy(F.desc("payment_date"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current contacts by lifecycle stage and acquisition channel."""
    return summarize_customers(read_contacts(spark, data_dir))


def revenue_period_over_period(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = periods.AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compare net revenue and average daily recurring revenue with the prior period, per currency."""
    revenue = summarize_revenue(
        read_period_payments(spark, data_dir, as_of, 2 * days),
        as_of,
        2 * days,
        by=["currency"],
    )
    return compare_periods(revenue, as_of, days, by=["currency"])


def daily_net_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = periods.AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return the current period's daily net revenue, oldest first, for the trend chart."""
    return sum_net_revenue_by_day(
        succeeded(read_period_payments(spark, data_dir, as_of, days))
    )


def revenue_by_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = periods.AS_OF,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return the current period's net revenue per acquisition channel, largest first."""
    revenue = succeeded(read_period_payments(spark, data_dir, as_of, days))
    return sum_net_revenue_by_channel(
        with_contact(revenue, read_contacts(spark, data_dir))
    )


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current contacts in each of the six funnel stages, in funnel order."""
    return build_funnel(customer_summary(spark, data_dir))


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion rates per acquisition channel, based on both the CRM stage and succeeded payments."""
    return compute_channel_conversion(
        read_contacts(spark, data_dir), read_measured_payments(spark, data_dir)
    )
