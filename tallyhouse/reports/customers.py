"""Customer value and retention reports based on successful payments.

Payments are pre-aggregated to one row per customer, or per customer and month, so high-volume customers
do not skew window partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import zero_if_null, ratio, total
from tallyhouse.functions.times import (
    truncate_to_month,
    calendar_months_between,
    to_utc_date,
)
from tallyhouse.marts.revenue_fact import (
    dated_revenue,
    read_measured_payments,
    succeeded,
)
from tallyhouse.operators.calendar import fill_gaps, max_value_subquery
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import materialize

# Risk segment -> maximum days since the last successful payment. Customers above every threshold are "churned".
RISK_SEGMENTS = {"active": 30, "at_risk": 60, "high_risk": 90}


def compute_lifetime_values(payments: DataFrame) -> DataFrame:
    """Compute each paying customer's net revenue to date, per currency."""
    return (
        succeeded(payments)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "currency")
        .agg(
            F.count("*").alias("payment_count"),
            total("net_revenue").alias("lifetime_value"),
            ratio(total("net_revenue"), F.count("*")).alias("avg_payment_value"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
            F.count_distinct(truncate_to_month("payment_date")).alias("active_months"),
        )
    )


def get_active_months(payments: DataFrame) -> DataFrame:
    """Return net revenue for each customer and ``month`` with a successful payment."""
    return (
        dated_revenue(payments)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", truncate_to_month("payment_date").alias("month"))
        .agg(total("net_revenue").alias("net_revenue"))
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-payment cohort, through the last month in which any customer paid."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = materialize(
        get_active_months(payments)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            total("net_revenue").alias("net_revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = F.first("active_customers").over(cohort_window)
    return fill_gaps(
        cohort_activity,
        ["cohort_month"],
        "month",
        "month",
        max_value_subquery(cohort_activity, "month"),
    ).select(
        "cohort_month",
        calendar_months_between("month", "cohort_month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention_rate"),
        "net_revenue",
        ratio(F.sum("net_revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_monthly_churn(payments: DataFrame) -> DataFrame:
    """Compute the churn rate and the churned, new and reactivated customer counts for each month after the first."""
    previous_active_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = materialize(
        get_active_months(payments)
        .withColumn("gap", calendar_months_between("month", previous_active_month))
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("gap")).alias("new"),
            F.count_if(F.col("gap") == 1).alias("retained"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per calendar month.
    monthly_series = fill_gaps(
        monthly_counts,
        [],
        "month",
        "month",
        max_value_subquery(monthly_counts, "month"),
    )
    comparison = monthly_series.withColumn(
        "previous", F.lag("active").over(Window.orderBy("month"))
    )
    return comparison.filter("previous IS NOT NULL").selectExpr(
        "month AS churn_month",
        "previous AS previous_customers",
        "active AS active_customers",
        "previous - retained AS churned_customers",
        "new AS new_customers",
        "active - new - retained AS returned_customers",
        "try_divide(previous - retained, previous) AS churn_rate",
    )


def assign_risk_segments(
    payments: DataFrame, contacts: DataFrame, as_of: date
) -> DataFrame:
    """Segment paying customers by days since their last successful payment, and count failed payments since then."""
    charges = payments.filter(
        F.isnotnull("customer_id") & (F.col("payment_date") <= as_of)
    )
    payers = (
        succeeded(charges)
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("last_paid_at"))
    )
    failure_counts = (
        lookup_join(
            charges.filter("status = 'failed'"), payers, "customer_id", how="inner"
        )
        .filter("created_at > last_paid_at")
        .groupBy("customer_id")
        .agg(F.count("*").alias("failed_since"))
    )
    inactive_days = F.datediff(F.lit(as_of), to_utc_date("last_paid_at"))
    segment = F.coalesce(
        *(F.when(inactive_days <= days, name) for name, days in RISK_SEGMENTS.items()),
        F.lit("churned"),
    )
    return (
        payers.join(failure_counts, "customer_id", "left")
        .join(contacts.select("customer_id", "owner_id"), "customer_id", "left")
        .select(
            "customer_id",
            to_utc_date("last_paid_at").alias("last_payment_date"),
            inactive_days.alias("days_since_payment"),
            segment.alias("risk_segment"),
            zero_if_null("failed_since").alias("failed_since"),
            "owner_id",
        )
    )


def get_top_customers(
    payments: DataFrame, contacts: DataFrame, per_channel: int
) -> DataFrame:
    """Return each channel's top customers by lifetime value, with their share of the channel's total revenue."""
    lifetime_values = (
        succeeded(payments)
        .groupBy("customer_id")
        .agg(total("net_revenue").alias("lifetime_value"))
    )
    customers = contacts.select("customer_id", "acquisition_channel").join(
        lifetime_values, "customer_id"
    )
    channel_totals = customers.groupBy("acquisition_channel").agg(
        total("lifetime_value").alias("channel_value")
    )
    # Spark also applies the rank limit before the shuffle, so a large channel is never sorted in a single task.
    rank_window = Window.partitionBy("acquisition_channel").orderBy(
        F.desc("lifetime_value"), "customer_id"
    )
    ranked = customers.withColumn("customer_rank", F.row_number().over(rank_window))
    return (
        ranked.filter(F.col("customer_rank") <= per_channel)
        .join(channel_totals, "acquisition_channel")
        .select(
            "acquisition_channel",
            "customer_rank",
            "customer_id",
            "lifetime_value",
            ratio("lifetime_value", "channel_value").alias("revenue_share"),
        )
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each paying customer's lifetime value to date, per currency."""
    return compute_lifetime_values(read_measured_payments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly retention rate and cumulative revenue per customer for each first-payment cohort."""
    return compute_cohort_retention(read_measured_payments(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly churn: the share of the previous month's paying customers who did not pay in a given month."""
    return compute_monthly_churn(read_measured_payments(spark, data_dir))


def at_risk_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = periods.AS_OF
) -> DataFrame:
    """Assign paying customers to risk segments by last successful payment, with the contact owner for follow-up."""
    return assign_risk_segments(
        read_measured_payments(spark, data_dir), read_contacts(spark, data_dir), as_of
    )


def top_customers_by_channel(
    spark: SparkSession, data_dir: str, *, per_channel: int = 10
) -> DataFrame:
    """Report each acquisition channel's top ``per_channel`` customers by lifetime value, with their revenue share."""
    return get_top_customers(
        read_measured_payments(spark, data_dir),
        read_contacts(spark, data_dir),
        per_channel,
    )
