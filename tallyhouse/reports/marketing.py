"""Marketing reports: customer acquisition cost (CAC), return on ad spend (ROAS), email campaigns and the web funnel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, ratio, total
from tallyhouse.functions.times import (
    truncate_to_month,
    calendar_months_between,
    to_utc_date,
)
from tallyhouse.marts.revenue_fact import dated_revenue, read_measured_payments
from tallyhouse.operators.calendar import fill_gaps, max_value_subquery
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.reports.customers import get_active_months
from tallyhouse.reports.payments import with_usd_rate
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.activity import (
    read_ad_spend,
    read_email_events,
    read_web_events,
)
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import materialize


def _with_acquisition_channel(
    customer_months: DataFrame, contacts: DataFrame
) -> DataFrame:
    channels = contacts.select(
        "customer_id", F.col("acquisition_channel").alias("channel")
    )
    return customer_months.join(channels, "customer_id")


def _select_channel_spend(spend: DataFrame) -> DataFrame:
    return spend.filter("channel IS NOT NULL").select(
        truncate_to_month("spend_date").alias("month"), "channel", "spend"
    )


def _combine_with_spend(
    customer_months: DataFrame, contacts: DataFrame, spend: DataFrame
) -> DataFrame:
    """Add the acquisition channel to monthly customer rows and union them with channel spend."""
    combined = _with_acquisition_channel(customer_months, contacts).unionByName(
        _select_channel_spend(spend), allowMissingColumns=True
    )
    return combined.withColumnRenamed("month", "report_month")


def compute_acquisition_cost(
    payments: DataFrame, contacts: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute CAC (spend per first-time paying contact) by month and channel."""
    first_payment_months = (
        dated_revenue(payments)
        .groupBy("customer_id")
        .agg(truncate_to_month(F.min("payment_date")).alias("month"))
    )
    new_customer_count = F.count("customer_id")
    return (
        _combine_with_spend(first_payment_months, contacts, spend)
        .groupBy("report_month", "channel")
        .agg(
            total("spend").alias("spend"),
            new_customer_count.alias("new_customers"),
            ratio(total("spend"), new_customer_count).alias("cac"),
            (new_customer_count == 0).alias("missing_denominator"),
        )
    )


def compute_return_on_ad_spend(
    payments: DataFrame, contacts: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute ROAS (net revenue per unit of spend) by month and channel."""
    return (
        _combine_with_spend(get_active_months(payments), contacts, spend)
        .groupBy("report_month", "channel")
        .agg(total("net_revenue").alias("net_revenue"), total("spend").alias("spend"))
        .withColumn("roas", F.when(F.col("spend") > 0, ratio("net_revenue", "spend")))
    )


def compute_payback(
    payments: DataFrame, contacts: DataFrame, spend: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare each monthly cohort's cumulative USD revenue with the spend in its acquisition month, per channel.

    Months with spend but no new customers are included. A payment without an exchange rate counts towards
    customer acquisition but contributes no revenue.
    """
    cohort_keys = ["channel", "cohort_month"]
    net_revenue_usd = F.round(F.col("net_revenue") * F.col("usd_rate"), 2)
    customer_months = get_active_months(
        with_usd_rate(dated_revenue(payments), rates).withColumn(
            "net_revenue", net_revenue_usd
        )
    )
    customer_months = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals = materialize(
        _with_acquisition_channel(customer_months, contacts)
        .unionByName(
            _select_channel_spend(spend).withColumn("cohort_month", F.col("month")),
            allowMissingColumns=True,
        )
        .groupBy(*cohort_keys, "month")
        .agg(
            F.count("customer_id").alias("payers"),
            total("net_revenue").alias("net"),
            total("spend").alias("spend"),
        )
    )
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("month")
    cumulative_revenue, cumulative_spend = (
        F.sum(name).over(cohort_window).cast(TOTAL_TYPE) for name in ("net", "spend")
    )
    return fill_gaps(
        cohort_totals,
        cohort_keys,
        "month",
        "month",
        max_value_subquery(cohort_totals, "month"),
    ).select(
        *cohort_keys,
        calendar_months_between("month", "cohort_month").alias("months_since"),
        F.first("payers").over(cohort_window).alias("new_customers"),
        cumulative_spend.alias("spend"),
        cumulative_revenue.alias("revenue_so_far"),
        F.when(cumulative_spend > 0, ratio(cumulative_revenue, cumulative_spend)).alias(
            "payback_ratio"
        ),
    )


def compute_campaign_metrics(activities: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count each campaign's distinct recipients by outcome. Repeated opens and clicks count once."""
    activity_types = ("sent", "bounce", "open", "click", "unsubscribe")
    recipient_flags = (
        activities.dropna(subset=["campaign_id", "address"])
        .groupBy("campaign_id", "address")
        .agg(
            *(
                F.bool_or(F.col("activity") == activity_type).alias(activity_type)
                for activity_type in activity_types
            )
        )
    )
    outcome_conditions = {
        "recipients": "true",
        "bounced": "bounce",
        "delivered": "NOT bounce",
        "opened": "NOT bounce AND open",
        "clicked": "NOT bounce AND click",
        "unsubscribed": "NOT bounce AND unsubscribe",
    }
    counts = (
        recipient_flags.filter("sent")
        .groupBy("campaign_id")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
    )
    return campaigns.join(counts, "campaign_id", "left").select(
        "campaign_id",
        "campaign_name",
        *(zero_if_null(name).alias(name) for name in outcome_conditions),
        ratio("opened", "delivered").alias("open_rate"),
        ratio("clicked", "delivered").alias("click_rate"),
    )


def compute_session_funnel(events: DataFrame) -> DataFrame:
    """Flag the funnel steps each session completed in order: view, cart, checkout and purchase.

    Two aggregations avoid sorting or collecting each session's events. The first finds the first view and the last
    purchase; the second finds the earliest cart after that view and the latest checkout before that purchase.
    """
    session_events = events.filter("session_id IS NOT NULL").withColumn(
        "place", F.struct("event_at", "event_id")
    )

    def event_position(event_name: str, condition: str = "true") -> Column:
        return F.when(
            (F.col("event_name") == event_name) & F.expr(condition), F.col("place")
        )

    funnel_bounds = session_events.groupBy("session_id").agg(
        F.min(F.struct("event_at", "event_id", "channel")).alias("opening"),
        F.min(event_position("view_item")).alias("first_view"),
        F.max(event_position("purchase")).alias("last_purchase"),
    )
    mid_funnel_events = session_events.filter(
        "event_name IN ('add_to_cart', 'begin_checkout')"
    )
    mid_funnel_steps = (
        lookup_join(mid_funnel_events, funnel_bounds, "session_id", how="inner")
        .groupBy("session_id")
        .agg(
            F.min(event_position("add_to_cart", "place > first_view")).alias("cart"),
            F.max(event_position("begin_checkout")).alias("last_checkout"),
            F.max(event_position("begin_checkout", "place < last_purchase")).alias(
                "paid_checkout"
            ),
        )
    )
    return funnel_bounds.join(mid_funnel_steps, "session_id", "left").select(
        "session_id",
        to_utc_date("opening.event_at").alias("session_date"),
        "opening.channel",
        F.isnotnull("first_view").alias("viewed"),
        F.isnotnull("cart").alias("carted"),
        F.expr("(cart < last_checkout) IS TRUE").alias("checked_out"),
        F.expr("(cart < paid_checkout) IS TRUE").alias("purchased"),
    )


def cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CAC per channel and month, flagging rows with no new customers (a zero denominator)."""
    payments = read_measured_payments(spark, data_dir)
    return compute_acquisition_cost(
        payments, read_contacts(spark, data_dir), read_ad_spend(spark, data_dir)
    )


def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROAS per channel and month, attributing revenue to the acquisition channel."""
    payments = read_measured_payments(spark, data_dir)
    return compute_return_on_ad_spend(
        payments, read_contacts(spark, data_dir), read_ad_spend(spark, data_dir)
    )


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CAC payback over time for each channel and monthly acquisition cohort."""
    payments = read_measured_payments(spark, data_dir)
    spend = read_ad_spend(spark, data_dir)
    rates = read_table(spark, data_dir, "fx_rates")
    return compute_payback(payments, read_contacts(spark, data_dir), spend, rates)


def email_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery, open, click and unsubscribe metrics for each email campaign."""
    return compute_campaign_metrics(
        read_email_events(spark, data_dir),
        read_table(spark, data_dir, "email_campaigns"),
    )


def web_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web sessions at each funnel step from product view to purchase, per day and traffic channel."""
    return (
        compute_session_funnel(read_web_events(spark, data_dir))
        .groupBy("session_date", "channel")
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(step).alias(step)
                for step in ("viewed", "carted", "checked_out", "purchased")
            ),
        )
        .withColumn("conversion_rate", ratio("purchased", "sessions"))
    )
