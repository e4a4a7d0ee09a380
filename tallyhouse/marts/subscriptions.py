"""Recurring revenue and plan histories from subscriptions.

Each subscription is modeled as a positive delta when it starts and a negative delta when it ends. Running sums of
the deltas give the state at any point in time, even when a customer has overlapping subscriptions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null
from tallyhouse.functions.times import truncate_to_month, to_utc_date
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.timeline import collapse_runs
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.activity import read_subscriptions
from tallyhouse.staging.contacts import TRACKED_COLUMNS, get_contact_versions
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

INTERVALS_PER_YEAR = {"day": 365, "week": 52, "month": 12, "year": 1}


def monthly_value() -> Column:
    """Return a subscription's monthly price rounded to cents, or null if its price or billing period is invalid."""
    intervals_per_year = F.create_map(
        *(F.lit(item) for pair in INTERVALS_PER_YEAR.items() for item in pair)
    )
    annualized = F.col("price") * intervals_per_year[F.col("billing_interval")].cast(
        "decimal(3,0)"
    )
    months = (F.col("interval_count").cast("long") * 12).cast("decimal(12,0)")
    return F.when(
        F.expr("price >= 0 AND interval_count >= 1"), F.round(annualized / months, 2)
    )


def compute_monthly_changes(subscriptions: DataFrame) -> DataFrame:
    """Compute subscription count and ``mrr`` deltas per customer and currency, for months with a start or an end."""
    intervals = subscriptions.select(
        "currency",
        "customer_id",
        monthly_value().alias("value"),
        truncate_to_month(to_utc_date("started_at")).alias("starts"),
        truncate_to_month(to_utc_date("ended_at")).alias("ends"),
    ).filter("starts IS NOT NULL AND (ends IS NULL OR ends > starts)")
    deltas = intervals.selectExpr(
        "*", "stack(2, starts, 1, ends, -1) AS (revenue_month, sign)"
    )
    by_customer = deltas.filter("revenue_month IS NOT NULL").groupBy(
        "currency", "customer_id", "revenue_month"
    )
    return by_customer.agg(
        F.sum("sign").alias("active_subscriptions"),
        F.expr("sum(if(value IS NULL, sign, 0))").alias("unpriced_subscriptions"),
        F.sum(F.col("sign") * zero_if_null("value")).alias("mrr"),
    )


def compute_month_end_mrr(subscriptions: DataFrame, last_month: date) -> DataFrame:
    """Compute month-end active subscriptions, active customers and MRR per currency."""
    changes = compute_monthly_changes(subscriptions)
    active_count = F.sum("active_subscriptions").over(
        Window.partitionBy("currency", "customer_id").orderBy("revenue_month")
    )
    customer_delta = (active_count > 0).cast("int") - (
        active_count > F.col("active_subscriptions")
    ).cast("int")
    changes = changes.withColumn(
        "active_customers", F.when(F.isnull("customer_id"), 0).otherwise(customer_delta)
    )

    count_columns = (
        "active_subscriptions",
        "unpriced_subscriptions",
        "active_customers",
    )
    monthly = changes.groupBy("currency", "revenue_month").agg(
        *(F.sum(name).alias(name) for name in (*count_columns, "mrr"))
    )
    window = Window.partitionBy("currency").orderBy("revenue_month")
    mrr = F.sum("mrr").over(window).cast(TOTAL_TYPE)
    return fill_gaps(
        monthly,
        ["currency"],
        "revenue_month",
        "month",
        F.lit(last_month.replace(day=1)),
    ).select(
        "revenue_month",
        "currency",
        *(F.sum(name).over(window).alias(name) for name in count_columns),
        mrr.alias("mrr"),
        (mrr * 12).cast(TOTAL_TYPE).alias("arr"),
        F.when(F.row_number().over(window) > 1, F.col("mrr"))
        .cast(TOTAL_TYPE)
        .alias("mrr_change"),
    )


def get_active_plans(subscriptions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each customer's sorted active ``plans`` as of every subscription change (``at``) before ``cutoff``."""
    valid = subscriptions.dropna(subset=["customer_id", "plan", "started_at"])
    valid = valid.filter("ended_at IS NULL OR ended_at > started_at")
    deltas = valid.selectExpr(
        "customer_id", "plan", "stack(2, started_at, 1, ended_at, -1) AS (at, sign)"
    )
    changes = (
        deltas.filter(F.col("at") < cutoff)
        .groupBy("customer_id", "at", "plan")
        .agg(F.sum("sign").alias("change"))
    )
    # Re-evaluate all of a customer's plans whenever any one of them changes.
    customer_plans = changes.groupBy("customer_id").agg(
        F.collect_set("plan").alias("ever_held")
    )
    exploded = lookup_join(changes, customer_plans, "customer_id").selectExpr(
        "*", "explode(ever_held) AS held"
    )
    plan_deltas = exploded.groupBy("customer_id", "held", "at").agg(
        F.expr("sum(if(held = plan, change, 0))").alias("change")
    )
    active_counts = with_running_aggregates(
        plan_deltas,
        ["customer_id", "held"],
        ["at"],
        {"active": running_sum(F.col("change"))},
    )
    plans = F.sort_array(F.collect_list(F.when(F.col("active") > 0, F.col("held"))))
    return active_counts.groupBy("customer_id", "at").agg(plans.alias("plans"))


def build_plan_history(
    subscriptions: DataFrame, versions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build one row per customer and interval in which the plans and tracked CRM state are unchanged."""
    plans = get_active_plans(subscriptions, cutoff).select(
        "customer_id", "at", F.struct("at", "plans").alias("billed")
    )
    version_events = versions.withColumnRenamed("version_at", "at").filter(
        F.col("at") < cutoff
    )
    states = version_events.select(
        "customer_id", "at", F.struct("at", *TRACKED_COLUMNS).alias("tracked")
    )
    struct_columns = ("billed", "tracked")
    combined = plans.unionByName(states, allowMissingColumns=True)
    events = combined.groupBy("customer_id", "at").agg(
        *(F.max(name).alias(name) for name in struct_columns)
    )
    forward_filled = with_running_aggregates(
        events,
        ["customer_id"],
        ["at"],
        {name: running_max(F.col(name)) for name in struct_columns},
    )
    active_plans = F.coalesce("billed.plans", F.array()).alias("plans")
    timeline = forward_filled.select(
        "customer_id",
        "at",
        active_plans,
        *(f"tracked.{name}" for name in TRACKED_COLUMNS),
    )
    intervals = collapse_runs(
        timeline, ["customer_id"], "at", ["plans", *TRACKED_COLUMNS]
    )
    return intervals.selectExpr(
        "customer_id",
        "plans",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def subscription_mrr(
    spark: SparkSession, data_dir: str, *, last_month: date = periods.AS_OF
) -> DataFrame:
    """Compute month-end recurring revenue per currency from subscriptions and their billing intervals."""
    return compute_month_end_mrr(read_subscriptions(spark, data_dir), last_month)


def customer_plan_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = periods.HISTORY_CUTOFF,
) -> DataFrame:
    """Write each customer's combined plan and CRM state history. Changes at or after ``cutoff`` are ignored."""
    versions = get_contact_versions(read_table(spark, data_dir, "contacts_raw"))
    history = build_plan_history(read_subscriptions(spark, data_dir), versions, cutoff)
    return Table(
        spark, resolve_output_folder(spark, output_dir), "customer_plan_history"
    ).replace(history)
