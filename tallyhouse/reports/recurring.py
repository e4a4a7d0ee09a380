"""Monthly recurring revenue (MRR), MRR movements and revenue retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import TOTAL_TYPE, ratio, total
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.marts.revenue_fact import dated_revenue, read_measured_payments
from tallyhouse.marts.subscriptions import compute_monthly_changes
from tallyhouse.operators.calendar import fill_gaps, max_value_subquery
from tallyhouse.staging.activity import read_subscriptions
from tallyhouse.storage.scratch import materialize

# SQL condition for each movement type, based on a customer's MRR in two consecutive months.
_MOVEMENT_CONDITIONS = {
    "new_mrr": "is_first",
    "reactivation_mrr": "opening = 0 AND NOT is_first",
    "expansion_mrr": "opening > 0 AND closing > opening",
    "contraction_mrr": "closing > 0 AND closing < opening",
    "churned_mrr": "closing = 0",
}


def _aggregate_monthly_mrr(payments: DataFrame, *by: str) -> DataFrame:
    month = truncate_to_month("payment_date").alias("revenue_month")
    return (
        dated_revenue(payments)
        .groupBy(*by, month)
        .agg(total("mrr_contribution").alias("mrr"))
    )


def compute_recurring_revenue(payments: DataFrame) -> DataFrame:
    """Compute monthly MRR and ARR per currency, from its first month through the latest month across all currencies."""
    monthly_mrr = materialize(_aggregate_monthly_mrr(payments, "currency"))
    series = fill_gaps(
        monthly_mrr,
        ["currency"],
        "revenue_month",
        "month",
        max_value_subquery(monthly_mrr, "revenue_month"),
    )
    previous_mrr = F.lag("mrr").over(
        Window.partitionBy("currency").orderBy("revenue_month")
    )
    mrr_change = F.col("mrr") - previous_mrr
    return series.select(
        "revenue_month",
        "currency",
        "mrr",
        (F.col("mrr") * 12).cast(TOTAL_TYPE).alias("arr"),
        mrr_change.cast(TOTAL_TYPE).alias("mrr_change"),
        (ratio(mrr_change, previous_mrr) * 100).alias("growth_pct"),
    )


def compute_mrr_movements(payments: DataFrame) -> DataFrame:
    """Build the opening-to-closing MRR bridge per currency from each customer's month-over-month change."""
    valid_payments = payments.filter("customer_id IS NOT NULL AND currency IS NOT NULL")
    active_months = _aggregate_monthly_mrr(
        valid_payments, "customer_id", "currency"
    ).filter("mrr > 0")
    customer_window = Window.partitionBy("customer_id", "currency").orderBy(
        "revenue_month"
    )
    with_adjacent_months = active_months.withColumns(
        {
            "last_month": F.lag("revenue_month").over(customer_window),
            "last_mrr": F.lag("mrr").over(customer_window),
            "next_month": F.lead("revenue_month").over(customer_window),
        }
    )
    # Emit one row per active month, plus a churn row (closing MRR of 0) if the following month is inactive.
    active_row_sql = "revenue_month, if(add_months(last_month, 1) = revenue_month, last_mrr, 0), mrr, last_month IS NULL"
    churn_row_sql = f"nullif(add_months(revenue_month, 1), next_month), mrr, CAST(0 AS {TOTAL_TYPE}), false"
    movements = with_adjacent_months.selectExpr(
        "currency",
        f"stack(2, {active_row_sql}, {churn_row_sql}) AS (revenue_month, opening, closing, is_first)",
    ).filter("revenue_month IS NOT NULL")
    abs_change = F.abs(F.col("closing") - F.col("opening"))
    bridge = materialize(
        movements.groupBy("revenue_month", "currency").agg(
            total("opening").alias("opening_mrr"),
            *(
                total(abs_change, F.expr(condition)).alias(name)
                for name, condition in _MOVEMENT_CONDITIONS.items()
            ),
            total("closing").alias("closing_mrr"),
        )
    )
    return bridge.filter(
        F.col("revenue_month")
        <= max_value_subquery(bridge.filter("closing_mrr > 0"), "revenue_month")
    )


def compute_subscription_movements(
    subscriptions: DataFrame, last_month: date
) -> DataFrame:
    """Build the :func:`compute_mrr_movements` bridge from month-end subscription MRR, through ``last_month``.

    Subscriptions are aggregated per customer, so a renewal causes no movement and a plan change counts only the
    difference. Subscriptions without a customer or currency are excluded. Customer-level rows exist only for months
    with a change; the output covers every month.
    """
    changes = compute_monthly_changes(
        subscriptions.dropna(subset=["customer_id", "currency"])
    ).filter("mrr != 0")
    customer_window = Window.partitionBy("currency", "customer_id").orderBy(
        "revenue_month"
    )
    customer_mrr = F.sum("mrr").over(customer_window)
    is_first = F.row_number().over(customer_window) == 1
    movements = changes.withColumns(
        {
            "opening": customer_mrr - F.col("mrr"),
            "closing": customer_mrr,
            "is_first": is_first,
        }
    )
    monthly_totals = movements.groupBy("currency", "revenue_month").agg(
        *(
            total(F.abs("mrr"), F.expr(condition)).alias(name)
            for name, condition in _MOVEMENT_CONDITIONS.items()
        ),
        total("mrr").alias("change"),
    )
    closing_mrr = (
        F.sum("change")
        .over(Window.partitionBy("currency").orderBy("revenue_month"))
        .cast(TOTAL_TYPE)
    )
    return fill_gaps(
        monthly_totals,
        ["currency"],
        "revenue_month",
        "month",
        F.lit(last_month.replace(day=1)),
    ).select(
        "revenue_month",
        "currency",
        (closing_mrr - F.col("change")).cast(TOTAL_TYPE).alias("opening_mrr"),
        *_MOVEMENT_CONDITIONS,
        closing_mrr.alias("closing_mrr"),
    )


def monthly_mrr_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MRR and ARR per currency, with the month-over-month change."""
    return compute_recurring_revenue(read_measured_payments(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly MRR changes into new, reactivation, expansion, contraction and churn."""
    return compute_mrr_movements(read_measured_payments(spark, data_dir))


def subscription_mrr_movements(
    spark: SparkSession, data_dir: str, *, last_month: date = periods.AS_OF
) -> DataFrame:
    """Break down monthly subscription MRR changes into new, reactivation, expansion, contraction and churn."""
    return compute_subscription_movements(
        read_subscriptions(spark, data_dir), last_month
    )


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's opening MRR retained, excluding expansion (gross) and including it (net)."""
    retained_mrr = (
        F.col("opening_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    )
    return (
        mrr_movements(spark, data_dir)
        .filter("opening_mrr > 0")
        .select(
            "revenue_month",
            "currency",
            "opening_mrr",
            ratio(retained_mrr, "opening_mrr").alias("gross_retention"),
            ratio(retained_mrr + F.col("expansion_mrr"), "opening_mrr").alias(
                "net_retention"
            ),
        )
    )
