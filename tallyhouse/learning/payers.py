"""Next-month churn and net revenue prediction for paying customers.

Both models train on historical month-end features, labelled with the following month's outcome. To prevent data
leakage, features use only rows loaded by the first day of the predicted month; later rows are used solely for
evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.times import utc_midnight, truncate_to_month
from tallyhouse.learning.training import (
    evaluate_classifier,
    fit_linear_model,
    save_model,
    score,
)
from tallyhouse.marts.revenue_fact import with_measures
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.reports.customers import get_active_months
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.payments import get_latest_payments
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table

CHURN_FEATURES = {
    "frequency": "ln(1 + payments)",
    "late_frequency": "ln(1 + late_payments)",
    "earlier_frequency": "ln(1 + previous_payments)",
    "idle_time": "ln(1 + idle_days)",
    "missed_payments": "ln(1 + idle_days * payments / greatest(31 - idle_days, 1))",
    "failure_share": "failures / (payments + failures + 1)",
    "refund_share": "refunds / (payments + 1)",
    "tenure": "ln(months_paid)",
    "single_purchase": "lifetime_payments = 1",
}

# All features are monetary amounts, so predictions scale linearly with customer spend.
VALUE_FEATURES = {
    "net": "net",
    "late_net": "late_net",
    "previous_net": "if(late_payments > 0, previous_net, 0)",
    "net_if_still_paying": "if(late_payments > 0, net, 0)",
    "late_net_if_new": "if(months_paid = 1, late_net, 0)",
    "net_at_risk": "net * failures / (payments + failures + 1)",
    "typical_payment": "typical_payment * exp(-idle_days / 30)",
}

_LATE_MONTH_DAYS = 10


def build_month_end_features(payments_raw: DataFrame, month: date) -> DataFrame:
    """Build month-end features for each customer, from their first successful payment until the start of ``month``.

    ``next_payments`` and ``next_net`` hold the following month's outcomes and are null for the last month.
    """
    # Data for the last day of a month arrives the next morning, so include loads from the first day of ``month``.
    known_payments = with_measures(
        get_latest_payments(
            payments_raw.filter(
                F.col("_loaded_at") < utc_midnight(month + timedelta(1))
            )
        )
    )
    is_success = F.col("status") == "succeeded"
    is_late_month_success = is_success & (
        F.datediff(F.last_day("payment_date"), "payment_date") < _LATE_MONTH_DAYS
    )
    monthly_activity = (
        known_payments.filter(
            F.isnotnull("customer_id") & (F.col("payment_date") < month)
        )
        .groupBy("customer_id", truncate_to_month("payment_date").alias("month"))
        .agg(
            F.count_if(is_success).alias("payments"),
            F.count_if(is_late_month_success).alias("late_payments"),
            F.count_if(F.col("status") == "failed").alias("failures"),
            F.count_if(is_success & (F.col("amount_refunded") > 0)).alias("refunds"),
            F.greatest(total("net_revenue", is_success), F.lit(0))
            .cast("double")
            .alias("net"),
            F.greatest(total("net_revenue", is_late_month_success), F.lit(0))
            .cast("double")
            .alias("late_net"),
            F.max(F.when(is_success, F.unix_date("payment_date"))).alias("last_paid"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    has_paid = F.col("payments") > 0
    features = fill_gaps(
        monthly_activity,
        ["customer_id"],
        "month",
        "month",
        F.add_months(F.lit(month), -1),
    ).withColumns(
        {
            "idle_days": F.unix_date(F.last_day("month"))
            - F.max(F.when(has_paid, F.col("last_paid"))).over(window),
            "months_paid": F.count_if(has_paid).over(window),
            "lifetime_payments": F.sum("payments").over(window),
            "typical_payment": F.try_divide(
                F.sum("net").over(window), F.sum("payments").over(window)
            ),
            **{
                f"previous_{name}": F.lag(name, default=0).over(window)
                for name in ("payments", "net")
            },
            **{
                f"next_{name}": F.lead(name).over(window)
                for name in ("payments", "net")
            },
        }
    )
    return features.filter("months_paid > 0")


def _get_actual_revenue(payments_raw: DataFrame, month: date) -> DataFrame:
    """Return ``net_revenue`` for each customer who paid in ``month``, including late-arriving data."""
    active_months = get_active_months(with_measures(get_latest_payments(payments_raw)))
    return active_months.filter(F.col("month") == month).select(
        "customer_id", "net_revenue"
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    month: date = periods.PREDICTED_MONTH,
) -> DataFrame:
    """Predict churn probability in ``month`` for the previous month's payers, alongside the actual outcome.

    Saves ``churn_model`` and writes metrics for the holdout month to ``churn_quality``.
    """
    folder, month = resolve_output_folder(spark, output_dir), month.replace(day=1)
    payments_raw = read_table(spark, data_dir, "payments_raw")
    payers = materialize(
        build_month_end_features(payments_raw, month).filter("payments > 0")
    )
    training_df = payers.filter("next_payments IS NOT NULL").withColumn(
        "label", F.col("next_payments") == 0
    )
    model = fit_linear_model(training_df, CHURN_FEATURES, "binomial")

    def score_and_evaluate() -> DataFrame:
        scored = score(
            model, payers.filter("next_payments IS NULL"), "churn_probability"
        )
        with_actuals = scored.join(
            _get_actual_revenue(payments_raw, month), "customer_id", "left"
        )
        predictions = materialize(
            with_actuals.selectExpr(
                "customer_id", "churn_probability", "net_revenue IS NULL AS churned"
            )
        )
        Table(spark, folder, "churn_quality").replace(
            evaluate_classifier(predictions, "churn_probability", "churned")
        )
        return predictions

    return run_concurrently(
        spark,
        score_and_evaluate,
        lambda: save_model(model, spark, folder, "churn_model"),
    )[0]


def evaluate_value_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that always predicts the mean."""
    actual = F.col("actual_value").cast("double")
    mean = predictions.agg(F.avg(actual)).scalar()
    return predictions.withColumn("mean_value", mean).agg(
        F.count("*").alias("scored"),
        F.avg(F.abs(actual - F.col("predicted_value"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("mean_value"))).alias("baseline_error"),
    )


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    month: date = periods.PREDICTED_MONTH,
) -> DataFrame:
    """Predict net revenue in ``month`` for each customer who has paid before, alongside the actual value.

    Saves ``value_model`` and writes error metrics for the holdout month to ``value_quality``.
    """
    folder, month = resolve_output_folder(spark, output_dir), month.replace(day=1)
    payments_raw = read_table(spark, data_dir, "payments_raw")
    customers = materialize(build_month_end_features(payments_raw, month))
    # Residuals grow with customer spend. Inverse weighting prevents a few large customers from dominating the fit.
    training_df = customers.filter("next_net IS NOT NULL").withColumns(
        {
            "label": F.col("next_net"),
            "weight": F.expr("1 / (1 + net + typical_payment)"),
        }
    )
    model = fit_linear_model(training_df, VALUE_FEATURES, "gaussian")

    def score_and_evaluate() -> DataFrame:
        scored = score(model, customers.filter("next_net IS NULL"), "predicted_value")
        actual = (
            F.greatest("net_revenue", F.lit(0)).cast(TOTAL_TYPE).alias("actual_value")
        )
        with_actuals = scored.join(
            _get_actual_revenue(payments_raw, month), "customer_id", "left"
        )
        predictions = materialize(
            with_actuals.select("customer_id", "predicted_value", actual)
        )
        Table(spark, folder, "value_quality").replace(
            evaluate_value_predictions(predictions)
        )
        return predictions

    return run_concurrently(
        spark,
        score_and_evaluate,
        lambda: save_model(model, spark, folder, "value_model"),
    )[0]
