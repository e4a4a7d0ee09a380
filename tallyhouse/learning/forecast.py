"""Daily net revenue forecasting with a linear trend and day-of-week seasonality.

The least-squares fit has a closed form: the slope is the pooled within-weekday covariance of day and revenue divided
by the pooled variance of the day. This allows all currencies to be fitted at once using only aggregations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import total
from tallyhouse.marts.revenue_fact import read_measured_payments, succeeded

_DAYS_PER_WEEK = 7


def forecast(
    payments: DataFrame, start: date, end: date, horizon_days: int
) -> DataFrame:
    """Forecast daily net revenue per currency, fitting on ``start`` through ``end`` with missing days filled with 0."""
    history_days = (end - start).days + 1
    if history_days <= _DAYS_PER_WEEK:
        raise ValueError(
            "a trend with weekday levels needs more than a week of history"
        )
    daily_revenue = (
        succeeded(payments)
        .filter(F.isnotnull("currency") & F.col("payment_date").between(start, end))
        .groupBy("currency", F.datediff("payment_date", F.lit(start)).alias("day"))
        .agg(total("net_revenue").cast("double").alias("net"))
    )
    # Each currency's map has at most one entry per day. Future days stay null, so they do not affect the fit.
    series = (
        daily_revenue.groupBy("currency")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "net"))).alias("net"))
        .withColumn(
            "day",
            F.explode(F.sequence(F.lit(0), F.lit(history_days + horizon_days - 1))),
        )
    )
    is_historical = F.col("day") < history_days
    series = series.withColumn(
        "net", F.when(is_historical, F.coalesce(F.col("net")[F.col("day")], F.lit(0.0)))
    )

    weekday_window = Window.partitionBy("currency", F.col("day") % _DAYS_PER_WEEK)
    currency_window = Window.partitionBy("currency")
    mean_day = F.avg(F.when(is_historical, F.col("day"))).over(weekday_window)
    centred = series.withColumns(
        {"level": F.avg("net").over(weekday_window), "offset": F.col("day") - mean_day}
    )
    slope = F.regr_slope(F.col("net") - F.col("level"), "offset").over(currency_window)
    fitted = centred.withColumn(
        "forecast_net", F.col("level") + slope * F.col("offset")
    )
    rmse = F.sqrt(
        F.avg((F.col("net") - F.col("forecast_net")) ** 2).over(currency_window)
    )
    return (
        fitted.withColumn("fit_rmse", rmse)
        .filter(~is_historical)
        .select(
            "currency",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            "forecast_net",
            "fit_rmse",
        )
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = periods.REPORTING_START,
    end: date = periods.AS_OF,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast the next 30 days of net revenue per currency from its trend and day-of-week seasonality."""
    return forecast(read_measured_payments(spark, data_dir), start, end, horizon_days)
