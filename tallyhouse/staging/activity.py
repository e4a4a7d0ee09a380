"""Staging models for shop, web, email, ad and billing data: the latest record per ID, with case-normalized codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import email_address
from tallyhouse.functions.times import to_utc_date
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.tables import (
    LOAD_ORDER_COLUMN,
    get_load_order_columns,
    read_table,
)

ORDERS_VIEW = "stg_orders"


def _read_latest_records(
    spark: SparkSession, data_dir: str, table: str, key: str, end_date: date | None
) -> DataFrame:
    raw_df = read_table(spark, data_dir, table, end_date)
    return latest_per_key(raw_df, [key], get_load_order_columns(raw_df)).drop(
        LOAD_ORDER_COLUMN
    )


def read_orders(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Read the latest record for each shop order and add its ``order_date``."""
    return _read_latest_records(
        spark, data_dir, "shop_orders_raw", "order_id", end_date
    ).withColumns(
        {
            "currency": F.upper("currency"),
            "order_status": F.lower("order_status"),
            "order_date": to_utc_date("created_at"),
        }
    )


def read_web_events(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Read the latest record for each web event. Event order is defined by ``event_at``, then ``event_id``."""
    return _read_latest_records(
        spark, data_dir, "web_events_raw", "event_id", end_date
    ).withColumn("channel", F.lower("channel"))


def read_email_events(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Read the latest record for each marketing email activity and add the recipient's normalized ``address``."""
    return _read_latest_records(
        spark, data_dir, "email_events_raw", "activity_id", end_date
    ).withColumns({"activity": F.lower("activity"), "address": email_address("email")})


def read_ad_spend(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Read the spend for each ad and day, keeping the latest restatement."""
    return _read_latest_records(
        spark, data_dir, "ad_spend_raw", "spend_id", end_date
    ).withColumn("channel", F.lower("channel"))


def read_subscriptions(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Read the latest record for each subscription. Its active period is ``[started_at, ended_at)``."""
    return _read_latest_records(
        spark, data_dir, "subscriptions_raw", "subscription_id", end_date
    ).withColumns(
        {
            "plan": F.lower("plan"),
            "currency": F.upper("currency"),
            "billing_interval": F.lower("billing_interval"),
        }
    )
