"""Staging model for payments: one typed row per charge, taken from its latest load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.tables import get_load_order_columns, read_table

PAYMENTS_VIEW = "stg_payments"


def clean_payments(raw_df: DataFrame) -> DataFrame:
    """Cast and standardize every raw row. Invalid values are kept so that the contract checks can detect them."""
    return raw_df.selectExpr(
        "payment_id",
        "customer_id",
        f"CAST(amount AS {AMOUNT_TYPE}) AS amount",
        f"CAST(amount_refunded AS {AMOUNT_TYPE}) AS amount_refunded",
        "upper(currency) AS currency",
        "lower(status) AS status",
        "CAST(paid AS boolean) AS is_paid",
        "CAST(refunded AS boolean) AS is_refunded",
        "description",
        "receipt_email",
        "failure_code",
        "failure_message",
        "timestamp_seconds(CAST(created_at AS bigint)) AS created_at",
        "_partition_date",
        "_loaded_at",
    )


def get_latest_payments(raw_df: DataFrame) -> DataFrame:
    """Return the latest cleaned record per payment. Later loads include settlements, refunds and corrections."""
    return clean_payments(
        latest_per_key(raw_df, ["payment_id"], get_load_order_columns(raw_df))
    )


def get_recent_payments(raw_df: DataFrame, predicate: Column) -> DataFrame:
    """Return the staged payments matching ``predicate``, a filter on raw columns that only recent loads satisfy.

    Spark cannot push the filter below the deduplication. However, a row can only be superseded by a later load, so
    files loaded before the earliest matching row are skipped using Parquet statistics.
    """
    min_loaded_at = raw_df.filter(predicate).agg(F.min("_loaded_at")).scalar()
    recent_df = raw_df.filter(F.col("_loaded_at") >= min_loaded_at)
    return clean_payments(
        latest_per_key(
            recent_df, ["payment_id"], get_load_order_columns(raw_df)
        ).filter(predicate)
    )


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payments in ``data_dir`` and return the latest cleaned record for each."""
    return get_latest_payments(read_table(spark, data_dir, "payments_raw"))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw charges, keep the latest load of each, and register the ``stg_payments`` temp view."""
    payments_df = read_payments(spark, data_dir)
    payments_df.createOrReplaceTempView(PAYMENTS_VIEW)
    return payments_df
