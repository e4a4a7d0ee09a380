"""The single view of a customer across CRM, payments, shop and web."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.marts.revenue_fact import read_measured_payments
from tallyhouse.staging.activity import read_orders, read_web_events
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table


def customer_activity(
    contacts: DataFrame, payments: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row of metrics per contact. Sources are pre-aggregated by customer, so every join is one-to-one."""
    is_success = F.col("status") == "succeeded"
    payment_metrics = payments.groupBy("customer_id").agg(
        F.count_if(is_success).alias("payment_count"),
        total("net_revenue", is_success).alias("lifetime_value"),
        F.max(F.when(is_success, F.col("payment_date"))).alias("last_payment_date"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    )
    order_metrics = orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))
    web_metrics = events.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("session_count"),
        F.max("event_at").alias("last_seen_at"),
    )
    customers = contacts
    for metrics in (payment_metrics, order_metrics, web_metrics):
        customers = customers.join(metrics, "customer_id", "left")
    zero_fill_columns = (
        "payment_count",
        "lifetime_value",
        "failed_count",
        "order_count",
        "session_count",
    )
    return customers.withColumns(
        {name: zero_if_null(name) for name in zero_fill_columns}
    ).select(
        "customer_id",
        "acquisition_channel",
        "lifecycle_stage",
        *(
            name
            for metrics in (payment_metrics, order_metrics, web_metrics)
            for name in metrics.columns[1:]
        ),
    )


def customer_activity_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the customer activity mart used by customer reports, overwriting the existing table."""
    mart = customer_activity(
        read_contacts(spark, data_dir),
        read_measured_payments(spark, data_dir),
        read_orders(spark, data_dir),
        read_web_events(spark, data_dir),
    )
    return Table(
        spark, resolve_output_folder(spark, output_dir), "customer_activity"
    ).replace(mart)
