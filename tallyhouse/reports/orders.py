"""Shop order reports: daily counts and order-to-payment reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE, total
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.staging.activity import ORDERS_VIEW, read_orders
from tallyhouse.staging.payments import read_payments


def count_orders(orders: DataFrame) -> DataFrame:
    """Count orders and customers per date and currency, and sum order value with and without cancelled orders."""
    is_cancelled = F.col("order_status").eqNullSafe("cancelled")
    return orders.groupBy("order_date", "currency").agg(
        F.count("*").alias("order_count"),
        F.count_if(is_cancelled).alias("cancelled_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("total_price").alias("total_price"),
        total("total_price", ~is_cancelled).alias("kept_price"),
    )


def reconcile_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order with its charge and report the first failed check."""
    charges = payments.selectExpr(
        "payment_id",
        "true AS charged",
        "status",
        "is_refunded",
        "amount",
        "currency AS charge_currency",
    )
    orders_per_payment = (
        orders.filter("payment_id IS NOT NULL")
        .groupBy("payment_id")
        .agg(F.count("*").alias("claims"))
    )
    return lookup_join(
        orders, orders_per_payment.join(charges, "payment_id", "left"), "payment_id"
    ).selectExpr(
        "order_id",
        "payment_id",
        """CASE WHEN payment_id IS NULL THEN 'no_payment'
                WHEN charged IS NULL THEN 'unknown_payment'
                WHEN status IS DISTINCT FROM 'succeeded' THEN 'not_succeeded'
                WHEN order_status = 'cancelled' AND is_refunded IS NOT TRUE THEN 'cancelled_not_refunded'
                WHEN (currency = charge_currency) IS NOT TRUE THEN 'currency_mismatch'
                WHEN (total_price = amount) IS NOT TRUE THEN 'amount_mismatch'
                ELSE 'matched' END AS outcome""",
        f"CAST(total_price - amount AS {AMOUNT_TYPE}) AS difference",
        "(claims > 1) IS TRUE AS shared_payment",
    )


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register shop orders as the temp view ``stg_orders`` and return daily order counts and totals."""
    orders = read_orders(spark, data_dir)
    orders.createOrReplaceTempView(ORDERS_VIEW)
    return count_orders(orders)


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shop orders with their charges and classify any mismatches."""
    return reconcile_orders(
        read_orders(spark, data_dir), read_payments(spark, data_dir)
    )
