"""Data tests for the marts. Each returns the failing rows, so an empty result means the test passes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import total
from tallyhouse.marts.revenue_fact import read_measured_payments


def negative_mrr_payments(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a negative MRR contribution."""
    return fact.filter("mrr_contribution < 0").select(
        "payment_id", "mrr_contribution", "amount", "amount_refunded"
    )


def negative_mrr_customers(fact: DataFrame) -> DataFrame:
    """Return the customers with negative total MRR. Guest payments are grouped as one customer."""
    return (
        fact.groupBy("customer_id")
        .agg(total("mrr_contribution").alias("total_mrr"))
        .filter("total_mrr < 0")
    )


def assert_mrr_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue fact rows with negative MRR. The test passes if the result is empty."""
    return negative_mrr_payments(read_measured_payments(spark, data_dir))


def assert_customer_mrr_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with negative total MRR. The test passes if the result is empty."""
    return negative_mrr_customers(read_measured_payments(spark, data_dir))
