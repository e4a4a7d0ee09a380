"""The revenue fact table: one row per payment, with its revenue measures and its customer's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.times import to_utc_date
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import running_max, with_running_aggregates
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import get_contact_versions, read_contacts
from tallyhouse.staging.payments import read_payments
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

CONTACT_ATTRIBUTES = ("email", "acquisition_channel", "country", "lifecycle_stage")
PAYMENT_VALUES = (
    "currency",
    "status",
    "is_paid",
    "is_refunded",
    "amount",
    "amount_refunded",
)
FACT_COLUMNS = (
    "revenue_key",
    "payment_id",
    "customer_id",
    *CONTACT_ATTRIBUTES,
    "payment_date",
    *PAYMENT_VALUES,
    "net_revenue",
    "mrr_contribution",
    "created_at",
    "_partition_date",
)


def with_measures(payments: DataFrame) -> DataFrame:
    """Add ``payment_date``, ``net_revenue`` and ``mrr_contribution`` to staged payments.

    Net revenue is the amount minus refunds, regardless of status. Recurring revenue is approximated by the
    successful charges that were not fully refunded; a partial refund does not reduce it.
    """
    return payments.withColumns(
        {
            "payment_date": to_utc_date("created_at"),
            "net_revenue": F.expr("amount - amount_refunded").cast(AMOUNT_TYPE),
            "mrr_contribution": F.expr(
                "if(status = 'succeeded' AND NOT is_refunded, amount, 0)"
            ).cast(AMOUNT_TYPE),
        }
    )


def with_contact(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join contact attributes to each payment. They are null for guests and for customers missing from the CRM."""
    return lookup_join(
        payments, contacts.select("customer_id", *CONTACT_ATTRIBUTES), "customer_id"
    )


def revenue_fact(
    payments: DataFrame, contacts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Derive fact rows from staged payments and contacts."""
    fact_rows = with_contact(with_measures(payments), contacts).withColumn(
        "revenue_key", surrogate_key("payment_id")
    )
    return fact_rows.select(*FACT_COLUMNS, *extra_columns)


def fact_table(spark: SparkSession, folder: str) -> Table:
    """Return the revenue fact table. Reports filter it by date first, then by currency and status."""
    summary = {
        "rows": "count(*)",
        "net_revenue": "sum(net_revenue)",
        "loaded_through": "max(_partition_date)",
    }
    return Table(
        spark,
        folder,
        "revenue_fact",
        "payment_date",
        ("currency", "status"),
        ("revenue_key",),
        summary,
    )


def read_measured_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged payments with their measures, for reports that need no contact attributes."""
    return with_measures(read_payments(spark, data_dir))


def succeeded(payments: DataFrame) -> DataFrame:
    """Filter to successful payments."""
    return payments.filter("status = 'succeeded'")


def dated_revenue(payments: DataFrame) -> DataFrame:
    """Filter to successful payments with a non-null ``payment_date``."""
    return succeeded(payments).filter("payment_date IS NOT NULL")


def attributes_when_paying(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each payment to its customer's latest contact version at or before the payment time."""
    payment_events = payments.select(
        "payment_id", "customer_id", F.col("created_at").alias("at"), "net_revenue"
    )
    version = F.struct(
        "version_at", "lifecycle_stage", "acquisition_channel", "country"
    ).alias("version")
    version_events = versions.select(
        "customer_id", F.col("version_at").alias("at"), version
    )
    has_join_keys = F.expr("customer_id IS NOT NULL AND at IS NOT NULL")
    timeline = payment_events.filter(has_join_keys).unionByName(
        version_events, allowMissingColumns=True
    )
    # Versions have a null payment_id and nulls sort first, so they precede payments with the same timestamp.
    forward_filled = with_running_aggregates(
        timeline,
        ["customer_id"],
        ["at", "payment_id"],
        {"version": running_max(F.col("version"))},
    )
    matched = forward_filled.filter("payment_id IS NOT NULL").select(
        *payment_events.columns, "version.*"
    )
    return matched.unionByName(
        payment_events.filter(~has_join_keys), allowMissingColumns=True
    ).withColumnRenamed("at", "paid_at")


def revenue_fact_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the revenue fact table, overwriting any existing data."""
    fact_rows = revenue_fact(
        read_payments(spark, data_dir), read_contacts(spark, data_dir)
    )
    return fact_table(spark, resolve_output_folder(spark, output_dir)).replace(
        fact_rows
    )


def revenue_fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its customer's stage, channel and country as of the payment time."""
    versions = get_contact_versions(read_table(spark, data_dir, "contacts_raw"))
    return attributes_when_paying(read_measured_payments(spark, data_dir), versions)
