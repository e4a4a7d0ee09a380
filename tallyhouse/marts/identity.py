"""Identity resolution between payment service customers and CRM contacts, where ids alone are not enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import email_address
from tallyhouse.marts.revenue_fact import read_measured_payments
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table


def match_contacts(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Match each payment by customer id, falling back to a receipt email that belongs to exactly one contact."""
    known_ids = contacts.select("customer_id", F.lit(True).alias("known"))
    email_lookup = contacts.groupBy(email_address("email").alias("address")).agg(
        F.count("*").alias("holders"), F.min("customer_id").alias("holder")
    )
    payments_with_email = payments.withColumn("address", email_address("receipt_email"))
    return lookup_join(
        lookup_join(payments_with_email, known_ids, "customer_id"),
        email_lookup,
        "address",
    ).selectExpr(
        "payment_id",
        """CASE WHEN known THEN 'id' WHEN holders = 1 THEN 'email' WHEN holders > 1 THEN 'ambiguous'
                ELSE 'none' END AS match_type""",
        "CASE WHEN known THEN customer_id WHEN holders = 1 THEN holder END AS contact_id",
        "net_revenue",
    )


def resolve_identities(customer_emails: DataFrame) -> DataFrame:
    """Group the ids in ``(customer_id, email)`` rows that are transitively linked by shared email addresses.

    Each id is linked only to the minimum id for its address, so an address shared by n ids produces n edges.
    """
    pairs = customer_emails.filter("customer_id IS NOT NULL").select(
        "customer_id", email_address("email").alias("address")
    )
    pairs = materialize(pairs.distinct())
    valid_pairs = pairs.filter("address IS NOT NULL")
    email_stats = valid_pairs.groupBy("address").agg(
        F.min("customer_id").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        valid_pairs, email_stats.filter("holders > 1"), "address", how="inner"
    ).select("customer_id", "first_holder")

    components = connected_components(edges).toDF("customer_id", "identity_id")
    component_sizes = components.groupBy("identity_id").agg(
        (F.count("*") + 1).alias("identity_size")
    )
    identities = (
        pairs.select("customer_id").distinct().join(components, "customer_id", "left")
    )
    identities = identities.withColumn(
        "identity_id", F.coalesce("identity_id", "customer_id")
    )
    return lookup_join(identities, component_sizes, "identity_id").selectExpr(
        "customer_id", "identity_id", "coalesce(identity_size, 1) AS identity_size"
    )


def payment_contact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each payment to a CRM contact by id or receipt email, and show which revenue remains unattributed."""
    return match_contacts(
        read_measured_payments(spark, data_dir), read_contacts(spark, data_dir)
    )


def customer_identity_resolution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resolve payment and CRM ids to one identity per person, using the full email history of each id."""
    crm_emails = read_table(spark, data_dir, "contacts_raw").select(
        "customer_id", "email"
    )
    receipt_emails = read_table(spark, data_dir, "payments_raw").select(
        "customer_id", "receipt_email"
    )
    table = Table(
        spark, resolve_output_folder(spark, output_dir), "customer_identities"
    )
    return table.replace(resolve_identities(crm_emails.union(receipt_emails)))
