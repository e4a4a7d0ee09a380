"""Audit silent issues in staging and the marts: unmapped codes, unparseable timestamps, orphan keys and late data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, ratio
from tallyhouse.functions.times import parse_utc_timestamp
from tallyhouse.marts.revenue_fact import with_measures
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.running import previous_row, with_running_aggregates
from tallyhouse.sources.tables import get_load_order_columns, read_table
from tallyhouse.staging.activity import read_email_events, read_orders, read_web_events
from tallyhouse.staging.contacts import normalize_channel
from tallyhouse.staging.payments import clean_payments, read_payments


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Count the child rows and distinct keys whose non-null ``join_key`` has no match in the parent table."""
    key_counts = (
        child_df.filter(F.isnotnull(join_key))
        .groupBy(join_key)
        .agg(F.count("*").alias("uses"))
    )
    parent_keys = parent_df.select(join_key).distinct().withColumn("known", F.lit(True))
    return key_counts.join(parent_keys, join_key, "left").agg(
        zero_if_null(F.sum("uses")).alias("linked_rows"),
        zero_if_null(F.sum(F.when(F.isnull("known"), F.col("uses")))).alias(
            "orphan_rows"
        ),
        F.count_if(F.isnull("known")).alias("orphan_keys"),
    )


def find_revenue_revisions(payments_raw: DataFrame) -> DataFrame:
    """Return each payment's first load and any loads that change its status or net revenue, with ``lag_days``."""
    deduped_df = latest_per_key(
        payments_raw, ["payment_id", "_loaded_at"], get_load_order_columns(payments_raw)
    )
    versions = with_measures(clean_payments(deduped_df)).select(
        "payment_id",
        "_loaded_at",
        F.datediff("_partition_date", "payment_date").alias("lag_days"),
        F.struct("status", "net_revenue").alias("state"),
    )
    order_by = ["_loaded_at"]
    lagged_df = with_running_aggregates(
        versions,
        ["payment_id"],
        order_by,
        {"previous": previous_row(order_by, "state")},
    )
    return lagged_df.filter(
        "lag_days IS NOT NULL AND previous.state IS DISTINCT FROM state"
    ).select("payment_id", "lag_days", F.isnull("previous").alias("is_first"))


def channel_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CRM traffic source code with its mapped channel, to show which codes fall back to ``other``."""
    return (
        read_table(spark, data_dir, "contacts_raw")
        .groupBy(F.lower("acquisition_channel").alias("source_code"))
        .agg(
            F.count_distinct("customer_id").alias("contacts"),
            F.min("_partition_date").alias("first_seen_on"),
        )
        .withColumn("acquisition_channel", normalize_channel("source_code"))
    )


def unreadable_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CRM timestamp strings that staging parses to null, by column and pattern (digits masked as 9)."""
    values_df = read_table(spark, data_dir, "contacts_raw").unpivot(
        [], ["created_at", "updated_at"], "column_name", "text"
    )
    return (
        values_df.filter(
            F.isnotnull("text") & parse_utc_timestamp(F.col("text")).isNull()
        )
        .groupBy("column_name", F.regexp_replace("text", "[0-9]", "9").alias("shape"))
        .agg(F.count("*").alias("raw_rows"), F.min("text").alias("example"))
    )


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across sources by counting the orphaned staged rows for each foreign key."""
    orders = read_orders(spark, data_dir)
    foreign_keys = [
        ("payments", read_payments(spark, data_dir), "customer_id", "contacts_raw"),
        ("shop_orders", orders, "customer_id", "contacts_raw"),
        ("shop_orders", orders, "payment_id", "payments_raw"),
        ("web_events", read_web_events(spark, data_dir), "customer_id", "contacts_raw"),
        (
            "email_events",
            read_email_events(spark, data_dir),
            "campaign_id",
            "email_campaigns",
        ),
    ]
    orphan_counts = (
        count_orphans(
            child_df, read_table(spark, data_dir, parent_table), join_key
        ).selectExpr(
            f"'{source}' AS source_name",
            f"'{join_key}' AS column_name",
            f"'{parent_table}' AS parent_table",
            "*",
        )
        for source, child_df, join_key, parent_table in foreign_keys
    )
    return reduce(DataFrame.union, orphan_counts)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment arrivals and changes by days since the payment date, to size the lookback for late-arriving data.

    ``covered_share`` is the cumulative share of arrivals and changes that are at most ``lag_days`` late.
    """
    lag_counts = (
        find_revenue_revisions(read_table(spark, data_dir, "payments_raw"))
        .groupBy("lag_days")
        .agg(
            F.count_if("is_first").alias("arrivals"),
            F.count_if(~F.col("is_first")).alias("changes"),
        )
    )
    # Unpartitioned windows are safe here because the aggregation leaves only one row per lag_days value.
    event_count = F.sum(F.col("arrivals") + F.col("changes"))
    covered_share = ratio(
        event_count.over(Window.orderBy("lag_days")),
        event_count.over(Window.partitionBy()),
    )
    return lag_counts.withColumn("covered_share", covered_share)
