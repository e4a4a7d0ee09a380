"""Staging model for CRM contacts: cleaned, with normalized channels and parsed timestamps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip
from tallyhouse.functions.times import parse_utc_timestamp
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.tables import (
    LOAD_ORDER_COLUMN,
    get_load_order_columns,
    read_table,
)

CONTACTS_VIEW = "stg_contacts"

# Lowercase CRM traffic source code -> channel name used in reports.
CHANNELS = {
    "organic_search": "organic_search",
    "paid_search": "paid_search",
    "social": "social_media",
    "email_marketing": "email",
    "direct_traffic": "direct",
    "referrals": "referral",
}
OTHER_CHANNEL = "other"

# The lifecycle stages that make up the sales funnel, in funnel order.
FUNNEL_STAGES = (
    "subscriber",
    "lead",
    "marketingqualifiedlead",
    "salesqualifiedlead",
    "opportunity",
    "customer",
)

# A change in any of these attributes starts a new version of the customer.
TRACKED_COLUMNS = ("lifecycle_stage", "lead_status", "acquisition_channel", "country")


def normalize_channel(
    code: Column | str, channels: Mapping[str, str] = CHANNELS
) -> Column:
    """Map a CRM code to its channel; unknown and null codes become ``other``.

    Most channel names are not CRM codes themselves, so apply this to raw values only.
    """
    channel_map = F.create_map(
        *(F.lit(name) for pair in channels.items() for name in pair)
    )
    return F.coalesce(channel_map[F.lower(code)], F.lit(OTHER_CHANNEL))


def clean_contacts(raw_df: DataFrame) -> DataFrame:
    """Standardize every raw row, keeping all versions."""
    return raw_df.select(
        "customer_id",
        F.lower(strip("email")).alias("email"),
        strip("first_name").alias("first_name"),
        strip("last_name").alias("last_name"),
        "phone",
        "company",
        *(
            F.lower(name).alias(name)
            for name in ("lifecycle_stage", "lead_status", "country", "city")
        ),
        normalize_channel("acquisition_channel").alias("acquisition_channel"),
        "owner_id",
        *(
            parse_utc_timestamp(F.col(name)).alias(name)
            for name in ("created_at", "updated_at")
        ),
        "_partition_date",
        *get_load_order_columns(raw_df),
    )


def get_latest_contacts(raw_df: DataFrame) -> DataFrame:
    """Return each contact's most recently updated version, breaking ties by latest load."""
    timestamped_df = raw_df.withColumn(
        "_updated_at", parse_utc_timestamp(F.col("updated_at"))
    )
    return clean_contacts(
        latest_per_key(
            timestamped_df,
            ["customer_id"],
            ["_updated_at", *get_load_order_columns(raw_df)],
        ).drop(LOAD_ORDER_COLUMN)
    )


def get_timestamped_contacts(raw_df: DataFrame) -> DataFrame:
    """Clean contacts and add ``version_at`` (``updated_at``, else ``created_at``), dropping rows with neither."""
    timestamped_df = clean_contacts(raw_df).withColumn(
        "version_at", F.coalesce("updated_at", "created_at")
    )
    return timestamped_df.filter("version_at IS NOT NULL")


def get_contact_versions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate contacts by customer and ``version_at``, keeping the latest load."""
    return latest_per_key(
        get_timestamped_contacts(raw_df),
        ["customer_id", "version_at"],
        get_load_order_columns(raw_df),
    ).drop(LOAD_ORDER_COLUMN)


def deduplicate_snapshots(raw_df: DataFrame) -> DataFrame:
    """Keep the latest raw row per customer in each full snapshot (``_partition_date``)."""
    return latest_per_key(
        raw_df, ["customer_id", "_partition_date"], get_load_order_columns(raw_df)
    )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw contacts in ``data_dir`` and return the latest cleaned version of each."""
    return get_latest_contacts(read_table(spark, data_dir, "contacts_raw"))


def stage_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw contacts, keep the latest version of each, and register the ``stg_contacts`` temp view."""
    contacts_df = read_contacts(spark, data_dir)
    contacts_df.createOrReplaceTempView(CONTACTS_VIEW)
    return contacts_df
