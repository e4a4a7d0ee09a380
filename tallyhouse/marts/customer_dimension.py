"""The customer dimension: one row per customer and tracked state captured by a refresh.

Rows are upserted by state and never closed, so a recurring state overwrites its earlier row. For true validity
intervals see :mod:`tallyhouse.marts.customer_history`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.times import utc_now
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.tables import LOAD_METADATA_COLUMNS, read_table
from tallyhouse.staging.contacts import TRACKED_COLUMNS, get_latest_contacts
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

DIMENSION_KEY = "customer_surrogate_key"
DIMENSION_COLUMNS = (
    DIMENSION_KEY,
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "company",
    *TRACKED_COLUMNS,
    "city",
    "owner_id",
    "attributes_hash",
    "created_at",
    "valid_from",
    "valid_to",
    "is_current",
    "refreshed_at",
)


def build_customer_states(contacts: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Derive dimension rows from staged contacts."""
    return (
        contacts.withColumn("attributes_hash", surrogate_key(*TRACKED_COLUMNS))
        .withColumns(
            {
                DIMENSION_KEY: surrogate_key("customer_id", "attributes_hash"),
                "valid_from": F.col("updated_at"),
                "valid_to": F.lit(None).cast("timestamp"),
                "is_current": F.lit(True),
                "refreshed_at": F.lit(refreshed_at),
            }
        )
        .select(*DIMENSION_COLUMNS, *LOAD_METADATA_COLUMNS)
    )


def dimension_table(spark: SparkSession, folder: str) -> Table:
    """Return the customer dimension table."""
    return Table(
        spark,
        folder,
        "customer_dimension",
        summary={"customers": "count(DISTINCT customer_id)"},
    )


def get_latest_states(dimension: DataFrame) -> DataFrame:
    """Return the latest row per customer. Counting all rows would count a customer once per recorded state."""
    return latest_per_key(
        dimension, ["customer_id"], ["valid_from", "_loaded_at", "_partition_date"]
    )


def get_current_contacts(table: Table, new_loads: DataFrame) -> DataFrame:
    """Return the latest version of each contact across the unprocessed raw rows and the existing dimension.

    Every CRM load is a full snapshot, so staging all of them would get more expensive with each run.
    """
    staged = get_latest_contacts(new_loads).drop("phone")
    if not table.exists():
        return staged
    versions = staged.withColumnRenamed("updated_at", "valid_from")
    latest = get_latest_states(versions.union(table.read().select(*versions.columns)))
    return latest.withColumnRenamed("valid_from", "updated_at")


def refresh_dimension(table: Table, contacts_raw: DataFrame) -> None:
    """Upsert each contact's latest state into the dimension. Idempotent except for ``refreshed_at``."""
    table.finish_change()
    contacts = get_current_contacts(table, _unseen(table, contacts_raw))
    table.merge(build_customer_states(contacts, utc_now()), DIMENSION_KEY)


def _unseen(table: Table, contacts_raw: DataFrame) -> DataFrame:
    """Return the snapshots after the dimension's high-water mark, plus any later reloads of older snapshots."""
    max_date, max_loaded_at = (
        table.read().agg(*map(F.max, LOAD_METADATA_COLUMNS)).first()
        if table.exists()
        else (None, None)
    )
    if max_date is None:
        return contacts_raw
    is_new_date = F.col("_partition_date") > max_date
    is_new_load = F.col("_loaded_at") > max_loaded_at.astimezone(UTC)
    # Use a union because a single OR predicate would prevent both partition pruning and file skipping.
    return contacts_raw.filter(is_new_date).union(
        contacts_raw.filter(~is_new_date & is_new_load)
    )


def customer_states_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_runs: Sequence[date] = periods.DIMENSION_REFRESH_DATES,
) -> DataFrame:
    """Upsert the current customer states into the dimension table.

    First runs a catch-up refresh for each date in ``earlier_runs`` not yet applied to the table, using the
    snapshots taken up to that date.
    """
    table = dimension_table(spark, resolve_output_folder(spark, output_dir))
    raw = read_table(spark, data_dir, "contacts_raw")
    for run_date in sorted(earlier_runs):
        if batch_table := table.for_batch(run_date.toordinal()):
            refresh_dimension(
                batch_table, raw.filter(F.col("_partition_date") <= run_date)
            )
    refresh_dimension(table, raw)
    return table.read().drop("refreshed_at", *LOAD_METADATA_COLUMNS)
