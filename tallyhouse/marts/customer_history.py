"""The SCD Type 2 customer history, effective-dated by the CRM's update timestamps.

Each change of stage, lead status, channel or country closes one row and opens the next. A row is valid in
``[valid_from, valid_to)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.times import truncate_to_month, to_utc_date, utc_now
from tallyhouse.marts.customer_dimension import DIMENSION_COLUMNS, DIMENSION_KEY
from tallyhouse.operators.lookup import lookup_join, filter_by_keys
from tallyhouse.operators.timeline import collapse_runs
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import TRACKED_COLUMNS, get_contact_versions
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table, commit

INTERVAL_COLUMNS = (
    "customer_id",
    *TRACKED_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
)


def build_state_intervals(versions: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive versions with the same tracked state. Other columns come from the last one."""
    intervals = collapse_runs(versions, ["customer_id"], "version_at", TRACKED_COLUMNS)
    return intervals.withColumn("is_current", F.isnull("valid_to"))


def customer_history(versions: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Build the full history with surrogate keys. The key includes ``valid_from`` because a state can recur."""
    return (
        build_state_intervals(versions)
        .withColumns(
            {
                "attributes_hash": surrogate_key(*TRACKED_COLUMNS),
                "refreshed_at": F.lit(refreshed_at),
            }
        )
        .withColumn(
            DIMENSION_KEY,
            surrogate_key(
                "customer_id", "attributes_hash", F.unix_micros("valid_from")
            ),
        )
        .select(*DIMENSION_COLUMNS)
    )


def intervals_table(
    spark: SparkSession, folder: str, name: str = "customer_intervals"
) -> Table:
    """Return a history table partitioned by the month each row was closed. Open rows are in the null partition."""
    return Table(spark, folder, name, partition_by="closed_month")


def with_closed_month(intervals: DataFrame) -> DataFrame:
    """Add the ``closed_month`` partition column used by :func:`intervals_table`."""
    return intervals.withColumn(
        "closed_month", truncate_to_month(to_utc_date("valid_to"))
    )


def close_deleted_customers(history: Table, snapshot: DataFrame | None) -> None:
    """Close the open row of every customer missing from a full ``snapshot``, as of the snapshot's load time.

    An empty snapshot, or ``None`` when the source failed, is not evidence of deletions and is a no-op.
    Previously closed rows are neither read nor written.
    """
    snapshot_micros = (
        None
        if snapshot is None
        else snapshot.agg(F.unix_micros(F.min("_loaded_at"))).first()[0]
    )
    if snapshot_micros is None:
        return
    snapshot_ids = (
        snapshot.select("customer_id").distinct().withColumn("_present", F.lit(True))
    )
    is_deleted = F.isnull("_present")
    closed_at = F.greatest("valid_from", F.timestamp_micros(F.lit(snapshot_micros)))
    history.finish_change()
    open_rows = lookup_join(
        history.read().filter("closed_month IS NULL"), snapshot_ids, "customer_id"
    )
    updated = open_rows.withColumns(
        {
            "valid_to": F.when(is_deleted, closed_at),
            "is_current": ~is_deleted,
            "is_deleted": is_deleted,
        }
    )
    commit(history.stage(with_closed_month(updated.drop("_present")), [None]))


def customer_history_scd2(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer history from all contact versions and write it with its refresh timestamp."""
    history = customer_history(
        get_contact_versions(read_table(spark, data_dir, "contacts_raw")), utc_now()
    )
    return (
        Table(spark, resolve_output_folder(spark, output_dir), "customer_history")
        .replace(history)
        .drop("refreshed_at")
    )


def invalidate_hard_deletes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Close the open history row of every customer missing from the latest CRM snapshot.

    First rebuilds and merges the intervals of the customers loaded since the history table was last updated.
    """
    raw = read_table(spark, data_dir, "contacts_raw")
    table = intervals_table(spark, resolve_output_folder(spark, output_dir))
    max_date, max_load_micros = raw.agg(
        F.max("_partition_date"), F.unix_micros(F.max("_loaded_at"))
    ).first()
    if batch_table := table.for_batch(max_load_micros or 0):
        new_loads = raw.filter(
            F.col("_loaded_at") > F.timestamp_micros(F.lit(table.last_batch_id or 0))
        )
        versions = get_contact_versions(
            filter_by_keys(raw, new_loads, "customer_id") if table.exists() else raw
        )
        intervals = build_state_intervals(versions).select(
            *INTERVAL_COLUMNS, F.lit(False).alias("is_deleted")
        )
        batch_table.merge(
            with_closed_month(intervals), "customer_id", skip_unchanged=True
        )
    close_deleted_customers(table, raw.filter(F.col("_partition_date") == max_date))
    return table.read().drop("closed_month")
