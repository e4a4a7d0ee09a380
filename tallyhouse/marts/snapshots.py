"""History and change feed derived from the CRM's full snapshots, effective-dated by snapshot date.

Unlike update timestamps, snapshots also capture deletes. After deduplication a customer has at most one row per
snapshot date, so each customer's window partition is bounded by the number of snapshot dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.sources.declarations import CONTACT_PROPERTIES
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import (
    TRACKED_COLUMNS,
    clean_contacts,
    deduplicate_snapshots,
)
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import StagedChange, Table, commit


def get_snapshot_dates(contacts_raw: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        snapshot_date
        for (snapshot_date,) in contacts_raw.select("_partition_date")
        .distinct()
        .collect()
    )


def diff_snapshots(
    snapshots: DataFrame, dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Compare consecutive snapshots and return ``(snapshot_date, customer_id, old, new)`` for each change.

    ``snapshots`` has one row per customer and ``_partition_date``, and ``dates`` lists those dates in order. ``old``
    and ``new`` are structs of ``columns``; ``old`` is null for an insert and ``new`` for a delete.
    """
    snapshot_date = F.col("_partition_date")
    state = F.struct(*columns)
    window = Window.partitionBy("customer_id").orderBy(snapshot_date)
    compared = snapshots.withColumn(
        "_next_date", _next_snapshot_date(snapshot_date, dates)
    ).select(
        "customer_id",
        snapshot_date,
        "_next_date",
        F.when(
            F.lag("_next_date").over(window) == snapshot_date, F.lag(state).over(window)
        ).alias("_old"),
        state.alias("_new"),
        F.lead(snapshot_date)
        .over(window)
        .eqNullSafe(F.col("_next_date"))
        .alias("_stays"),
    )
    upsert_sql = "_partition_date, _old, _new"
    delete_sql = "if(_stays, NULL, _next_date), _new, NULL"
    events = compared.selectExpr(
        "customer_id",
        f"stack(2, {upsert_sql}, {delete_sql}) AS (snapshot_date, old, new)",
    )
    return events.filter("snapshot_date IS NOT NULL AND old IS DISTINCT FROM new")


def _next_snapshot_date(snapshot_date: Column, dates: Sequence[date]) -> Column:
    date_array = F.lit(list(dates)).cast("array<date>")
    return F.get(date_array, F.array_position(date_array, snapshot_date).cast("int"))


def merge_snapshots(history: Table, contacts_raw: DataFrame) -> None:
    """Merge the snapshots after the history table's high-water mark into it; older snapshots are not read.

    A row is closed when its customer changes or is deleted. A customer who reappears gets a new row.
    """
    commit(stage_snapshots(history, contacts_raw))


def stage_snapshots(history: Table, contacts_raw: DataFrame) -> StagedChange | None:
    """Stage the changes for :func:`merge_snapshots` without committing them."""
    history.finish_change()
    watermark = max(
        map(date.fromisoformat, history.figures("changed_on")), default=None
    )
    if watermark:
        contacts_raw = contacts_raw.filter(F.col("_partition_date") > watermark)
    dates = get_snapshot_dates(contacts_raw)
    snapshots = clean_contacts(deduplicate_snapshots(contacts_raw)).select(
        "customer_id", "_partition_date", *TRACKED_COLUMNS
    )
    if not watermark:
        return history.stage(
            _build_validity_intervals(diff_snapshots(snapshots, dates, TRACKED_COLUMNS))
        )
    if dates:
        # Reconstruct the last merged snapshot from the open rows.
        open_rows = history.read().filter("valid_to IS NULL")
        last_snapshot = open_rows.select(
            "customer_id", F.lit(watermark).alias("_partition_date"), *TRACKED_COLUMNS
        )
        changes = diff_snapshots(
            snapshots.unionByName(last_snapshot), [watermark, *dates], TRACKED_COLUMNS
        )
        new_changes = changes.filter(F.col("snapshot_date") > watermark).select(
            "customer_id", "snapshot_date", "new"
        )
        events = new_changes.union(
            open_rows.select("customer_id", "valid_from", F.struct(*TRACKED_COLUMNS))
        )
        return history.stage(_build_validity_intervals(events), [None, *dates])
    return None


def _build_validity_intervals(events: DataFrame) -> DataFrame:
    """Convert each customer's change events into validity intervals. A null state marks a delete."""
    window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    intervals = events.withColumns(
        {
            "valid_to": F.lead("snapshot_date").over(window),
            "next": F.lead("new").over(window),
        }
    )
    return intervals.filter("new IS NOT NULL").selectExpr(
        "customer_id",
        "new.*",
        "snapshot_date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "CASE WHEN next IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'deleted' END AS end_reason",
    )


def snapshot_history_table(spark: SparkSession, folder: str) -> Table:
    """Return the snapshot history table, partitioned by ``valid_to`` so that closed rows are never rewritten."""
    last_change_sql = "max(greatest(valid_from, valid_to))"
    summary = {
        "rows": "count(*)",
        "closed_rows": "count(valid_to)",
        "changed_on": last_change_sql,
    }
    return Table(
        spark,
        folder,
        "customer_snapshot_history",
        partition_by="valid_to",
        summary=summary,
    )


def customer_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_runs: Sequence[date] = periods.DIMENSION_REFRESH_DATES,
) -> DataFrame:
    """Merge full CRM snapshots into an SCD Type 2 history table, closing rows on change or deletion.

    First runs a catch-up merge for each date in ``earlier_runs``, using the snapshots taken up to that date.
    """
    history = snapshot_history_table(spark, resolve_output_folder(spark, output_dir))
    raw = read_table(spark, data_dir, "contacts_raw")
    for run_filter in [
        *(F.col("_partition_date") <= run_date for run_date in earlier_runs),
        F.lit(True),
    ]:
        merge_snapshots(history, raw.filter(run_filter))
    return history.read()


def contact_snapshot_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a change feed of inserted, updated and deleted contacts from the CRM's full snapshots.

    Raw values are compared exactly. The persisted feed, ``contact_changes``, also includes each contact's new values.
    """
    raw = read_table(spark, data_dir, "contacts_raw")
    columns = list(CONTACT_PROPERTIES)
    changed_columns_sql = ", ".join(
        f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
        for name in columns
    )
    change_feed = diff_snapshots(
        deduplicate_snapshots(raw), get_snapshot_dates(raw), columns
    ).selectExpr(
        "snapshot_date",
        "customer_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        f"if(old IS NULL OR new IS NULL, array(), array_compact(array({changed_columns_sql}))) AS changed_columns",
        "new.*",
    )
    table = Table(
        spark,
        resolve_output_folder(spark, output_dir),
        "contact_changes",
        partition_by="snapshot_date",
    )
    return table.replace(change_feed).drop(*columns)
