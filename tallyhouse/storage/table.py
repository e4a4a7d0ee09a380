"""Crash-safe overwrites and upserts for plain Parquet tables.

Parquet has no MERGE, and overwriting several partitions is not atomic. Each change is therefore written once, in its
final layout, to a staging folder, committed with an entry in the table's commit log, and only then renamed into place.
A failure before the commit leaves the table untouched; after the commit, the next run completes the renames.
Replaced files are archived in the commit log's ``replaced`` folder. A table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.latest import latest_per_mostly_unique_key
from tallyhouse.operators.lookup import filter_by_keys
from tallyhouse.session import run_concurrently, create_small_df, get_table_codec
from tallyhouse.storage.files import ManagedFolder
from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.schema_changes import conform_to_schema, diff_schemas
from tallyhouse.storage.scratch import spooled

log = logging.getLogger(__name__)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Cap broadcasts by row count: Spark estimates merge key size from the compressed files, which is far too low.
_MAX_BROADCAST_KEYS = 1 << 15


@dataclasses.dataclass(frozen=True)
class Table:
    """The Parquet table ``name`` in ``folder``, optionally partitioned by a date column and sorted within partitions.

    Attributes:
        indexed_by: Key columns for an index from key hash to partition date, so that a merge on these keys reads
            only the affected partitions.
        summary: Named SQL aggregates recorded as statistics for each partition written; see :meth:`figures`.
    """

    spark: SparkSession
    folder: str
    name: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    indexed_by: Sequence[str] = ()
    summary: Mapping[str, str] = dataclasses.field(default_factory=dict)
    batch_id: int | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @cached_property
    def journal(self) -> CommitLog:
        return CommitLog(self.spark, self.folder, self.name)

    @property
    def last_batch_id(self) -> int | None:
        return self._note().get("batch_id")

    def for_batch(self, batch_id: int) -> Table | None:
        """Return this table bound to ``batch_id``, or ``None`` if that batch or a later one is already committed.

        The batch ID is committed together with the change, which makes even additive updates exactly-once.
        """
        last_batch_id = self.finish_change().get("batch_id")
        return (
            None
            if last_batch_id is not None and last_batch_id >= batch_id
            else dataclasses.replace(self, batch_id=batch_id)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return "schema" in self._note()

    def read(self, if_missing: str | None = None) -> DataFrame:
        """Read the table as of its latest commit, even if that commit's renames were interrupted.

        If the table does not exist and ``if_missing`` is given, return an empty DataFrame with that schema.
        """
        entry = self._note()
        if "schema" in entry:
            return self.read_as_of(entry)
        if if_missing is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return create_small_df(self.spark, [], if_missing)

    def read_as_of(self, entry: dict) -> DataFrame:
        """Read the table's files, overlaid with any files still staged for the log ``entry``."""
        staging_path = f"{self.journal.path}/{entry.get('staged')}"
        if "staged" not in entry or not self.journal.files.exists(staging_path):
            return self._scan(self.path, entry)
        if "replaced" not in entry:
            return self._scan(staging_path, entry)
        stale_partitions = sorted(self._outdated(entry, self._partitions(staging_path)))
        return self._scan(staging_path, entry).union(
            self._scan(self.path, entry).filter(
                ~self._partition().isin(stale_partitions)
            )
        )

    def figures(self, name: str) -> list[str]:
        """Return a ``summary`` aggregate's non-null per-partition values as strings, without a scan if recorded."""
        entry = self._note()
        if "schema" not in entry:
            return []
        partition_stats = (
            entry["figures"]
            if entry.get("summary") == dict(self.summary)
            else self._summarise(self.read())
        )
        return [stats[name] for stats in partition_stats if stats[name] is not None]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        commit(self.stage(rows))
        return self.read()

    def merge(self, rows: DataFrame, *keys: str, **options) -> None:
        """Upsert ``rows``, creating the table if needed. See :meth:`stage_merge` for the options."""
        commit(self.stage_merge(rows, *keys, **options))

    def stage_merge(
        self,
        rows: DataFrame,
        *keys: str,
        newest_by: str | None = None,
        sync_schema: bool = False,
        skip_unchanged: bool = False,
    ) -> StagedChange | None:
        """Stage an upsert without modifying the table. Return ``None`` if there is nothing to change.

        ``rows`` replace all existing rows with the same non-null ``keys``, in any partition. Only partitions with
        replaced rows are rewritten; new files are appended to the others.

        Args:
            newest_by: For each key, keep the row with the greatest value in this column, even if it is the existing one.
            sync_schema: On a schema mismatch, migrate the whole table to the schema of ``rows`` instead of failing.
            skip_unchanged: Compare full rows to skip unchanged partitions. This reads more data, and is worthwhile
                when most of ``rows`` are already stored.
        """
        if "schema" not in self.finish_change():
            return self.stage(rows)
        existing_df, overwrite_dates = self.read(), None
        schema_diff = diff_schemas(existing_df.schema, rows.schema)
        if schema_diff and not sync_schema:
            raise ValueError(f"rows do not fit {self.path}: {', '.join(schema_diff)}")
        with spooled(rows) as incoming_df:
            rows = incoming_df
            if schema_diff:
                log.info(
                    "%s follows a new schema: %s", self.path, ", ".join(schema_diff)
                )
                existing_df = conform_to_schema(existing_df, rows.schema)
            elif self.partition_by:
                affected_dates = self._changing_dates(
                    existing_df, rows, keys, skip_unchanged
                )
                if not affected_dates:
                    return None
                overwrite_dates = [
                    day
                    for day, needs_rewrite in affected_dates.items()
                    if needs_rewrite
                ]
                existing_df = existing_df.filter(
                    date_partition_filter(self.partition_by, overwrite_dates)
                )
                rows = rows.filter(
                    date_partition_filter(self.partition_by, affected_dates)
                )
            if newest_by:
                merged_df = latest_per_mostly_unique_key(
                    rows.unionByName(existing_df), keys, [newest_by]
                )
            else:
                updates_df = (
                    incoming_df
                    if incoming_df.count() <= _MAX_BROADCAST_KEYS
                    else incoming_df.hint("merge")
                )
                merged_df = rows.unionByName(
                    existing_df.join(updates_df.select(*keys), list(keys), "left_anti")
                )
            return self.stage(merged_df, overwrite_dates, incoming_df)

    def stage(
        self,
        rows: DataFrame,
        overwrite_dates: Collection[date | None] | None = None,
        incoming_df: DataFrame | None = None,
    ) -> StagedChange:
        """Stage an overwrite of the whole table, or only of ``overwrite_dates``, without modifying the table.

        Rows for other dates are appended to their partitions. ``incoming_df`` holds the only rows not yet indexed.
        """
        previous_entry = self.finish_change()
        if "schema" not in previous_entry and self.journal.files.names(self.path):
            raise FileExistsError(
                f"{self.path} holds files that this library did not write"
            )
        if self.partition_by and (self.partition_by, "date") not in rows.dtypes:
            raise ValueError(
                f"{self.name} is partitioned by {self.partition_by}, which must be a date column"
            )
        staging_folder = ManagedFolder(self.spark, self.journal.path)
        batch_id = (
            previous_entry.get("batch_id") if self.batch_id is None else self.batch_id
        )
        entry = {
            "schema": rows.schema.jsonValue(),
            "batch_id": batch_id,
            "staged": staging_folder.name,
        }
        try:
            writer = self._in_final_layout(rows).write
            writer.parquet(
                staging_folder.path,
                partitionBy=self.partition_by,
                compression=get_table_codec(self.spark),
            )
            staged_df = self._scan(staging_folder.path, entry)
            if overwrite_dates is not None and "schema" in previous_entry:
                entry["replaced"] = [
                    f"{self.partition_by}={day or _NULL_PARTITION}"
                    for day in overwrite_dates
                ]
                entry["written"] = sorted(self._partitions(staging_folder.path))
            new_rows = (
                incoming_df
                if "replaced" in entry and incoming_df is not None
                else staged_df
            )
            update_index = partial(self._index, previous_entry, entry, new_rows)
            record_stats = partial(self._record, previous_entry, entry, staged_df)
            run_concurrently(
                self.spark,
                *[update_index] * bool(self.indexed_by),
                *[record_stats] * bool(self.summary),
            )
        except Exception:
            staging_folder.remove()
            raise
        return StagedChange(self, entry, staging_folder)

    def finish_change(self) -> dict:
        """Move any staged files from the latest commit into place and return the finalized log entry."""
        entry = self._note()
        if "staged" not in entry:
            return entry
        self._swap(entry)
        final_entry = {
            name: value
            for name, value in entry.items()
            if name not in ("staged", "replaced", "written")
        }
        self.journal.add(final_entry)
        self.spark.catalog.refreshByPath(self.path)
        return final_entry

    def _note(self) -> dict:
        """Return the latest committed log entry, ignoring an incomplete multi-table commit."""
        entry = self.journal.last()
        if "commit" not in entry:
            return entry
        return (
            entry["change"]
            if self.journal.files.exists(f"{self.folder}/{entry['commit']}")
            else entry["before"]
        )

    def _swap(self, entry: dict) -> None:
        """Archive replaced files and move staged ones in. Each step checks the file system, so retries are safe."""
        files = self.journal.files
        staging_path = f"{self.journal.path}/{entry['staged']}"
        archive_path = f"{self.journal.path}/replaced/{entry['staged']}"
        if "replaced" not in entry:
            if files.exists(staging_path):
                if files.exists(self.path):
                    files.make_folder(archive_path)
                    files.move(self.path, f"{archive_path}/{self.name}")
                files.move(staging_path, self.path)
            return
        staged_partitions = self._partitions(staging_path)
        existing_partitions = self._partitions(self.path)
        stale_partitions = (
            self._outdated(entry, staged_partitions) & existing_partitions
        )
        files.make_folder(archive_path)
        for partition in sorted(staged_partitions | stale_partitions):
            if partition in stale_partitions:
                files.move(f"{self.path}/{partition}", f"{archive_path}/{partition}")
            if partition in existing_partitions - stale_partitions:
                for name in files.names(f"{staging_path}/{partition}"):
                    files.move(
                        f"{staging_path}/{partition}/{name}",
                        f"{self.path}/{partition}/{name}",
                    )
            elif partition in staged_partitions:
                files.move(f"{staging_path}/{partition}", f"{self.path}/{partition}")

    @staticmethod
    def _outdated(entry: dict, staged_partitions: set[str]) -> set[str]:
        """Return the partitions that a change replaces, excluding those whose new files are already in place."""
        return set(entry["replaced"]) - (set(entry["written"]) - staged_partitions)

    def _scan(self, path: str, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _partition(self) -> Column:
        """Return an expression for each row's partition folder name."""
        partition_value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        return F.concat(F.lit(f"{self.partition_by}="), partition_value)

    def _partitions(self, path: str) -> set[str]:
        return {
            name
            for name in self.journal.files.names(path)
            if name.startswith(f"{self.partition_by}=")
        }

    def _in_final_layout(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing, avoiding small files while splitting skewed partitions across tasks."""
        rows = rows.hint("rebalance", self.partition_by) if self.partition_by else rows
        sort_cols = filter(None, [self.partition_by, *self.cluster_by])
        return rows.sortWithinPartitions(*sort_cols) if self.cluster_by else rows

    def _summarise(self, rows: DataFrame) -> list[dict]:
        partition = self._partition() if self.partition_by else F.lit("")
        agg_exprs = (
            F.expr(sql).cast("string").alias(name) for name, sql in self.summary.items()
        )
        return [
            row.asDict()
            for row in rows.groupBy(partition.alias("partition"))
            .agg(*agg_exprs)
            .collect()
        ]

    def _record(self, previous_entry: dict, entry: dict, staged_df: DataFrame) -> None:
        """Add statistics for the staged rows and the retained partitions to the log ``entry``."""
        retained_stats = []
        if "replaced" in entry:
            previous_stats = (
                previous_entry["figures"]
                if previous_entry.get("summary") == dict(self.summary)
                else self._summarise(self.read())
            )
            retained_stats = [
                stats
                for stats in previous_stats
                if stats["partition"] not in entry["replaced"]
            ]
        entry.update(
            summary=dict(self.summary),
            figures=retained_stats + self._summarise(staged_df),
        )

    def _key_dates(self, index_name: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            self.journal.path,
            index_name,
            f"_key long, {self.partition_by} date",
        )

    def _index(self, previous_entry: dict, entry: dict, rows: DataFrame) -> None:
        """Add rows to the key index, creating it if needed. Stale index rows only make merges scan extra partitions."""
        if "replaced" in entry and "index" not in previous_entry:
            rows = rows.unionByName(self.read())
        entry["index"] = (
            "replaced" in entry
            and previous_entry.get("index")
            or f"keys-{uuid.uuid4().hex}"
        )
        index_df = rows.select(
            F.xxhash64(*self.indexed_by).alias("_key"), self.partition_by
        )
        self._key_dates(entry["index"]).append(index_df)

    def _changing_dates(
        self,
        existing_df: DataFrame,
        rows: DataFrame,
        keys: Sequence[str],
        skip_unchanged: bool,
    ) -> dict[date | None, bool]:
        """Map each partition date affected by a merge to whether it contains rows to be replaced."""
        partition_col = self.partition_by
        index_name = self._note().get("index")
        if not skip_unchanged:
            rows, existing_df = (
                df.select(F.xxhash64(*keys).alias("_key"), partition_col)
                for df in (rows, existing_df)
            )
            existing_df = (
                self._key_dates(index_name).read()
                if index_name and tuple(self.indexed_by) == tuple(keys)
                else existing_df
            )
            keys = ["_key"]
        matched_df = filter_by_keys(existing_df, rows, *keys).withColumn(
            "_is_stored", F.lit(True)
        )
        combined_df = rows.withColumn("_is_stored", F.lit(False)).unionByName(
            matched_df
        )
        is_stored = F.bool_or("_is_stored")
        if not skip_unchanged:
            return dict(combined_df.groupBy(partition_col).agg(is_stored).collect())
        is_changed = (2 * F.count_if("_is_stored") != F.count("*")).alias("_differs")
        row_diff_df = combined_df.groupBy(*rows.columns).agg(
            is_stored.alias("_is_stored"), is_changed
        )
        partition_diff_df = row_diff_df.groupBy(partition_col).agg(
            is_stored, F.bool_or("_differs").alias("_differs")
        )
        return dict(partition_diff_df.filter("_differs").drop("_differs").collect())


@dataclasses.dataclass(frozen=True)
class StagedChange:
    """A table change written to a staging folder, pending :func:`commit`."""

    table: Table
    note: dict
    staged: ManagedFolder

    def read(self) -> DataFrame:
        """Read the whole table as it would be after committing this change."""
        return self.table.read_as_of(self.note)


def commit(*changes: StagedChange | None) -> None:
    """Atomically commit changes to tables in the same folder, then move the staged files into place.

    In a multi-table commit, the log entries take effect only once a shared commit marker file is written.
    """
    pending = [change for change in changes if change]
    if len({change.table.folder for change in pending}) > 1:
        raise ValueError("tables that are committed together must share a folder")
    if len(pending) == 1:
        pending[0].table.journal.add(pending[0].note)
    elif pending:
        marker = f"_journal/_commits/{uuid.uuid4().hex}"
        for change in pending:
            change.table.journal.add(
                {
                    "commit": marker,
                    "change": change.note,
                    "before": change.table.finish_change(),
                }
            )
        pending[0].staged.write_text(
            f"{pending[0].table.folder}/{marker}",
            " ".join(c.table.name for c in pending),
        )
    for change in pending:
        change.table.finish_change()
        change.staged.remove()


def discard(*changes: StagedChange | None) -> None:
    """Delete the staged files of uncommitted changes."""
    for change in filter(None, changes):
        change.staged.remove()


def _stage_all(
    spark: SparkSession, stagings: Sequence[Callable[[], StagedChange | None]]
) -> list[StagedChange]:
    changes: list[StagedChange] = []

    def stage(stage_fn: Callable[[], StagedChange | None]) -> None:
        changes.extend(filter(None, [stage_fn()]))

    try:
        run_concurrently(spark, *(partial(stage, stage_fn) for stage_fn in stagings))
    except Exception:
        discard(*changes)
        raise
    return changes


@contextmanager
def staging(
    spark: SparkSession, *stagings: Callable[[], StagedChange | None]
) -> Iterator[list[StagedChange]]:
    """Stage changes to several tables concurrently and yield them for validation. Discard them on any exception."""
    changes = _stage_all(spark, stagings)
    try:
        yield changes
    except Exception:
        discard(*changes)
        raise


def commit_together(
    spark: SparkSession, *stagings: Callable[[], StagedChange | None]
) -> None:
    """Stage changes to several tables concurrently and commit them only if all writes succeed."""
    commit(*_stage_all(spark, stagings))


def date_partition_filter(column: str, dates: Collection[date | None]) -> Column:
    """Build a date filter that supports partition pruning. ``None`` in ``dates`` matches the null partition."""
    date_literals = (
        ", ".join(f"DATE '{day}'" if day else "NULL" for day in dates) or "NULL"
    )
    return F.expr(
        f"coalesce({column} IN ({date_literals}), {column} IS NULL AND {None in dates})"
    )
