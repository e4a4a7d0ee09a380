"""Ingestion jobs that load the API response log into raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.sources.declarations import (
    ALL_SOURCES,
    CONTACTS,
    TICKETS,
    PagedSource,
    payments_with_lookback,
)
from tallyhouse.sources.paging import DEFAULT_POLICY, PULL_KEYS, PageLog, RetryPolicy
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.raw import append_new, raw_path, read_declared_loads
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

log = logging.getLogger(__name__)


class Extraction:
    """Extract several sources in one pass. A failure drops all of that source's data for that run date only.

    Attributes:
        days: One status row per source and run date, including any failure reasons.
    """

    def __init__(
        self,
        responses: DataFrame,
        sources: Sequence[PagedSource],
        policy: RetryPolicy = DEFAULT_POLICY,
    ):
        self._pages = PageLog(responses, sources, policy)
        self._source_days = self._pages.source_days()
        self.days = self._source_days.collect()
        for message in self.problems():
            log.warning(message)

    def report(self) -> DataFrame:
        """Return :attr:`days` as a DataFrame."""
        return create_small_df(
            self._source_days.sparkSession, self.days, self._source_days.schema
        )

    def problems(self, run_date: date | None = None) -> list[str]:
        """Return an error message for each failed source and run date, optionally filtered to ``run_date``."""
        return [
            f"{row.source_name} is dropped for {row.run_date}: {', '.join(row.failures)}"
            for row in sorted(self.days)
            if not row.succeeded and run_date in (None, row.run_date)
        ]

    def good_dates(self, source: PagedSource) -> list[date]:
        """Return the run dates on which every pull of the source succeeded."""
        return sorted(
            row.run_date
            for row in self.days
            if row.source_name == source.name and row.succeeded
        )

    def records(self, source: PagedSource) -> DataFrame:
        """Return the source's raw records for its successful run dates."""
        return self._pages.records(source, self.good_dates(source))

    def load(self, source: PagedSource, folder: str) -> DataFrame:
        """Append new records to the source's raw table in ``folder`` and return the full table."""
        records = self.records(source)
        path = raw_path(folder, source.name)
        append_new(records, path, self.good_dates(source))
        return read_declared_loads(records.sparkSession, path, records.schema)


def ingest(
    responses: DataFrame,
    source: PagedSource,
    folder: str,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load a source's successful run dates into its raw table in ``folder`` and return the table's records."""
    raw_df = Extraction(responses, [source], policy).load(source, folder)
    return raw_df.select(*source.fields, "source_name", "_partition_date")


def ingest_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookback_days: int = 0,
) -> DataFrame:
    """Flatten each day's paginated charges and append them to ``payments_raw``."""
    source = payments_with_lookback(lookback_days)
    return ingest(
        read_table(spark, data_dir, "api_responses"),
        source,
        resolve_output_folder(spark, output_dir),
    )


def ingest_contacts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten each day's full CRM snapshot and append it to ``contacts_raw``."""
    return ingest(
        read_table(spark, data_dir, "api_responses"),
        CONTACTS,
        resolve_output_folder(spark, output_dir),
    )


def custom_source_ingest(
    spark: SparkSession,
    data_dir: str,
    source: PagedSource = TICKETS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a declarative source (support tickets by default) using the shared pagination and load logic."""
    return ingest(
        read_table(spark, data_dir, "api_responses"),
        source,
        resolve_output_folder(spark, output_dir),
    )


def multi_source_extract(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[PagedSource] = ALL_SOURCES,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all sources into their raw tables concurrently and report the status per source and run date.

    The ``extract_report`` table also stores the failure reasons.
    """
    folder = resolve_output_folder(spark, output_dir)
    extraction = Extraction(read_table(spark, data_dir, "api_responses"), sources)
    run_concurrently(
        spark, *(partial(extraction.load, source, folder) for source in sources)
    )
    return (
        Table(spark, folder, "extract_report")
        .replace(extraction.report())
        .drop("failures")
    )


def paged_source_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    max_attempts: int = DEFAULT_POLICY.max_attempts,
    rate_limit_wait_seconds: int = DEFAULT_POLICY.rate_limit_wait_seconds,
    backoff_base_seconds: int = DEFAULT_POLICY.backoff_base_seconds,
) -> DataFrame:
    """Report each pull's status, pages, records, failed attempts and wait time under the retry policy."""
    policy = RetryPolicy(max_attempts, rate_limit_wait_seconds, backoff_base_seconds)
    pulls = PageLog(
        read_table(spark, data_dir, "api_responses"), ALL_SOURCES, policy
    ).pulls()
    succeeded = F.col("failure").isNull().alias("succeeded")
    return pulls.select(
        *PULL_KEYS, succeeded, "pages", "records", "failed_attempts", "wait_seconds"
    )
