"""The daily job: extract, validate, load, check and publish each run date in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import utc_now
from tallyhouse.marts.customer_dimension import (
    get_current_contacts,
    build_customer_states,
)
from tallyhouse.marts.revenue_fact import revenue_fact
from tallyhouse.plans.ingest import Extraction
from tallyhouse.plans.models import Test
from tallyhouse.plans.notices import (
    announcing_failure,
    format_run_notification,
    send_notice,
)
from tallyhouse.plans.publish import (
    MART_TOTALS_SCHEMA,
    Marts,
    MartTotals,
    validate_contracts,
)
from tallyhouse.plans.sql_models import read_tests
from tallyhouse.quality.contracts import DataContract
from tallyhouse.quality.validation import (
    EMPTY_BATCH_MESSAGE,
    REQUIRED_KEYS,
    validate_rows,
)
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.sources.declarations import (
    CONTACTS,
    PAYMENTS,
    TICKETS,
    PagedSource,
    payments_with_lookback,
)
from tallyhouse.sources.tables import create_empty_table, read_table
from tallyhouse.staging.contacts import CONTACTS_VIEW
from tallyhouse.staging.payments import PAYMENTS_VIEW, get_latest_payments
from tallyhouse.storage.raw import (
    SCHEDULED_LOAD,
    append_load,
    raw_path,
    read_declared_loads,
    read_loads,
)
from tallyhouse.storage.run_log import RunLog
from tallyhouse.storage.scratch import resolve_output_folder, spooled

log = logging.getLogger(__name__)

REJECTED = "rejected"
BLOCKED = "blocked"
PUBLISHED = "published"

_REPORT_SCHEMA = f"""
    run_date date, outcome string, rows_loaded map<string,bigint>, {MART_TOTALS_SCHEMA}, history_rows bigint,
    closed_rows bigint, failed_step string, problems array<string>, load_id string, started_at timestamp"""
_TABLE_REPORT_SCHEMA = """
    run_date date, table_name string, outcome string, rows_added bigint, rows_closed bigint, table_rows bigint"""


@dataclass(frozen=True)
class DailySource:
    """Configuration for one source of the daily job.

    Attributes:
        required: Columns whose null rate must stay within the threshold, or nothing is loaded that day.
        contract: Data contract that the rows must satisfy, or nothing is published. Payments and contacts are
            validated after staging.
    """

    pages: PagedSource
    required: Sequence[str] = ()
    contract: DataContract | None = None

    @classmethod
    def standard(cls, source: PagedSource) -> DailySource:
        """Create a source configuration with the built-in required columns and contract for the source's name."""
        return cls(
            source,
            REQUIRED_KEYS.get(source.name, ()),
            DataContract.of_source(source.name),
        )

    @property
    def name(self) -> str:
        return self.pages.name


MART_SOURCES = (DailySource.standard(PAYMENTS), DailySource.standard(CONTACTS))
ALL_DAILY_SOURCES = (*MART_SOURCES, DailySource.standard(TICKETS))


class RunReport(NamedTuple):
    """The outcome and metrics of one run. Mart totals reflect the last successful publish."""

    run_date: date
    outcome: str
    rows_loaded: dict[str, int]
    fact_rows: int
    net_revenue: Decimal
    dim_customers: int
    history_rows: int
    closed_rows: int
    failed_step: str | None
    problems: list[str]
    load_id: str
    started_at: datetime

    @classmethod
    def from_row(cls, row: Row) -> RunReport:
        """Build a report from a stored row. Spark returns naive local times, so ``started_at`` is converted to UTC."""
        return cls(*row)._replace(started_at=row.started_at.astimezone(UTC))

    @property
    def totals(self) -> MartTotals:
        return MartTotals(*(getattr(self, name) for name in MartTotals._fields))


class _ExtractedSource(NamedTuple):
    """A source's records, with validation results for each date on which all its API pulls succeeded."""

    records: DataFrame
    batches: Mapping[date, Row]


class DailyJob:
    """Incrementally updates the raw tables of ``sources`` and the marts in ``folder`` from the API response log.

    Every step is idempotent: a load overwrites its previous attempt, merges upsert by key, and the run report is
    written last. An interrupted job can therefore be restarted safely. To reload a completed date, pass a different
    ``load_id``. ``tests`` run against the raw tables, the staging views and the marts as they would be published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_id: str = SCHEDULED_LOAD,
        notify: Callable[[str], object] = log.info,
        sources: Sequence[DailySource] = MART_SOURCES,
        tests: Sequence[Test] = (),
        keep_history: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.load_id = load_id
        self.notify = notify
        self.sources = sources
        self.keep_history = keep_history
        self.marts = Marts(spark, folder, tests)
        self.runs = RunLog(
            spark, f"{folder}/daily_runs", _REPORT_SCHEMA, key=("run_date", "load_id")
        )

    def reports(self) -> list[RunReport]:
        """Return all run reports, ordered by start time."""
        return sorted(
            map(RunReport.from_row, self.runs.read().collect()),
            key=lambda report: report.started_at,
        )

    def run(self, responses: DataFrame) -> None:
        """Process each date in ``responses`` that has no report yet, oldest first, extracting all pages up front."""
        reports = self.reports()
        completed_dates = [
            report.run_date for report in reports if report.load_id == self.load_id
        ]
        last_published = next(
            (report for report in reversed(reports) if report.outcome == PUBLISHED),
            None,
        )

        with ExitStack() as spools:
            with announcing_failure("Reading the pages", self.notify):
                pending = responses.filter(~F.col("run_date").isin(completed_dates))
                extraction = Extraction(
                    pending, [source.pages for source in self.sources]
                )
                results = run_concurrently(
                    self.spark,
                    *(
                        partial(_extract_source, extraction, source, spools)
                        for source in self.sources
                    ),
                )
            extracts = {
                source.name: extract
                for source, extract in zip(self.sources, results, strict=True)
            }
            for run_date in sorted({day.run_date for day in extraction.days}):
                with announcing_failure(f"The run for {run_date}", self.notify):
                    report = self._run_day(
                        run_date,
                        extracts,
                        extraction.problems(run_date),
                        last_published,
                    )
                    self.runs.record(report)
                self.notify(format_run_notification(report))
                last_published = (
                    report if report.outcome == PUBLISHED else last_published
                )

    def table_growth(self) -> DataFrame:
        """Return added, closed and total row counts of the raw, fact and history tables for each of this job's runs."""

        def count_rows_by_load(source: DailySource) -> list[tuple[datetime, int]]:
            raw_df = read_loads(
                self.spark, raw_path(self.folder, source.name), StructType()
            )
            return [
                (ts.astimezone(UTC), count)
                for ts, count in raw_df.groupBy("_loaded_at").count().collect()
            ]

        load_counts = run_concurrently(
            self.spark,
            *(partial(count_rows_by_load, source) for source in self.sources),
        )
        rows, previous = [], MartTotals()
        for run in self.reports():
            added = run.history_rows - previous.history_rows
            closed = run.closed_rows - previous.closed_rows
            table_counts = {
                "revenue_fact": (
                    run.fact_rows - previous.fact_rows,
                    None,
                    run.fact_rows,
                ),
                "customer_history": (added, closed, run.history_rows),
            }
            for source, source_loads in zip(self.sources, load_counts, strict=True):
                total = sum(
                    count
                    for loaded_at, count in source_loads
                    if loaded_at <= run.started_at
                )
                table_counts[f"{source.name}_raw"] = (
                    run.rows_loaded.get(source.name, 0),
                    None,
                    total,
                )
            if run.load_id == self.load_id:
                rows += [
                    (run.run_date, name, run.outcome, *counts)
                    for name, counts in table_counts.items()
                ]
            previous = run.totals
        return create_small_df(self.spark, sorted(rows), _TABLE_REPORT_SCHEMA)

    def _run_day(
        self,
        run_date: date,
        extracts: Mapping[str, _ExtractedSource],
        extract_errors: list[str],
        last_published: RunReport | None,
    ) -> RunReport:
        started_at = utc_now()
        zero_counts = dict.fromkeys(extracts, 0)
        totals = last_published.totals if last_published else MartTotals()
        report = RunReport(
            run_date,
            PUBLISHED,
            zero_counts,
            *totals,
            None,
            extract_errors,
            self.load_id,
            started_at,
        )

        batches = {
            name: by_date[run_date]
            for name, (_, by_date) in extracts.items()
            if run_date in by_date
        }
        if validation_errors := [
            f"{name}: {batch.errors}" for name, batch in batches.items() if batch.errors
        ]:
            return report._replace(
                outcome=REJECTED,
                failed_step="validate",
                problems=extract_errors + validation_errors,
            )

        def load_batch(name: str) -> None:
            records = extracts[name].records.filter(
                F.col("_partition_date") == run_date
            )
            append_load(records, raw_path(self.folder, name), self.load_id, started_at)

        run_concurrently(self.spark, *(partial(load_batch, name) for name in batches))
        report = report._replace(
            rows_loaded=zero_counts
            | {name: batch.record_count for name, batch in batches.items()}
        )

        is_unpublished = (
            F.col("_loaded_at") > last_published.started_at
            if last_published
            else F.lit(True)
        )
        raw_dfs = {
            name: read_declared_loads(
                self.spark, raw_path(self.folder, name), df.schema
            )
            for name, (df, _) in extracts.items()
        }
        failed_step, violations = self._publish(raw_dfs, is_unpublished, report)
        if violations:
            return report._replace(
                outcome=BLOCKED,
                failed_step=failed_step,
                problems=extract_errors + violations,
            )
        return report._replace(**self.marts.totals()._asdict())

    def _publish(
        self, raw_dfs: Mapping[str, DataFrame], is_unpublished: Column, run: RunReport
    ) -> tuple[str, list[str]]:
        """Validate the rows loaded since the last publish and merge them into the marts if they pass.

        Returns the last step attempted and any violations. Older rows passed when they were published, so this is
        equivalent to validating the full raw tables.
        """
        missing_sources = {"payments", "contacts"} - set(raw_dfs)
        raw_dfs = {
            **raw_dfs,
            **{
                name: create_empty_table(self.spark, f"{name}_raw")
                for name in missing_sources
            },
        }
        new_dfs = {name: df.filter(is_unpublished) for name, df in raw_dfs.items()}
        self.marts.recover()
        with spooled(
            get_current_contacts(self.marts.dimension, new_dfs["contacts"])
        ) as contacts:
            new_dfs |= {
                "payments": get_latest_payments(new_dfs["payments"]),
                "contacts": contacts.filter(is_unpublished),
            }
            results = validate_contracts(
                new_dfs,
                {
                    source.name: source.contract
                    for source in self.sources
                    if source.contract
                },
            )
            if violations := [
                problem for result in results for problem in result.problems
            ]:
                return "check_contracts", violations
            empty_sources = {
                result.source_name for result in results if not result.total_rows
            }
            is_current_load = (F.col("_partition_date") == run.run_date) & (
                F.col("_load_id") == self.load_id
            )
            views = {
                PAYMENTS_VIEW: get_latest_payments(raw_dfs["payments"]),
                CONTACTS_VIEW: contacts,
            }
            # Force a sort-merge join. Spark estimates size from the compressed files, so it would otherwise collect
            # and broadcast contacts even when they far exceed the broadcast threshold.
            return "run_tests", self.marts.merge(
                (
                    None
                    if "payments" in empty_sources
                    else revenue_fact(new_dfs["payments"], contacts.hint("merge"))
                ),
                (
                    None
                    if "contacts" in empty_sources
                    else build_customer_states(new_dfs["contacts"], run.started_at)
                ),
                (
                    raw_dfs["contacts"].filter(is_current_load)
                    if self.keep_history and run.rows_loaded.get("contacts")
                    else None
                ),
                views | {f"{name}_raw": df for name, df in raw_dfs.items()},
            )


def _extract_source(
    extraction: Extraction, source: DailySource, spools: ExitStack
) -> _ExtractedSource:
    records = spools.enter_context(
        spooled(extraction.records(source.pages), partition_by="_partition_date")
    )
    batches = dict.fromkeys(
        extraction.good_dates(source.pages),
        Row(record_count=0, errors=EMPTY_BATCH_MESSAGE),
    )
    for batch in validate_rows(records, ["_partition_date"], source.required).collect():
        batches[batch["_partition_date"]] = batch
    return _ExtractedSource(records, batches)


def _run_date_filter(run_date: date | None) -> Column:
    return F.col("run_date") == run_date if run_date else F.lit(True)


def daily_elt_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    load_id: str = SCHEDULED_LOAD,
    lookback_days: int = 0,
    tests_dir: str | None = None,
    webhook_url: str | None = None,
) -> DataFrame:
    """Run the daily job: extract API pages, validate, append to raw tables, check contracts and refresh both marts.

    Processes ``run_date``, or all pending dates in the response log if omitted, and returns the run reports. The SQL
    tests in ``tests_dir`` must also pass. The reports stored in ``daily_runs`` additionally include the failed step. A
    notification is sent to ``webhook_url`` for each run.
    """
    payments, contacts = MART_SOURCES
    sources = replace(payments, pages=payments_with_lookback(lookback_days)), contacts
    notify = partial(send_notice, webhook_url=webhook_url)
    job = DailyJob(
        spark,
        resolve_output_folder(spark, output_dir),
        load_id,
        notify,
        sources,
        read_tests(spark, tests_dir),
    )
    job.run(
        read_table(spark, data_dir, "api_responses").filter(_run_date_filter(run_date))
    )
    loaded_counts = (
        F.col("rows_loaded")[source.name].alias(f"{source.name}_loaded")
        for source in sources
    )
    reports = (
        job.runs.read()
        .filter(_run_date_filter(run_date) & (F.col("load_id") == load_id))
        .orderBy("run_date")
    )
    return reports.select(
        "run_date",
        "outcome",
        *loaded_counts,
        *StructType.fromDDL(MART_TOTALS_SCHEMA).names,
    )


def multi_source_daily_run(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[DailySource] = ALL_DAILY_SOURCES,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    load_id: str = SCHEDULED_LOAD,
    tests_dir: str | None = None,
    webhook_url: str | None = None,
) -> DataFrame:
    """Run the daily job for the given ``sources`` and also publish the SCD Type 2 customer history.

    Returns the number of rows added, rows closed and total rows for each run and table.
    """
    folder = resolve_output_folder(spark, output_dir)
    notify = partial(send_notice, webhook_url=webhook_url)
    job = DailyJob(
        spark,
        folder,
        load_id,
        notify,
        sources,
        read_tests(spark, tests_dir),
        keep_history=True,
    )
    job.run(
        read_table(spark, data_dir, "api_responses").filter(_run_date_filter(run_date))
    )
    return job.table_growth().filter(_run_date_filter(run_date))
