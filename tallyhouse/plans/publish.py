"""Data quality gate between staging and the marts: publish only when all checks pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.times import utc_now
from tallyhouse.marts.customer_dimension import (
    DIMENSION_KEY,
    build_customer_states,
    dimension_table,
)
from tallyhouse.marts.revenue_fact import fact_table, revenue_fact
from tallyhouse.marts.snapshots import snapshot_history_table, stage_snapshots
from tallyhouse.plans.models import Frames, Test, failed_tests
from tallyhouse.plans.sql_models import read_tests
from tallyhouse.quality.contracts import DataContract, check_contract
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import CONTACTS_VIEW, get_latest_contacts
from tallyhouse.staging.payments import PAYMENTS_VIEW, get_latest_payments
from tallyhouse.storage.run_log import RunLog
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import StagedChange, Table, commit, discard, staging

log = logging.getLogger(__name__)

MART_TOTALS_SCHEMA = "fact_rows bigint, net_revenue decimal(28,2), dim_customers bigint"
_REPORT_SCHEMA = f"""
    run_date date, bad_payments bigint, bad_contacts bigint, published boolean, {MART_TOTALS_SCHEMA},
    problems array<string>"""


@dataclass(frozen=True)
class ContractResult:
    """The result of validating a staged table against its data contract."""

    source_name: str
    checks: Sequence[Row]

    @property
    def total_rows(self) -> int:
        return self.checks[0].total_rows

    @property
    def bad_rows(self) -> int:
        return self.checks[0].bad_rows

    @property
    def problems(self) -> list[str]:
        """One error message per failed check, with its column, rule and failing row count."""
        return [
            f"{self.source_name}.{check.column_name} fails {check.check_name} in {check.failed_rows} rows"
            for check in self.checks
            if not check.passed
        ]


def validate_contracts(
    tables: Frames, contracts: Mapping[str, DataContract]
) -> list[ContractResult]:
    """Validate each source's table against its data contract."""

    def validate_source(source_name: str) -> ContractResult:
        return ContractResult(
            source_name,
            check_contract(tables[source_name], contracts[source_name]).collect(),
        )

    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(validate_source, source_name) for source_name in contracts)
    )


class MartTotals(NamedTuple):
    """Control totals of the published marts."""

    fact_rows: int = 0
    net_revenue: Decimal = Decimal(0)
    dim_customers: int = 0
    history_rows: int = 0
    closed_rows: int = 0


class Marts:
    """The revenue fact, customer dimension and customer history tables, published atomically.

    ``tests`` receive each mart with its staged changes applied, keyed by table name, along with the ``inputs``.
    ``rebuild`` and ``merge`` return the test failure messages, and publish nothing if any test fails.
    """

    def __init__(self, spark: SparkSession, folder: str, tests: Sequence[Test] = ()):
        self.spark, self.tests = spark, tests
        self.tables = (
            fact_table(spark, folder),
            dimension_table(spark, folder),
            snapshot_history_table(spark, folder),
        )
        self.fact, self.dimension, self.history = self.tables

    def recover(self) -> None:
        """Complete a publish that was committed but interrupted before all its files were in place."""
        for table in self.tables:
            table.finish_change()

    def rebuild(
        self, fact_df: DataFrame, states_df: DataFrame, inputs: Frames
    ) -> list[str]:
        """Overwrite the fact table and upsert the customer states into the dimension."""
        stage_fns = partial(self.fact.stage, fact_df), partial(
            self.dimension.stage_merge, states_df, DIMENSION_KEY
        )
        return self._publish(stage_fns, inputs)

    def merge(
        self,
        fact_df: DataFrame | None,
        states_df: DataFrame | None,
        snapshot_df: DataFrame | None,
        inputs: Frames,
    ) -> list[str]:
        """Upsert into the fact and dimension, and merge a raw snapshot into the history. ``None`` skips a table."""
        merges = [
            (
                fact_df,
                partial(
                    self.fact.stage_merge, fact_df, "revenue_key", sync_schema=True
                ),
            ),
            (
                states_df,
                partial(
                    self.dimension.stage_merge,
                    states_df,
                    DIMENSION_KEY,
                    sync_schema=True,
                ),
            ),
            (snapshot_df, partial(stage_snapshots, self.history, snapshot_df)),
        ]
        return self._publish(
            [stage_fn for df, stage_fn in merges if df is not None], inputs
        )

    def totals(self) -> MartTotals:
        """Return the control totals of the published marts from the statistics recorded with each commit."""

        def get_count(table: Table, stat_name: str) -> int:
            return sum(map(int, table.figures(stat_name)))

        fact_totals = get_count(self.fact, "rows"), sum(
            map(Decimal, self.fact.figures("net_revenue")), Decimal(0)
        )
        history_totals = get_count(self.history, "rows"), get_count(
            self.history, "closed_rows"
        )
        return MartTotals(
            *fact_totals, get_count(self.dimension, "customers"), *history_totals
        )

    def _publish(
        self, stage_fns: Sequence[Callable[[], StagedChange | None]], inputs: Frames
    ) -> list[str]:
        with staging(self.spark, *stage_fns) as changes:
            failures = self._test(changes, inputs) if self.tests else {}
        (discard if failures else commit)(*changes)
        return [
            f"test {name} returns {failure_count} rows"
            for name, failure_count in failures.items()
        ]

    def _test(self, changes: Sequence[StagedChange], inputs: Frames) -> dict[str, int]:
        marts = {table.name: table.read() for table in self.tables if table.exists()}
        marts |= {change.table.name: change.read() for change in changes}
        return failed_tests(self.spark, self.tests, {**inputs, **marts})


def gated_mart_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_dates: Sequence[date] = periods.PUBLISH_DATES,
    tests_dir: str | None = None,
) -> DataFrame:
    """Stage and validate the raw tables, and refresh the fact and dimension only if all checks pass.

    Runs once for each of ``run_dates``, using the data loaded up to that date. A failed run leaves the published
    marts unchanged, and the ``publish_runs`` table records the column and rule for each failure. The SQL tests in
    ``tests_dir`` must also pass.
    """
    folder = resolve_output_folder(spark, output_dir)
    marts = Marts(spark, folder, read_tests(spark, tests_dir))
    run_log = RunLog(spark, f"{folder}/publish_runs", _REPORT_SCHEMA)
    contracts = {
        name: DataContract.of_source(name) for name in ("payments", "contacts")
    }
    payments_raw = read_table(spark, data_dir, "payments_raw")
    contacts_raw = read_table(spark, data_dir, "contacts_raw")
    for run_date in sorted(run_dates):
        is_loaded = F.col("_partition_date") <= run_date
        payments = get_latest_payments(payments_raw.filter(is_loaded))
        contacts = get_latest_contacts(contacts_raw.filter(is_loaded))
        contract_results = validate_contracts(
            {"payments": payments, "contacts": contacts}, contracts
        )
        errors = [error for result in contract_results for error in result.problems]
        if not errors:
            views = {PAYMENTS_VIEW: payments, CONTACTS_VIEW: contacts}
            errors = marts.rebuild(
                revenue_fact(payments, contacts),
                build_customer_states(contacts, utc_now()),
                views,
            )
        if errors:
            log.warning(
                "the run for %s publishes nothing: %s", run_date, "; ".join(errors)
            )
        totals = marts.totals()
        publish_summary = (
            not errors,
            totals.fact_rows,
            totals.net_revenue,
            totals.dim_customers,
        )
        run_log.record(
            (
                run_date,
                *(result.bad_rows for result in contract_results),
                *publish_summary,
                errors,
            )
        )
    return (
        run_log.read()
        .filter(F.col("run_date").isin(list(run_dates)))
        .drop("problems")
        .orderBy("run_date")
    )
