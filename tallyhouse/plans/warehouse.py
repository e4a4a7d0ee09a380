"""Build the warehouse as a single DAG of models, where a failed test blocks only downstream models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.times import utc_now
from tallyhouse.marts.customer_history import customer_history
from tallyhouse.marts.revenue_fact import (
    CONTACT_ATTRIBUTES,
    PAYMENT_VALUES,
    revenue_fact,
    with_measures,
)
from tallyhouse.plans.models import Frames, Model, Test, build_models
from tallyhouse.plans.sql_models import read_models
from tallyhouse.quality.assertions import negative_mrr_customers, negative_mrr_payments
from tallyhouse.quality.contracts import DataContract, check_contract
from tallyhouse.reports.attribution import attribute_payments, get_session_touches
from tallyhouse.reports.customers import (
    compute_monthly_churn,
    compute_cohort_retention,
    compute_lifetime_values,
    assign_risk_segments,
)
from tallyhouse.reports.marketing import (
    compute_acquisition_cost,
    compute_campaign_metrics,
    compute_return_on_ad_spend,
)
from tallyhouse.reports.orders import count_orders
from tallyhouse.reports.payments import compute_daily_trends
from tallyhouse.reports.recurring import compute_recurring_revenue
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.activity import (
    read_ad_spend,
    read_email_events,
    read_orders,
    read_web_events,
)
from tallyhouse.staging.contacts import (
    CONTACTS_VIEW,
    get_contact_versions,
    get_latest_contacts,
)
from tallyhouse.staging.payments import PAYMENTS_VIEW, get_latest_payments
from tallyhouse.storage.run_log import RunLog
from tallyhouse.storage.scratch import resolve_output_folder, spooled

PAYMENTS = "stage_payments"
CONTACTS = "stage_contacts"
FACT = "revenue_fact_build"
CAC = "cac_by_channel"
ATTRIBUTION_DAYS = 30

# The staged columns that the standard models read.
_MODEL_INPUT_COLUMNS = {
    "payments": (
        "payment_id",
        "customer_id",
        *PAYMENT_VALUES,
        "created_at",
        "_partition_date",
    ),
    "contacts": ("customer_id", *CONTACT_ATTRIBUTES, "owner_id"),
}

_REPORT_SCHEMA = """
    run_date date, model string, status string, failures bigint, stored_rows bigint, failed_tests array<string>,
    held_by array<string>, error string"""


def define_warehouse_models(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    payments: DataFrame,
    contacts: DataFrame,
) -> list[Model]:
    """Define the standard models over staged ``payments`` and ``contacts`` and other raw data up to ``run_date``."""
    measures = with_measures(payments)
    spend = read_ad_spend(spark, data_dir, run_date)
    contact_versions = get_contact_versions(
        read_table(spark, data_dir, "contacts_raw", run_date)
    )
    touches = get_session_touches(read_web_events(spark, data_dir, run_date))
    emails = read_email_events(spark, data_dir, run_date)
    campaigns = read_table(spark, data_dir, "email_campaigns")
    fact_tests = [
        _make_row_test("assert_mrr_non_negative", FACT, negative_mrr_payments),
        _make_row_test(
            "assert_customer_mrr_non_negative", FACT, negative_mrr_customers
        ),
    ]
    cac_tests = [
        _make_row_test(
            "assert_cac_has_denominator",
            CAC,
            lambda df: df.filter("missing_denominator"),
        )
    ]
    fact_layout = {"partition_by": "payment_date", "cluster_by": ("currency", "status")}

    def define_table(
        name: str,
        depends_on: Sequence[str],
        select: Callable[[Frames], DataFrame],
        **config,
    ) -> Model:
        return Model(name, select, "table", depends_on, **config)

    return [
        Model(
            PAYMENTS,
            lambda _: payments,
            tests=[_make_contract_test(PAYMENTS, "payments")],
        ),
        Model(
            CONTACTS,
            lambda _: contacts,
            tests=[_make_contract_test(CONTACTS, "contacts")],
        ),
        define_table(
            "daily_order_counts",
            [],
            lambda _: count_orders(read_orders(spark, data_dir, run_date)),
        ),
        define_table(
            "email_campaign_metrics",
            [],
            lambda _: compute_campaign_metrics(emails, campaigns),
        ),
        define_table(
            "monthly_mrr_arr", [PAYMENTS], lambda _: compute_recurring_revenue(measures)
        ),
        define_table(
            "payment_trends", [PAYMENTS], lambda _: compute_daily_trends(measures)
        ),
        define_table(
            "customer_ltv", [PAYMENTS], lambda _: compute_lifetime_values(measures)
        ),
        define_table(
            "cohort_retention", [PAYMENTS], lambda _: compute_cohort_retention(measures)
        ),
        define_table(
            "monthly_churn", [PAYMENTS], lambda _: compute_monthly_churn(measures)
        ),
        define_table(
            "at_risk_customers",
            [PAYMENTS],
            lambda _: assign_risk_segments(measures, contacts, run_date),
        ),
        define_table(
            "touch_attribution",
            [PAYMENTS],
            lambda _: attribute_payments(measures, touches, ATTRIBUTION_DAYS),
        ),
        define_table(
            "customer_history_scd2",
            [CONTACTS],
            lambda _: customer_history(contact_versions, utc_now()),
        ),
        define_table(
            FACT,
            [PAYMENTS, CONTACTS],
            lambda _: revenue_fact(payments, contacts),
            tests=fact_tests,
            **fact_layout,
        ),
        define_table(
            CAC,
            [FACT],
            lambda frames: compute_acquisition_cost(frames[FACT], contacts, spend),
            tests=cac_tests,
        ),
        define_table(
            "channel_roas",
            [FACT],
            lambda frames: compute_return_on_ad_spend(frames[FACT], contacts, spend),
        ),
    ]


def _make_row_test(
    name: str, model_name: str, find_failing_rows: Callable[[DataFrame], DataFrame]
) -> Test:
    return lambda frames: {name: find_failing_rows(frames[model_name]).count()}


def _make_contract_test(model_name: str, source_name: str) -> Test:
    def run_checks(frames: Frames) -> dict[str, int]:
        checks = check_contract(
            frames[model_name], DataContract.of_source(source_name)
        ).collect()
        return {
            f"{source_name}.{check.column_name} {check.check_name}": check.failed_rows
            for check in checks
        }

    return run_checks


def _prune_unused_columns(staged_df: DataFrame, source_name: str) -> DataFrame:
    """Select the columns used by the standard models or the source's contract. The rest are mostly long free text."""
    required = {
        *_MODEL_INPUT_COLUMNS[source_name],
        *(column.name for column in DataContract.of_source(source_name).columns),
    }
    return staged_df.select(*(name for name in staged_df.columns if name in required))


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_dates: Sequence[date] = periods.PUBLISH_DATES,
    project_dir: str | None = None,
) -> DataFrame:
    """Build and test all models in dependency order, once per run date, using the data loaded up to that date.

    The SQL models and tests in ``project_dir`` are included in the build and can depend on the standard models. The
    ``build_runs`` table also records the failed tests and the upstream models that caused each skip.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_log = RunLog(spark, f"{folder}/build_runs", _REPORT_SCHEMA)
    user_models = read_models(spark, Path(project_dir)) if project_dir else []
    for run_date in sorted(run_dates):
        payments = get_latest_payments(
            read_table(spark, data_dir, "payments_raw", run_date)
        )
        contacts = get_latest_contacts(
            read_table(spark, data_dir, "contacts_raw", run_date)
        )
        payments.createOrReplaceTempView(PAYMENTS_VIEW)
        contacts.createOrReplaceTempView(CONTACTS_VIEW)
        if not user_models:
            payments = _prune_unused_columns(payments, "payments")
            contacts = _prune_unused_columns(contacts, "contacts")
        # Many models and tests read these two views, so materialize them to deduplicate only once.
        with spooled(payments) as payments, spooled(contacts) as contacts:
            models = (
                define_warehouse_models(spark, data_dir, run_date, payments, contacts)
                + user_models
            )
            results = build_models(spark, models, folder)
        report_rows = []
        for model in models:
            result = results[model.name]
            table = model.table(spark, folder)
            counts = result.failures, table and sum(map(int, table.figures("rows")))
            failure_details = (
                list(result.failed_tests),
                list(result.held_by),
                result.error,
            )
            report_rows.append(
                (run_date, model.name, result.status, *counts, *failure_details)
            )
        run_log.record(*report_rows)
    report_df = run_log.read().filter(F.col("run_date").isin(list(run_dates)))
    return report_df.drop("failed_tests", "held_by", "error").orderBy(
        "run_date", "model"
    )
