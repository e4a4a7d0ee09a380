"""Tests for the daily job and the pre-publish quality gate. All API responses are synthetic."""

from datetime import date

import pytest

from tallyhouse.plans.daily import (
    ALL_DAILY_SOURCES,
    DailyJob,
    DailySource,
    daily_elt_run,
    multi_source_daily_run,
)
from tallyhouse.plans.dashboard import dashboard_from_marts
from tallyhouse.plans.publish import gated_mart_publish
from tallyhouse.sources.declarations import NextPageCursor, PagedSource
from tallyhouse.storage.run_log import RunLog
from tests.rows import (
    make_charge,
    make_contact,
    make_crm_contact,
    make_payment,
    make_response,
)
from tests.support import (
    list_data_files,
    random_hex,
    collect_task_metrics,
    write_tables,
)

DAYS = [f"2025-07-0{day}" for day in range(1, 5)]


def pages(day, charges, contacts):
    return [
        make_response({"data": charges}, day=day, pull=int(day[-1])),
        make_response(
            {"results": contacts}, source="contacts", day=day, pull=10 + int(day[-1])
        ),
    ]


@pytest.fixture
def responses():
    """Return four days of responses: valid data, no charges, an invalid contact, and the corrected contact."""
    current_contact = make_crm_contact("c1", "2025-06-30", lifecyclestage="customer")
    stale_contact = make_crm_contact("c1", "2025-01-01", lifecyclestage="no such stage")
    return [
        *pages(
            DAYS[0],
            [make_charge("a", amount=-1), make_charge("a", amount=500)],
            [current_contact],
        ),
        *pages(DAYS[1], [], [current_contact]),
        *pages(
            DAYS[2],
            [make_charge("b", DAYS[2], customer="c1")],
            [make_crm_contact("c2", lifecyclestage="partner")],
        ),
        *pages(
            DAYS[3],
            [make_charge("c", DAYS[3], customer="c2")],
            [stale_contact, make_crm_contact("c2", lifecyclestage="lead")],
        ),
    ]


def test_interrupted_job_resumes_and_publishes_blocked_rows_after_correction(
    spark, table, out, responses, monkeypatch
):
    original_record, notifications = RunLog.record, []

    def interrupt_on_last_day(log, report):
        if str(report.run_date) == DAYS[3]:
            raise InterruptedError
        original_record(log, report)

    job = DailyJob(spark, out, notify=notifications.append)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "record", interrupt_on_last_day)
        job.run(table("api_responses", responses))
    job.run(table("api_responses", responses))

    columns = [
        "outcome",
        "failed_step",
        "rows_loaded.payments",
        "fact_rows",
        "net_revenue",
        "dim_customers",
    ]
    assert job.runs.read().orderBy("run_date").select(*columns).collect() == [
        ("published", None, 2, 1, 5, 1),
        ("rejected", "validate", 0, 1, 5, 1),
        ("blocked", "check_contracts", 1, 1, 5, 1),
        ("published", None, 1, 3, 25, 2),
    ]
    assert spark.read.parquet(f"{out}/payments_raw").count() == 4
    fact_df = spark.read.parquet(f"{out}/revenue_fact")
    assert dict(fact_df.select("payment_id", "lifecycle_stage").collect()) == {
        "a": None,
        "b": "customer",
        "c": "lead",
    }
    assert (
        notifications[0]
        == "The run for 2025-07-01 is published.\npayments: 2 rows\ncontacts: 1 rows\ntotal: 3 rows"
    )
    assert (
        "contacts.lifecycle_stage fails accepted_values in 1 rows" in notifications[2]
    )
    assert "2025-07-04 failed" in notifications[3]


def test_completed_day_is_reloaded_only_with_new_load_id(
    spark, tmp_path, out, responses
):
    data_dir = write_tables(tmp_path, api_responses=responses)
    for load_id, expected_raw_count in [
        ("scheduled", 2),
        ("scheduled", 2),
        ("reload", 4),
        ("scheduled", 4),
    ]:
        report_df = daily_elt_run(
            spark, data_dir, output_dir=out, run_date=date(2025, 7, 1), load_id=load_id
        )
        assert report_df.select("outcome", "fact_rows").collect() == [("published", 1)]
        assert spark.read.parquet(f"{out}/payments_raw").count() == expected_raw_count
    assert spark.read.parquet(f"{out}/payments_raw").selectExpr(
        "max_by(_load_id, _loaded_at)"
    ).first() == ("reload",)


def test_failed_check_leaves_marts_unchanged_and_reports_rule(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        payments_raw=[
            make_payment("good"),
            make_payment("bad", "2025-06-02", refund=101),
        ],
        contacts_raw=[make_contact("c1"), make_contact("c2", "2025-06-02")],
    )
    gated_mart_publish(spark, data_dir, output_dir=out, run_dates=[date(2025, 6, 1)])
    mart_paths = [f"{out}/revenue_fact", f"{out}/customer_dimension"]
    files_before = [list_data_files(path) for path in mart_paths]
    report_df = gated_mart_publish(
        spark, data_dir, output_dir=out, run_dates=[date(2025, 6, 2)]
    )
    assert report_df.collect() == [(date(2025, 6, 2), 1, 0, False, 1, 100, 1)]
    assert (
        all(files_before)
        and [list_data_files(path) for path in mart_paths] == files_before
    )
    failed_runs_df = spark.read.parquet(f"{out}/publish_runs").filter("NOT published")
    assert failed_runs_df.first().problems == [
        "payments.amount_refunded fails refund_not_exceeds_charge in 1 rows"
    ]


def test_lookback_updates_dashboard_when_previous_day_charge_succeeds(
    spark, tmp_path, out
):
    converted_contact = make_crm_contact("c1", DAYS[1], lifecyclestage="customer")
    responses = [
        *pages(
            DAYS[0],
            [make_charge("a", status="pending")],
            [make_crm_contact("c1", lifecyclestage="lead")],
        ),
        *pages(
            DAYS[1],
            [make_charge("a"), make_charge("too old", "2025-06-30")],
            [converted_contact],
        ),
    ]
    daily_elt_run(
        spark,
        write_tables(tmp_path, api_responses=responses),
        output_dir=out,
        lookback_days=1,
    )
    kpis = dashboard_from_marts(spark, out, as_of=date(2025, 7, 2)).first()
    assert (kpis.net_revenue, kpis.total_contacts, kpis.paying_customers) == (10, 1, 1)


def test_custom_source_is_loaded_and_history_includes_only_published_snapshots(
    spark, tmp_path, out
):
    ratings_api = PagedSource(
        "ratings", "items", NextPageCursor(("next",)), "stars int", {"stars": "stars"}
    )
    ratings_source = DailySource(ratings_api, required=["stars"])
    lead = make_crm_contact("c1", lifecyclestage="lead")
    converted_contact = make_crm_contact("c1", DAYS[2], lifecyclestage="customer")
    responses = [
        *pages(DAYS[0], [make_charge("a")], [lead, make_crm_contact("c2")]),
        make_response({"items": [{"stars": 5}]}, source="ratings"),
        *pages(DAYS[1], [make_charge("lost", DAYS[1])], [lead]),
        make_response({"items": [{}]}, source="ratings", day=DAYS[1]),
        *pages(DAYS[2], [make_charge("b", DAYS[2])], [converted_contact]),
        *pages(DAYS[3], [make_charge("c", DAYS[3])], [lead]),
        make_response(
            {"tickets": [{"subject": "no id"}]}, source="tickets", day=DAYS[3]
        ),
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    sources = [*ALL_DAILY_SOURCES, ratings_source]
    multi_source_daily_run(
        spark, data_dir, sources, output_dir=out, run_date=date(2025, 7, 1)
    )
    report_rows = multi_source_daily_run(
        spark, data_dir, sources, output_dir=out
    ).collect()

    def get_row_counts(table_name):
        return [row[3:] for row in report_rows if row.table_name == table_name]

    assert [row.outcome for row in report_rows[::6]] == [
        "published",
        "rejected",
        "published",
        "blocked",
    ]
    assert get_row_counts("ratings_raw") == [
        (1, None, 1),
        (0, None, 1),
        (0, None, 1),
        (0, None, 1),
    ]
    assert get_row_counts("payments_raw") == [
        (1, None, 1),
        (0, None, 1),
        (1, None, 2),
        (1, None, 3),
    ]
    assert get_row_counts("revenue_fact") == [
        (1, None, 1),
        (0, None, 1),
        (1, None, 2),
        (0, None, 2),
    ]
    assert get_row_counts("customer_history") == [
        (2, 0, 2),
        (0, 0, 2),
        (1, 2, 3),
        (0, 0, 3),
    ]


def test_failing_sql_test_on_merged_fact_blocks_run(spark, tmp_path, out):
    (tmp_path / "modest_revenue.sql").write_text(
        "SELECT 1 FROM revenue_fact HAVING sum(net_revenue) > 15"
    )
    responses = [
        page
        for day in DAYS[:2]
        for page in pages(day, [make_charge(day, day)], [make_crm_contact(day)])
    ]
    daily_elt_run(
        spark,
        write_tables(tmp_path, api_responses=responses),
        output_dir=out,
        tests_dir=str(tmp_path),
    )
    reports = DailyJob(spark, out).reports()
    assert [(report.failed_step, report.problems) for report in reports] == [
        (None, []),
        ("run_tests", ["test modest_revenue returns 1 rows"]),
    ]
    assert [
        spark.read.parquet(f"{out}/{mart}").count()
        for mart in ("revenue_fact", "customer_dimension")
    ] == [1, 1]


def test_contacts_are_joined_without_collecting_to_driver(spark, table, out):
    contacts = [
        make_crm_contact(f"c{i}", email=f"{random_hex(i, 2000)}@x.example")
        for i in range(500)
    ]
    job = DailyJob(spark, out)
    responses_df = table(
        "api_responses", pages(DAYS[0], [make_charge("a", customer="c1")], contacts)
    )
    assert (
        max(collect_task_metrics(spark, "Result Size", lambda: job.run(responses_df)))
        < 100_000
    )
    assert [row.email for row in job.marts.fact.read().collect()] == [
        contacts[1]["properties"]["email"]
    ]
