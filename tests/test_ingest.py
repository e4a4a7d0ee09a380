"""Tests for pagination, retries, flattening and failure isolation. All API responses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.ingest import (
    custom_source_ingest,
    ingest,
    ingest_contacts,
    ingest_payments,
    multi_source_extract,
)
from tallyhouse.sources.declarations import PAYMENTS, NextPageCursor, PagedSource
from tallyhouse.sources.paging import PageLog, RetryPolicy
from tallyhouse.staging.payments import stage_payments
from tests.rows import make_charge, make_crm_contact, make_response, parse_utc
from tests.support import list_data_files, write_tables


def make_page(*charges, more=False):
    return {"data": list(charges), "has_more": more}


def test_flattens_charges_with_defaults_only_for_missing_keys(table, out):
    charges = [
        make_charge("absent", amount=9999),
        make_charge("null", refunded=None, amount_refunded=None),
    ]
    ingested_df = ingest(
        table("api_responses", [make_response(make_page(*charges))]), PAYMENTS, out
    )
    columns = [
        "payment_id",
        "amount",
        "amount_refunded",
        "refunded",
        "currency",
        "source_name",
    ]
    assert sorted(ingested_df.select(*columns).collect()) == [
        ("absent", Decimal("99.99"), 0, False, "USD", "payments"),
        ("null", 10, None, None, "USD", "payments"),
    ]


def test_drops_charges_outside_utc_run_date(table, out):
    midnight = int(parse_utc("2025-07-01").timestamp())
    charges = [
        make_charge(str(offset), created=midnight + offset)
        for offset in (-1, 0, 86_399, 86_400)
    ]
    ingested_df = ingest(
        table(
            "api_responses",
            [make_response(make_page(*charges, make_charge("undated", created=None)))],
        ),
        PAYMENTS,
        out,
    )
    assert sorted(row.payment_id for row in ingested_df.collect()) == [
        "0",
        "86399",
        "undated",
    ]


def test_pulls_report_failure_reason_and_wait_time(table):
    first_page = make_page(make_charge("a"), more=True)
    rate_limited = [
        make_response(None, attempt=attempt, status=429) for attempt in (1, 2)
    ]
    timed_out = [
        make_response(None, attempt=attempt, status=None) for attempt in (1, 2, 3)
    ]
    cases = {
        "more promised on an empty page": ([make_response(make_page(more=True))], None),
        "two rate limits, then a page": (
            [*rate_limited, make_response({}, attempt=3)],
            None,
        ),
        "three failures": (
            [*timed_out, make_response({}, attempt=4)],
            "retries_exhausted",
        ),
        "cut off": (
            [make_response(first_page), make_response('{"data": [', cursor="a")],
            "unreadable_page",
        ),
        "never asked": ([make_response(first_page)], "page_not_recorded"),
        "going in circles": (
            [make_response(first_page), make_response(first_page, cursor="a")],
            "cursor_loop",
        ),
    }
    responses = [
        {**row, "pull_id": pull_id}
        for pull_id, (rows, _) in enumerate(cases.values())
        for row in rows
    ]
    pulls = (
        PageLog(table("api_responses", responses), [PAYMENTS])
        .pulls()
        .orderBy("pull_id")
        .collect()
    )
    assert [pull.failure for pull in pulls] == [
        failure for _, failure in cases.values()
    ]
    assert [pull.wait_seconds for pull in pulls] == [0, 120, 2 + 4 + 8, 0, 0, 0]


def test_retry_policy_is_configurable(table):
    failures = [
        make_response(None, attempt=attempt, status=status)
        for attempt, status in [(1, 429), (2, 500), (3, None)]
    ]
    responses_df = table(
        "api_responses", [*failures, *failures, make_response({}, attempt=4)]
    )
    [pull] = PageLog(responses_df, [PAYMENTS], RetryPolicy(4, 5, 10)).pulls().collect()
    assert (pull.failure, pull.failed_attempts, pull.wait_seconds) == (
        None,
        3,
        5 + 100 + 1000,
    )


def test_failed_source_writes_nothing_and_does_not_block_other_sources(
    spark, tmp_path, out
):
    responses = [
        make_response(make_page(make_charge("a"), more=True)),
        make_response("<html>", cursor="a"),
        make_response(make_page(make_charge("b")), pull=2),
        make_response({"results": [make_crm_contact("c1")]}, source="contacts", pull=3),
        make_response({"results": []}, source="contacts", day="2025-07-02", pull=4),
    ]
    multi_source_extract(
        spark, write_tables(tmp_path, api_responses=responses), output_dir=out
    )
    assert not list_data_files(f"{out}/payments_raw")
    assert {file.parts[0] for file in list_data_files(f"{out}/contacts_raw")} == {
        "_partition_date=2025-07-01"
    }
    failed_df = spark.read.parquet(f"{out}/extract_report").filter("NOT succeeded")
    assert failed_df.select("source_name", "failures").collect() == [
        ("payments", ["unreadable_page"])
    ]


def test_ingests_custom_source_from_declaration(table, out):
    reviews_source = PagedSource(
        "reviews",
        "items",
        NextPageCursor(("meta", "next")),
        "stars int",
        {"rating": "stars * 20"},
        "rating > 20",
    )
    responses = [
        make_response(
            {"items": [{"stars": 5}, {"stars": 1}], "meta": {"next": 2}},
            source="reviews",
        ),
        make_response({"items": [{"stars": 5}]}, cursor="2", source="reviews"),
    ]
    assert (
        ingest(table("api_responses", responses), reviews_source, out).collect()
        == [(100, "reviews", date(2025, 7, 1))] * 2
    )


def test_staging_keeps_latest_ingested_record(spark, table, out):
    def make_charge_version(cents):
        return make_charge("a", amount=cents, created=None)

    responses = [
        make_response(make_page(make_charge_version(100)), pull=9),
        make_response(
            make_page(make_charge_version(200), make_charge_version(300)),
            day="2025-07-02",
            pull=1,
        ),
    ]
    ingest(table("api_responses", responses), PAYMENTS, out)
    stage_payments(spark, out)
    assert spark.sql("SELECT amount FROM stg_payments").collect() == [(3,)]


@pytest.mark.parametrize(
    ("job", "source", "body"),
    [
        (
            ingest_payments,
            "payments",
            lambda record_id: make_page(make_charge(record_id)),
        ),
        (
            multi_source_extract,
            "payments",
            lambda record_id: make_page(make_charge(record_id)),
        ),
        (
            ingest_contacts,
            "contacts",
            lambda record_id: {"results": [make_crm_contact(record_id)]},
        ),
        (
            custom_source_ingest,
            "tickets",
            lambda record_id: {"tickets": [{"id": record_id}]},
        ),
    ],
)
def test_same_day_batches_are_appended_idempotently(
    spark, tmp_path, out, job, source, body
):
    for record_id in "aba":
        job(
            spark,
            write_tables(
                tmp_path, api_responses=[make_response(body(record_id), source=source)]
            ),
            output_dir=out,
        )
    assert sorted(
        row[0] for row in spark.read.parquet(f"{out}/{source}_raw").collect()
    ) == ["a", "b"]
