"""Tests for live extraction and notifications. Services are stubbed with fake URLs, keys and responses; no network is used."""

import io
import json
from datetime import date
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tallyhouse.plans import notices
from tallyhouse.plans.ingest import ingest_payments
from tallyhouse.session import create_small_df
from tallyhouse.sources import live
from tallyhouse.sources.declarations import PAYMENTS
from tallyhouse.sources.live import (
    Fetcher,
    contacts_endpoint,
    extract_live,
    payments_endpoint,
    get_pending_pulls,
    plan_pulls,
)
from tallyhouse.sources.paging import PageLog
from tests.rows import make_charge, make_response

DAY = date(2025, 7, 1)
ENDPOINTS = [
    payments_endpoint("https://pay.invalid/charges"),
    contacts_endpoint("https://crm.invalid/contacts"),
]


def walk(source, responses):
    """Run one pull against stubbed responses; return the logged (cursor, attempt) pairs, queries and sleep durations."""
    queries, delays = [], []

    def fake_get(url, api_key):
        queries.append(dict(parse_qsl(urlsplit(url).query)))
        status, body = responses.pop(0)
        return status, body if isinstance(body, str | None) else json.dumps(body)

    fetcher = Fetcher(
        ENDPOINTS,
        connections=2,
        requests_per_second=4,
        api_key=lambda *_: "key",
        get=fake_get,
        sleep=delays.append,
    )
    pull = {
        "source_name": source,
        "account": "main",
        "run_date": DAY,
        "request_cursor": "",
        "attempt": 1,
    }
    return (
        [(row["request_cursor"], row["attempt"]) for row in fetcher.walk(pull)],
        queries,
        delays,
    )


def test_fetcher_throttles_retries_and_paginates():
    responses = [
        (429, None),
        (200, {"data": [make_charge("a")], "has_more": True}),
        (None, None),
        (500, None),
        (200, {}),
    ]
    attempts, queries, delays = walk("payments", responses)
    assert attempts == [("", 1), ("", 2), ("a", 1), ("a", 2), ("a", 3)]
    assert delays == [0.5, 60, 0.5, 0.5, 2, 0.5, 4, 0.5]
    assert queries[-1] == {
        "limit": "100",
        "created[gte]": "1751328000",
        "created[lt]": "1751414400",
        "starting_after": "a",
    }


@pytest.mark.parametrize(
    "answers",
    [
        [(401, None)] * 3,
        [(200, "<html>")],
        [(200, [])],
        [(200, {"paging": {"next": {"after": 7}}})] * 2,
    ],
    ids=["refused", "not json", "not an object", "loop"],
)
def test_fetcher_aborts_pull_on_unrecoverable_error(answers):
    attempts, queries, _ = walk("contacts", list(answers))
    assert len(attempts) == len(answers)
    assert "lifecyclestage" in queries[0]["properties"].split(",")


def test_pulls_resume_after_last_logged_response(spark, table):
    page_with_more = {"data": [make_charge("a")], "has_more": True}
    responses = [
        make_response({}, pull=1),
        make_response(page_with_more, pull=2),
        make_response(page_with_more, pull=3),
        make_response(None, cursor="a", status=500, pull=3),
        *(
            make_response(None, attempt=attempt, status=500, pull=4)
            for attempt in (1, 2, 3)
        ),
        make_response(page_with_more, pull=5),
        make_response(page_with_more, cursor="a", pull=5),
    ]
    pulls_df = create_small_df(
        spark,
        [("payments", DAY, pull_id) for pull_id in range(6)],
        "source_name string, run_date date, pull_id bigint",
    )
    pending_df = get_pending_pulls(
        pulls_df, PageLog(table("api_responses", responses), [PAYMENTS])
    )
    requests = pending_df.select("pull_id", "request_cursor", "attempt").collect()
    assert sorted(requests) == [(0, "", 1), (2, "a", 1), (3, "a", 2)]


def test_executors_fetch_each_day_once_across_overlapping_ranges(spark, out):
    def fake_get(url, api_key):
        query = dict(parse_qsl(urlsplit(url).query))
        cursor = query.get("starting_after", "")
        record = {"id": f"{cursor}{api_key}", "created": int(query["created[gte]"])}
        return 200, json.dumps({"data": [record], "has_more": not cursor})

    fetcher = Fetcher(
        ENDPOINTS[:1],
        connections=2,
        api_key=lambda _, account: account,
        get=fake_get,
        sleep=lambda _: None,
    )
    accounts_df = create_small_df(
        spark,
        [("payments", "x"), ("payments", "y")],
        "source_name string, account string",
    )
    for end_date in (date(2025, 7, 2), date(2025, 7, 3)):
        report_df = extract_live(
            plan_pulls(accounts_df, DAY, end_date), f"{out}/api_responses", fetcher
        )
    assert (
        report_df.select("pulls", "succeeded", "records").collect()
        == [(2, True, 4)] * 3
    )
    assert spark.read.parquet(f"{out}/api_responses").count() == 12
    assert sorted(
        row.payment_id for row in ingest_payments(spark, out).collect()
    ) == sorted(["x", "xx", "y", "yy"] * 3)


def test_account_failure_is_isolated_and_resume_skips_committed_requests(
    spark, tmp_path, monkeypatch
):
    requests_path = tmp_path / "requests"
    original_record_responses = live.record_responses
    allowed_commits = iter(range(1))

    def fake_get(url, api_key):
        cursor = dict(parse_qsl(urlsplit(url).query)).get("starting_after", "")
        with requests_path.open("a") as requests_file:
            requests_file.write(f"{api_key}:{cursor}\n")
        return 200, json.dumps(
            {"data": [{"id": f"{cursor}+"}], "has_more": len(cursor) < 2}
        )

    def fail_after_first_commit(responses, log_path):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        return original_record_responses(responses, log_path)

    def get_api_key(_, account):
        return {"x": "x", "y": "y"}[account]

    fetcher = Fetcher(
        ENDPOINTS[:1],
        connections=1,
        requests_per_commit=4,
        api_key=get_api_key,
        get=fake_get,
        sleep=lambda _: 0,
    )
    accounts_df = create_small_df(
        spark,
        [("payments", name) for name in "xyz"],
        "source_name string, account string",
    )
    pulls_df = plan_pulls(accounts_df, DAY, DAY)
    log_path = f"{tmp_path}/api_responses"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(live, "record_responses", fail_after_first_commit)
        extract_live(pulls_df, log_path, fetcher)
    assert spark.read.parquet(log_path).count() == 4
    assert extract_live(pulls_df, log_path, fetcher).select(
        "pulls", "failed_pulls"
    ).collect() == [(3, 1)]
    assert sorted(requests_path.read_text().split()) == [
        "x:",
        "x:+",
        "x:++",
        "y:",
        "y:+",
        "y:++",
    ]


def test_http_get_returns_failures_instead_of_raising(monkeypatch):
    monkeypatch.setenv("PAYMENTS_API_KEY_MAIN", "made-up-key")
    errors = [HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), TimeoutError()]
    requests = []

    def failing_urlopen(request, timeout):
        requests.append(request)
        raise errors.pop(0)

    monkeypatch.setattr(live, "urlopen", failing_urlopen)
    api_key = live.key_from_environment("payments", "main")
    assert [live.http_get("https://pay.invalid", api_key) for _ in range(2)] == [
        (429, "slow down"),
        (None, None),
    ]
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_failed_notification_does_not_raise(monkeypatch):
    payloads = []

    def failing_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        raise URLError("unreachable")

    monkeypatch.setattr(notices, "urlopen", failing_urlopen)
    assert not notices.send_notice("hello")
    assert not notices.send_notice("hello", "https://chat.invalid/hook")
    assert payloads == [{"text": "hello"}]
