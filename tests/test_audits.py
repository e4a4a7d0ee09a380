"""Test the audit jobs against hand-calculated results on a small synthetic dataset with data quality issues."""

from datetime import date

import pytest

from tallyhouse.catalog import JOBS
from tests.rows import make_contact, make_payment, make_load_metadata
from tests.support import write_tables


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("untidy"),
        payments_raw=[
            make_payment("first", "2025-06-01T10:00:00"),
            make_payment("refunded", "2025-06-01T10:10:00", refund=100, refunded=True),
            make_payment("cheaper", "2025-06-01T10:30:00", amount=99),
            make_payment("an hour on", "2025-06-01T11:00:00"),
            make_payment("over an hour on", "2025-06-01T12:00:01"),
            make_payment("guest", customer_id=None),
            make_payment("another guest", customer_id=None),
            make_payment(
                "late", run_date="2025-06-03", customer_id="stranger", status="pending"
            ),
            make_payment(
                "late", run_date="2025-06-04", customer_id="stranger", status="pending"
            ),
            make_payment("late", run_date="2025-06-05", customer_id="stranger"),
        ],
        contacts_raw=[
            make_contact("c1", "2025-06-01", acquisition_channel="SOCIAL"),
            make_contact(
                "c1",
                "2025-06-15",
                acquisition_channel="social",
                created_at="2025-02-30T00:00:00Z",
            ),
            make_contact(
                "c2",
                "2025-06-15",
                acquisition_channel="OFFLINE",
                updated_at="2025-06-15",
            ),
            make_contact("c3", "2025-06-15", created_at=None, updated_at="2025-06-14"),
        ],
        shop_orders_raw=[
            {
                "order_id": order_id,
                "customer_id": "c1",
                "payment_id": payment_id,
                **make_load_metadata("2025-06-01"),
            }
            for order_id, payment_id in enumerate(["first", "lost", "lost", None])
        ],
    )
    return lambda job_name: sorted(
        map(tuple, JOBS[job_name](spark, data_dir).collect()), key=repr
    )


def test_double_charge_requires_same_non_null_customer_and_amount_within_one_hour(
    audit,
):
    assert audit("double_charge_review") == [
        ("an hour on", "first", "c1", "USD", 100, 3600)
    ]


def test_channel_mapping_counts_distinct_contacts_per_case_insensitive_source_code(
    audit,
):
    assert audit("channel_mapping_audit") == [
        ("offline", 1, date(2025, 6, 15), "other"),
        ("social", 1, date(2025, 6, 1), "social_media"),
        (None, 1, date(2025, 6, 15), "other"),
    ]


def test_timestamp_audit_flags_invalid_and_date_only_values_but_not_nulls(audit):
    assert audit("unreadable_time_audit") == [
        ("created_at", "9999-99-99T99:99:99Z", 1, "2025-02-30T00:00:00Z"),
        ("updated_at", "9999-99-99", 2, "2025-06-14"),
    ]


def test_orphan_key_check_counts_staged_rows_and_ignores_null_keys(audit):
    assert audit("orphan_key_check") == [
        ("email_events", "campaign_id", "email_campaigns", 0, 0, 0),
        ("payments", "customer_id", "contacts_raw", 6, 1, 1),
        ("shop_orders", "customer_id", "contacts_raw", 4, 0, 0),
        ("shop_orders", "payment_id", "payments_raw", 3, 2, 1),
        ("web_events", "customer_id", "contacts_raw", 0, 0, 0),
    ]


def test_lookback_coverage_ignores_unchanged_reloads(audit):
    assert audit("lookback_coverage") == [
        (0, 7, 0, pytest.approx(7 / 9)),
        (2, 1, 0, pytest.approx(8 / 9)),
        (4, 0, 1, 1),
    ]
