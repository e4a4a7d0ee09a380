"""Check report outputs against hand-calculated values for a small fictional business."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tests.rows import make_contact, make_payment, make_load_metadata, parse_utc
from tests.support import write_tables

APR, MAY, JUN = (date(2025, month, 1) for month in (4, 5, 6))


def make_subscription(subscription_id, plan, price, interval, start, end=None, count=1):
    terms = {
        "plan": plan,
        "price": Decimal(price),
        "billing_interval": interval,
        "interval_count": count,
    }
    period = {"started_at": parse_utc(start), "ended_at": end and parse_utc(end)}
    return {
        "subscription_id": subscription_id,
        "customer_id": "ann",
        "currency": "usd",
        **terms,
        **period,
        **make_load_metadata("2025-06-30"),
    }


def make_order(order_id, payment_id, price, status):
    details = {"total_price": Decimal(price), "currency": "usd", "order_status": status}
    timestamps = {
        "created_at": parse_utc("2025-04-01"),
        **make_load_metadata("2025-04-01"),
    }
    return {
        "order_id": order_id,
        "customer_id": "ann",
        "payment_id": payment_id,
        **details,
        **timestamps,
    }


def make_web_event(day, channel, event_name):
    session = {
        "session_id": channel,
        "visitor_id": "v",
        "customer_id": "ann",
        "channel": channel,
    }
    return {
        "event_id": day,
        "event_name": event_name,
        "event_at": parse_utc(f"2025-04-0{day}"),
        **session,
        **make_load_metadata("2025-04-05"),
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Write the sample tables and return a function that runs a report and returns its sorted rows.

    Ann pays 100, 150 and 120 USD. Bob pays 40 USD in April and 10 EUR in June.
    Both were acquired through the email channel.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("business"),
        payments_raw=[
            make_payment("a1", "2025-04-05", customer_id="ann"),
            make_payment("a2", "2025-05-05", amount=150, refund=30, customer_id="ann"),
            make_payment("a3", "2025-06-05", amount=120, customer_id="ann"),
            make_payment("b1", "2025-04-20", amount=40, customer_id="bob"),
            make_payment(
                "b2", "2025-05-20", amount=40, customer_id="bob", status="failed"
            ),
            make_payment(
                "b3", "2025-06-21", amount=10, customer_id="bob", currency="eur"
            ),
        ],
        contacts_raw=[
            make_contact(name, "2025-03-01", acquisition_channel="EMAIL_MARKETING")
            for name in ("ann", "bob")
        ],
        ad_spend_raw=[
            {
                "spend_id": day.month,
                "spend_date": day,
                "channel": "email",
                "spend": Decimal(spend),
                **make_load_metadata(str(day)),
            }
            for day, spend in ((APR, 200), (MAY, 60))
        ],
        shop_orders_raw=[
            make_order(1, "a1", 100, "open"),
            make_order(2, "b1", 45, "open"),
            make_order(3, "lost", 5, "cancelled"),
        ],
        web_events_raw=[
            make_web_event(1, "email", "session_start"),
            make_web_event(2, "email", "view_item"),
            make_web_event(3, "email", "purchase"),
            make_web_event(4, "direct", "session_start"),
        ],
        fx_rates=[
            {"rate_date": date(2025, 6, 20), "currency": "EUR", "usd_rate": Decimal(2)}
        ],
        subscriptions_raw=[
            make_subscription(1, "Sprout", 10, "Week", "2025-04-10", "2025-05-01"),
            make_subscription(
                2, "sprout", 100, "month", "2025-05-01", "2025-06-15", count=3
            ),
            make_subscription(3, "Grove", 5, "fortnight", "2025-05-20", "2025-07-01"),
        ],
    )

    def run_report(job_name, condition="true"):
        result = JOBS[job_name](spark, data_dir).filter(condition).toArrow()
        return sorted(
            (tuple(row.values()) for row in result.to_pylist()),
            key=lambda row: repr(row[:3]),
        )

    return run_report


def test_cac_payback_converts_currencies_and_includes_spend_without_acquisitions(
    report,
):
    assert [row[1:] for row in report("cac_payback")] == [
        *[
            (APR, 0, 2, 200, 140, 0.7),
            (APR, 1, 2, 200, 260, 1.3),
            (APR, 2, 2, 200, 400, 2.0),
        ],
        *[(MAY, 0, 0, 60, 0, 0.0), (MAY, 1, 0, 60, 0, 0.0)],
    ]


def test_cac_and_roas_by_channel(report):
    assert report("cac_by_channel") == [
        (APR, "email", 200, 2, 100.0, False),
        (MAY, "email", 60, 0, None, True),
    ]
    assert [row[2:] for row in report("channel_roas")] == [
        (140, 200, 0.7),
        (120, 60, 2.0),
        (130, 0, None),
    ]


def test_usd_revenue_forward_fills_fx_rate_over_weekend(report):
    assert report("revenue_in_usd", "currency = 'EUR'") == [
        (date(2025, 6, 21), "EUR", 1, 10, 2, 20)
    ]


def test_mrr_counts_subscriptions_active_at_month_end(report):
    weekly_plan_mrr = Decimal("43.33")
    quarterly_plan_mrr = Decimal("33.33")
    assert report("subscription_mrr") == [
        (APR, "USD", 1, 0, 1, weekly_plan_mrr, 12 * weekly_plan_mrr, None),
        (MAY, "USD", 2, 1, 1, quarterly_plan_mrr, 12 * quarterly_plan_mrr, -10),
        (JUN, "USD", 1, 1, 1, 0, 0, -quarterly_plan_mrr),
    ]


def test_plan_downgrade_is_contraction_not_churn(report):
    weekly_plan_mrr = Decimal("43.33")
    quarterly_plan_mrr = Decimal("33.33")
    assert report("subscription_mrr_movements") == [
        (APR, "USD", 0, weekly_plan_mrr, 0, 0, 0, 0, weekly_plan_mrr),
        (MAY, "USD", weekly_plan_mrr, 0, 0, 0, 10, 0, quarterly_plan_mrr),
        (JUN, "USD", quarterly_plan_mrr, 0, 0, 0, 0, quarterly_plan_mrr, 0),
    ]


def test_plan_history_ignores_renewals_and_subscription_end_at_cutoff(report):
    rows = report("customer_plan_history", "customer_id = 'ann'")
    assert sorted((str(row[6].date()), row[1], row[-1]) for row in rows) == [
        ("2025-03-01", [], False),
        ("2025-04-10", ["sprout"], False),
        ("2025-05-20", ["grove", "sprout"], False),
        ("2025-06-15", ["grove"], True),
    ]


def test_monthly_mrr_arr_and_mrr_movements(report):
    assert [row[2:] for row in report("monthly_mrr_arr", "currency = 'USD'")] == [
        (140, 1680, None, None),
        (150, 1800, 10, pytest.approx(100 * 10 / 140)),
        (120, 1440, -30, -20),
    ]
    assert [row[2:] for row in report("mrr_movements", "currency = 'USD'")] == [
        (0, 140, 0, 0, 0, 0, 140),
        (140, 0, 0, 50, 0, 40, 150),
        (150, 0, 0, 0, 30, 0, 120),
    ]


def test_expansion_counts_towards_net_but_not_gross_retention(report):
    assert report("net_revenue_retention") == [
        (MAY, "USD", 140, pytest.approx(100 / 140), pytest.approx(150 / 140)),
        (JUN, "USD", 150, 0.8, 0.8),
    ]


def test_ltv_cohort_retention_churn_and_at_risk_customers(report):
    payment_date_range = date(2025, 4, 5), date(2025, 6, 5)
    assert report("customer_ltv", "customer_id = 'ann'") == [
        ("ann", "USD", 3, 340, pytest.approx(340 / 3), *payment_date_range, 3)
    ]
    assert [row[1:] for row in report("cohort_retention")] == [
        (0, 2, 2, 1, 140, 70),
        (1, 2, 1, 0.5, 120, 130),
        (2, 2, 2, 1, 130, 195),
    ]
    assert report("monthly_churn") == [
        (MAY, 2, 1, 1, 0, 0, 0.5),
        (JUN, 1, 2, 0, 0, 1, 0),
    ]
    assert [row[2:5] for row in report("at_risk_customers")] == [
        (25, "active", 0),
        (9, "active", 0),
    ]


def test_daily_order_counts_and_payment_reconciliation(report):
    assert report("daily_order_counts") == [(APR, "USD", 3, 1, 1, 150, 145)]
    outcomes = [row[2:4] for row in report("order_payment_reconciliation")]
    assert outcomes == [
        ("matched", 0),
        ("amount_mismatch", 5),
        ("unknown_payment", None),
    ]


def test_attribution_credits_only_first_payment_and_funnel_stops_at_skipped_step(
    report,
):
    attributed_rows = [("direct", 0, 100, 50), ("email", 100, 0, 50)]
    assert report("touch_attribution") == [
        *attributed_rows,
        ("unattributed", 290, 290, 290),
    ]
    assert report("web_channel_funnel", "channel = 'email'") == [
        (APR, "email", 1, 1, 0, 0, 0, 0)
    ]
