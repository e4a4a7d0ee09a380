"""Factories for input rows. All names and addresses are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_load_metadata(run_date: str, loaded: str | None = None) -> dict:
    """Build a run's load metadata columns. The load time defaults to 06:00 UTC the next day."""
    loaded_at = (
        parse_utc(loaded) if loaded else parse_utc(run_date) + timedelta(hours=30)
    )
    return {"_partition_date": date.fromisoformat(run_date), "_loaded_at": loaded_at}


def make_payment(
    payment_id,
    created_at="2025-06-01",
    run_date=None,
    loaded=None,
    amount=100,
    refund=0,
    **overrides,
) -> dict:
    """Build a raw payment that satisfies its data contract. The run date defaults to the creation date."""
    return {
        "payment_id": payment_id,
        "customer_id": "c1",
        "amount": None if amount is None else Decimal(amount),
        "amount_refunded": None if refund is None else Decimal(refund),
        "currency": "usd",
        "status": "succeeded",
        "paid": True,
        "refunded": False,
        "created_at": created_at and int(parse_utc(created_at).timestamp()),
        "source_name": "payments",
        **make_load_metadata(run_date or created_at[:10], loaded),
        **overrides,
    }


def make_contact(
    customer_id, snapshot_date="2025-06-01", stage="lead", loaded=None, **overrides
) -> dict:
    """Build a raw contact that satisfies its data contract, last updated on its snapshot date."""
    return {
        "customer_id": customer_id,
        "email": f"{customer_id}@x.example",
        "lifecycle_stage": stage,
        "created_at": "2024-01-01T00:00:00Z",
        "updated_at": f"{snapshot_date}T00:00:00Z",
        "source_name": "contacts",
        **make_load_metadata(snapshot_date, loaded),
        **overrides,
    }


def make_charge(charge_id, day="2025-07-01", **overrides) -> dict:
    """Build a charge in the payment API's response format."""
    created = int(parse_utc(day).timestamp())
    return {
        "id": charge_id,
        "amount": 1000,
        "currency": "usd",
        "status": "succeeded",
        "paid": True,
        "created": created,
        **overrides,
    }


def make_crm_contact(contact_id, updated_date="2025-07-01", **overrides) -> dict:
    """Build a contact in the CRM API's response format."""
    timestamps = {
        "createdate": "2024-01-01T00:00:00Z",
        "lastmodifieddate": f"{updated_date}T00:00:00Z",
    }
    return {
        "id": contact_id,
        "properties": {"email": f"{contact_id}@x.example", **timestamps, **overrides},
    }


def make_response(
    body, cursor="", attempt=1, status=200, source="payments", day="2025-07-01", pull=1
) -> dict:
    """Build an API response log row. Bodies other than strings and None are serialized as JSON."""
    return {
        "pull_id": pull,
        "source_name": source,
        "run_date": date.fromisoformat(day),
        "request_cursor": cursor,
        "attempt": attempt,
        "http_status": status,
        "fetched_at": parse_utc(day),
        "response_body": (
            body if body is None or isinstance(body, str) else json.dumps(body)
        ),
    }


def make_landed_lines(source, records, day="2025-07-09") -> list[dict]:
    """Build rows of landed JSON lines. Non-string records are serialized as JSON."""
    payloads = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    batch_metadata = {
        "source_name": source,
        "run_date": date.fromisoformat(day),
        "landed_at": parse_utc(day),
    }
    return [
        {**batch_metadata, "record_id": record_id, "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]
