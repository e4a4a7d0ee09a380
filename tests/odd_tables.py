"""Small edge-case input tables with ties, boundary values, nulls, duplicates and skewed keys.

All names, addresses and malformed payloads are synthetic. Values are sampled from small pools so that timestamp
ties and exact window boundaries occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

CUSTOMERS = ["", "Zoë", "zoe", "客户", *(f"c{i}" for i in range(24))]
ADDRESSES = [
    None,
    "",
    " \t",
    "\u3000A@x.example ",
    "a@x.example",
    *(f"u{i}@x.example" for i in range(400)),
]
STAGES = [
    None,
    "Lead",
    "lead",
    "subscriber",
    "OPPORTUNITY",
    "customer",
    "customer ",
    "evangelist",
    "salesqualifiedlead",
]
SOURCE_CODES = [
    None,
    "",
    "SOCIAL",
    "social_media",
    "Referrals",
    " referrals",
    "PAID_SEARCH",
    "EMAIL_MARKETING",
]
WEB_CHANNELS = [
    None,
    "",
    "Email",
    "email",
    "direct",
    "paid_search",
    "other",
    "unattributed",
]
EVENT_NAMES = [
    None,
    "session_start",
    "session_start",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "Purchase",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-01",
    "2025-03-01T10:00:00+02:00",
    "2025-03-01T24:00:00Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01T10:00:00.Z",
]
# March intentionally has no payments. The dates fall on reporting period and window boundaries.
DAYS_BY_MONTH = {
    1: [1, 31],
    2: [7],
    4: [1, 30],
    5: [1, 8, 9, 14, 15, 30, 31],
    6: [1, 7, 15, 16, 29, 30],
    7: [2],
}
DAYS = [
    date(2024, 12, 31),
    *(date(2025, month, day) for month, days in DAYS_BY_MONTH.items() for day in days),
]
SECONDS = [0, 0, 1, 1799, 1800, 3599, 3600, 3601, 5400, 43200, 86399]
SNAPSHOTS = [
    date(2025, month, day)
    for month, day in [(1, 15), (2, 28), (3, 15), (4, 30), (5, 31), (6, 15), (6, 30)]
]


def make_timestamp(day: date, seconds: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        seconds=seconds
    )


class EdgeCaseTableGenerator(random.Random):
    """Generate all input tables from one seed. Rows with the same ID and load time are always exact duplicates."""

    def tables(self) -> dict[str, list[dict]]:
        payments = self.payments()
        return {
            "payments_raw": payments,
            "contacts_raw": self.contacts(),
            "shop_orders_raw": self.orders(payments),
            "web_events_raw": self.web_events(),
            "email_events_raw": self.email_events(),
            "ad_spend_raw": self.ad_spend(),
            "api_responses": self.responses(),
            "landed_records": self.landed(),
            "email_campaigns": [
                {"campaign_id": n, "campaign_name": self.choice([None, "Spring"])}
                for n in range(4)
            ],
            "fx_rates": [
                {
                    "rate_date": day,
                    "currency": currency,
                    "usd_rate": Decimal(self.choice(["0.5", "1.085", "1.234567"])),
                }
                for currency in ("EUR", "gbp", "USD")
                for day in self.sample(DAYS[2:-2], 5)
            ],
            "subscriptions_raw": self.subscriptions(),
        }

    def customer(self) -> str | None:
        return self.choice(
            ["c0", self.choice([None, "stranger", *CUSTOMERS]), self.choice(CUSTOMERS)]
        )

    def moment(self) -> datetime:
        return make_timestamp(self.choice(DAYS), self.choice(SECONDS))

    def money(self) -> Decimal:
        return Decimal(self.choice(["10.00", "10.00", "10.01", "25.55", "0.00"]))

    def loads(self, initial_row: dict, generate_fields, day: date) -> list[dict]:
        """Return a row's initial load on ``day`` and any later loads, each of which resamples one field."""
        rows = []
        row = initial_row
        run_date = day
        loaded_at = make_timestamp(
            day + timedelta(1), self.choice([21600, 27000, 27001])
        )
        for _ in range(self.choice([1, 1, 2, 4])):
            rows += [
                {**row, "_partition_date": run_date, "_loaded_at": loaded_at}
            ] * self.choice([1, 1, 1, 2])
            row = {**row, **dict([self.choice(list(generate_fields().items()))])}
            delay = timedelta(self.choice([0, 1, 2, 3, 20]))
            run_date += self.choice([delay, delay, timedelta(-3)])
            loaded_at += delay or timedelta(hours=6)
        return rows

    def payments(self) -> list[dict]:
        def generate_fields() -> dict:
            row = {
                "customer_id": self.customer(),
                "amount": self.money() * self.choice([1] * 9 + [-7]),
                "amount_refunded": self.choice([Decimal(0), Decimal(0), self.money()]),
                "currency": self.choice(
                    ["usd", "USD", "USD", "Eur", "EUR", "GBP", "usd ", ""]
                ),
                "status": self.choice(
                    ["succeeded"] * 5
                    + [
                        "SUCCEEDED",
                        "succeeded ",
                        "Pending",
                        "pending",
                        "failed",
                        "Failed",
                    ]
                ),
                "paid": self.random() < 0.8,
                "refunded": self.random() < 0.2,
                "created_at": int(self.moment().timestamp()),
            }
            return {
                name: None if self.random() < 0.02 else value
                for name, value in row.items()
            }

        rows = []
        for i in range(700):
            row = {
                "payment_id": f"p{i}",
                "source_name": "payments",
                **generate_fields(),
            }
            row["failure_code"] = self.choice([None, "declined", "Declined"])
            row["receipt_email"] = self.choice(
                ADDRESSES[: self.choice([3, 3, 3, 3, 60])]
            )
            day = datetime.fromtimestamp(
                row["created_at"] or make_timestamp(DAYS[5]).timestamp(), UTC
            ).date()
            rows += self.loads(
                row, generate_fields, day + timedelta(self.choice([0, 0, 0, 1, 2, 3]))
            )
        return rows

    def time_text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        timestamp = make_timestamp(
            self.choice([DAYS[0], DAYS[6], self.choice(DAYS)]), self.choice(SECONDS)
        )
        return f"{timestamp:%Y-%m-%dT%H:%M:%S}{self.choice(['', '', '.0', '.5', '.0000009', '.999999999'])}Z"

    def contacts(self) -> list[dict]:
        def generate_fields() -> dict:
            return {
                "email": self.choice(ADDRESSES[: self.choice([8, 60, 400])]),
                "first_name": self.choice([None, "", " Åsa\r\n", " Bo"]),
                "company": self.choice([None, "", 'A "B", C']),
                "lifecycle_stage": self.choice(STAGES),
                "lead_status": self.choice([None, "", "NEW", "new"]),
                "country": self.choice([None, "", "ÉIRE", "éire", "Éire "]),
                "acquisition_channel": self.choice(SOURCE_CODES),
                "owner_id": self.choice([None, "7"]),
                "created_at": self.time_text(),
            }

        rows = []
        for customer in CUSTOMERS:
            row = {
                "customer_id": customer,
                "source_name": "contacts",
                "updated_at": self.time_text(),
                **generate_fields(),
            }
            for day in SNAPSHOTS:
                for load_index in range(
                    30 if customer == "c0" else self.choice([0, 1, 1, 1, 2])
                ):
                    updates = self.choice(
                        [
                            {},
                            {"lifecycle_stage": self.choice(STAGES)},
                            dict([self.choice(list(generate_fields().items()))]),
                        ]
                    )
                    row = {
                        **row,
                        **updates,
                        **self.choice([{}, {"updated_at": self.time_text()}]),
                    }
                    load_metadata = {
                        "_partition_date": day,
                        "_loaded_at": make_timestamp(
                            day + timedelta(1), 21600 + load_index
                        ),
                    }
                    rows += [{**row, **load_metadata}] * self.choice([1, 1, 2])
        return rows

    def orders(self, payments: list[dict]) -> list[dict]:
        def generate_fields() -> dict:
            charge = self.choice(
                [payments[0], self.choice(payments), self.choice(payments)]
            )
            seconds_before_charge = self.choice([-0.5, 0, 0.5, 60, 86400, 86400.5])
            return {
                "customer_id": self.customer(),
                "payment_id": self.choice(
                    [None, "unknown", *[charge["payment_id"]] * 6]
                ),
                "total_price": self.choice(
                    [None, self.money(), charge["amount"], charge["amount"]]
                ),
                "currency": self.choice([None, "usd", *[charge["currency"]] * 4]),
                "order_status": self.choice(
                    [None, "open", "fulfilled", "Cancelled", "cancelled "]
                ),
                "created_at": charge["created_at"]
                and datetime.fromtimestamp(
                    charge["created_at"] - seconds_before_charge, UTC
                ),
            }

        return [
            row
            for n in range(200)
            for row in self.loads(
                {"order_id": n, **generate_fields()}, generate_fields, self.choice(DAYS)
            )
        ]

    def web_events(self) -> list[dict]:
        def generate_fields() -> dict:
            session = self.choice([0, self.randrange(120), self.randrange(120)])
            day = self.choice(DAYS) if session == 0 else DAYS[session % len(DAYS)]
            return {
                "session_id": None if session == 1 else f"s{session}",
                "visitor_id": None if session == 2 else f"v{session % 40}",
                "customer_id": self.choice([None, self.customer()]),
                "event_name": self.choice(EVENT_NAMES),
                "event_at": make_timestamp(
                    day, self.choice(SECONDS) + self.choice([0, 0, 0, 1e-6])
                ),
                "channel": self.choice(WEB_CHANNELS),
            }

        return [
            row
            for n in range(-5, 1200)
            for row in self.loads(
                {"event_id": n, **generate_fields()}, generate_fields, self.choice(DAYS)
            )
        ]

    def email_events(self) -> list[dict]:
        def generate_fields() -> dict:
            return {
                "campaign_id": self.choice([None, 0, 1, 1, 2, 99]),
                "email": self.choice(ADDRESSES[:14]),
                "activity": self.choice(
                    ["sent", "SENT", "sent ", "open", "Click", "bounce", "unsubscribe"]
                ),
                "occurred_at": self.moment(),
            }

        return [
            row
            for n in range(300)
            for row in self.loads(
                {"activity_id": n, **generate_fields()},
                generate_fields,
                self.choice(DAYS),
            )
        ]

    def ad_spend(self) -> list[dict]:
        def generate_fields() -> dict:
            return {
                "spend_date": self.choice([*DAYS, date(2025, 3, 3)]),
                "channel": self.choice(WEB_CHANNELS),
                "spend": self.choice([None, self.money(), self.money(), -self.money()]),
            }

        return [
            row
            for n in range(60)
            for row in self.loads(
                {"spend_id": n, **generate_fields()}, generate_fields, self.choice(DAYS)
            )
        ]

    def subscriptions(self) -> list[dict]:
        def generate_period_boundary() -> datetime | None:
            return self.choice(
                [
                    None,
                    self.moment(),
                    self.moment(),
                    make_timestamp(date(2025, self.randint(1, 8), 1)),
                ]
            )

        def generate_fields() -> dict:
            return {
                "customer_id": self.customer(),
                "plan": self.choice([None, "", "Grove", "grove", "Érable", "Sprout "]),
                "price": self.choice(
                    [None, self.money(), self.money(), Decimal("0.06"), -self.money()]
                ),
                "currency": self.choice([None, "usd", "USD", "eur"]),
                "billing_interval": self.choice(
                    [None, "day", "Week", "month", "YEAR", "decade"]
                ),
                "interval_count": self.choice([None, 0, 1, 1, 3]),
                "started_at": generate_period_boundary(),
                "ended_at": generate_period_boundary(),
            }

        initial_rows = ({"subscription_id": n, **generate_fields()} for n in range(300))
        return [
            row
            for initial_row in initial_rows
            for row in self.loads(initial_row, generate_fields, self.choice(DAYS))
        ]

    def record(
        self, source: str, day: date, record_number: int, inject_null: bool
    ) -> dict:
        if source == "payments":
            fields = {
                "amount": self.choice([0, 999, 123456789012]),
                "currency": "usd",
                "status": "Succeeded",
                "paid": True,
            }
            fields["created"] = int(
                make_timestamp(day, self.choice([-1, 0, 5, 86399, 86400])).timestamp()
            )
            fields |= self.choice(
                [
                    {},
                    {"refunded": True, "amount_refunded": 0},
                    {"extra": {"refunded": None, "amount": 1}},
                ]
            )
        elif source == "contacts":
            fields = {
                "email": ' "Å"\\@x.example\n',
                "lifecyclestage": self.choice(["lead", "Customer", None]),
            }
            fields |= {
                "createdate": "2024-01-01T00:00:00Z",
                "lastmodifieddate": self.time_text(),
            }
        else:
            fields = {
                "subject": "😀",
                "priority": 2,
                "requester": self.choice([None, {}, {"email": "A@x.example"}]),
            }
            fields["tags"] = self.choice([[], ["b", None, "a"]])
        if inject_null:
            fields[self.choice([*fields, "refunded", "amount_refunded"])] = None
        return {
            "id": f"r{record_number}",
            **({"properties": fields} if source == "contacts" else fields),
        }

    def pull(self, source: str, day: date, failure_mode: str | None) -> list[dict]:
        """Generate the responses for one paginated pull with retries. ``failure_mode`` selects the fault to inject."""
        record_numbers = iter(self.sample(range(40), 40))
        page_count = self.choice([1, 2, 6])
        cursor = ""
        rows = []
        for page in range(page_count):
            record_count = (
                self.choice([1, 5])
                if page < page_count - 1 or failure_mode
                else self.choice([0, 3])
            )
            records = [
                self.record(
                    source,
                    day,
                    next(record_numbers),
                    failure_mode == "faulty" and self.random() < 0.2,
                )
                for _ in range(record_count)
            ]
            has_more = page < page_count - 1 or failure_mode in ("unrecorded", "loop")
            if failure_mode == "loop" and page == page_count - 1 and cursor:
                records[-1]["id"] = cursor
            next_cursor = records[-1]["id"] if has_more else self.choice([None, ""])
            body = {
                "payments": {"data": records, "has_more": has_more or not records},
                "contacts": {
                    "results": records,
                    "paging": {"next": {"after": next_cursor}},
                },
                "tickets": (
                    {"tickets": records, "next_page": next_cursor} if records else {}
                ),
            }[source]
            text = json.dumps(body)
            if failure_mode == "unreadable" and page == page_count - 1:
                text = self.choice(
                    [text[:-1], f"[{text}]", f"{text} and more", "<html>", "", None]
                )
            failed_attempts = (
                3
                if failure_mode == "exhausted" and page == page_count - 1
                else self.choice([0, 0, 1, 2])
            )
            attempts = [
                (self.choice([429, 500, None]), '{"error": true}')
                for _ in range(failed_attempts)
            ]
            attempts += [(200, text), *self.choice([[], [(200, "{}")], [(503, None)]])]
            for attempt, (status, response_body) in enumerate(attempts, start=1):
                response = {
                    "request_cursor": cursor,
                    "attempt": attempt,
                    "http_status": status,
                    "response_body": response_body,
                }
                rows += [response] * self.choice([1, 1, 2])
            cursor = next_cursor
        orphan_response = {**rows[-1], "request_cursor": "nowhere"}
        return (
            [orphan_response]
            if failure_mode == "no_start"
            else [*rows, orphan_response]
        )

    def responses(self) -> list[dict]:
        failure_modes = [
            "unrecorded",
            "loop",
            "unreadable",
            "exhausted",
            "no_start",
            "faulty",
            "faulty",
            *[None] * 8,
        ]
        self.shuffle(failure_modes)
        rows = []
        for day in (date(2025, 7, 1) + timedelta(offset) for offset in range(5)):
            for source in ("payments", "contacts", "tickets"):
                for failure_mode in (None, None, failure_modes.pop()):
                    pull_metadata = {
                        "pull_id": len(rows),
                        "source_name": source,
                        "run_date": day,
                        "fetched_at": make_timestamp(day),
                    }
                    rows += [
                        {**pull_metadata, **response}
                        for response in self.pull(source, day, failure_mode)
                    ]
        return [*rows, {**rows[0], "pull_id": -1, "source_name": "unknown"}]

    def line(self, source: str, drifted: bool) -> str:
        fields = {
            "payments": {
                "payment_id": '"p"',
                "amount": "1.0",
                "currency": '""',
                "status": '"x"',
                "created_at": "17",
                "paid": "true",
            },
            "contacts": {
                "customer_id": '"c"',
                "email": '"e"',
                "created_at": json.dumps(self.time_text() or ""),
            },
            "odd source/..": {
                "a.b": "1",
                "A.B": "[1]",
                "": "null",
                "_loaded_at": '{"x": 1}',
                "`q`": "2",
            },
        }[source]
        if drifted:
            drifted_field = self.choice(list(fields))
            values = [
                "null",
                "1",
                "1e2",
                "17.0",
                '"1"',
                "9223372036854775808",
                "false",
                "[]",
                "{}",
            ]
            fields = {
                (
                    key.upper() if key == drifted_field and self.random() < 0.3 else key
                ): value
                for key, value in fields.items()
            }
            fields |= self.choice([{}, {drifted_field: self.choice(values)}])
        return (
            " {"
            + ", ".join(f'"{key}": {value}' for key, value in fields.items())
            + "}\n"
        )

    def landed(self) -> list[dict]:
        rows = []
        for day_index, day in enumerate(
            date(2025, 7, 9) + timedelta(offset) for offset in range(6)
        ):
            for source in ("payments", "contacts", "odd source/.."):
                line_count = self.choice([0, 1, 15, 19]) if day_index in (1, 4) else 59
                lines = [
                    self.line(source, drifted=day_index > 0 and i < 2)
                    for i in range(line_count)
                ]
                if line_count or day_index == 4:
                    lines.append(
                        self.choice(
                            [
                                "",
                                "[]",
                                "{}",
                                "null",
                                '{"a": 1',
                                '{"a": 1} x',
                                "{'a': 1}",
                                '{"a": 1}}',
                            ]
                        )
                    )
                batch_metadata = {"source_name": source, "run_date": day}
                rows += [
                    {
                        **batch_metadata,
                        "landed_at": make_timestamp(day, self.randrange(200_000)),
                        "payload": line,
                    }
                    for line in lines
                ]
        return [{"record_id": record_id, **row} for record_id, row in enumerate(rows)]
