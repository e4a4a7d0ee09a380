"""Declarations of the paginated API sources.

Each source defines only its page format. Pagination, retries, failure handling and loading are shared, so adding
a source only requires a new :class:`PagedSource`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.times import DAY


@dataclass(frozen=True)
class NextPageCursor:
    """Pagination strategy that reads the next cursor from a nested key path in the page."""

    path: tuple[str, ...]

    def page_fields(self, records_key: str) -> str:
        """Return the minimal DDL schema needed to count a page's records and extract its cursor."""
        cursor_ddl = reduce(
            lambda inner, key: f"`{key}` struct<{inner}>",
            self.path[-2::-1],
            f"`{self.path[-1]}` string",
        )
        return f"`{records_key}` array<struct<>>, {cursor_ddl}"

    def of_pages(self, page: Column, records_key: str) -> Column:
        """Extract the next cursor from a column of parsed pages."""
        return reduce(lambda value, key: value[key], self.path, page)

    def of_one_page(self, page: dict, records_key: str) -> object:
        """Extract the next cursor from a single fetched page."""
        return reduce(
            lambda value, key: value.get(key) if isinstance(value, dict) else None,
            self.path,
            page,
        )


@dataclass(frozen=True)
class LastRecordCursor:
    """Pagination strategy that uses the last record's ``id_key`` as the next cursor while ``more_key`` is true."""

    id_key: str
    more_key: str

    def page_fields(self, records_key: str) -> str:
        return f"`{records_key}` array<struct<`{self.id_key}` string>>, `{self.more_key}` boolean"

    def of_pages(self, page: Column, records_key: str) -> Column:
        return F.when(
            page[self.more_key],
            F.try_element_at(page[records_key], F.lit(-1))[self.id_key],
        )

    def of_one_page(self, page: dict, records_key: str) -> object:
        match page.get(records_key):
            case [*_, dict(last_record)] if page.get(self.more_key):
                return last_record.get(self.id_key)
        return None


@dataclass(frozen=True)
class PagedSource:
    """An API source that returns paginated JSON.

    Attributes:
        name: The ``source_name``. The source's raw table is ``<name>_raw``.
        records_key: The key that holds the list of records in a page.
        cursor: The pagination strategy.
        record_schema: The DDL schema of a record. Undeclared keys are ignored and values that cannot be cast become
            null. A ``variant`` key is SQL null only when missing, which distinguishes missing keys from JSON null.
        fields: Maps each raw column to a SQL expression over the record's keys.
        keep: A SQL predicate on the raw columns and ``_partition_date`` that a record must satisfy.
    """

    name: str
    records_key: str
    cursor: NextPageCursor | LastRecordCursor
    record_schema: str
    fields: Mapping[str, str]
    keep: str = "true"


def _cast_with_default(key: str, data_type: str, default: str) -> str:
    return f"if({key} IS NULL, {default}, try_cast({key} AS {data_type}))"


def _from_cents(cents: str) -> str:
    return f"try_cast({cents} * 0.01 AS {AMOUNT_TYPE})"


def _lookback_filter(lookback_days: int) -> str:
    """Build a SQL predicate for charges created on the run date (UTC) or within the lookback window.

    Charges with a null ``created_at`` are kept so that validation can count them.
    """
    age_days = f"unix_date(_partition_date) - floor(created_at / {DAY})"
    return f"created_at IS NULL OR {age_days} BETWEEN 0 AND {lookback_days}"


PAYMENTS = PagedSource(
    name="payments",
    records_key="data",
    cursor=LastRecordCursor(id_key="id", more_key="has_more"),
    record_schema="""
        id string, customer string, amount bigint, amount_refunded variant, currency string, status string,
        paid boolean, refunded variant, description string, receipt_email string, failure_code string,
        failure_message string, created bigint""",
    fields={
        "payment_id": "id",
        "customer_id": "customer",
        "amount": _from_cents("amount"),
        "amount_refunded": _from_cents(
            _cast_with_default("amount_refunded", "bigint", "0")
        ),
        "currency": "upper(currency)",
        "status": "status",
        "paid": "paid",
        "refunded": _cast_with_default("refunded", "boolean", "false"),
        "description": "description",
        "receipt_email": "receipt_email",
        "failure_code": "failure_code",
        "failure_message": "failure_message",
        "created_at": "created",
    },
    keep=_lookback_filter(0),
)


def payments_with_lookback(days: int) -> PagedSource:
    """Return a payments source that also reloads the ``days`` before the run date to capture late settlements."""
    return replace(PAYMENTS, keep=_lookback_filter(days))


# Raw contact column -> CRM property name.
CONTACT_PROPERTIES = {
    "email": "email",
    "first_name": "firstname",
    "last_name": "lastname",
    "phone": "phone",
    "company": "company",
    "lifecycle_stage": "lifecyclestage",
    "lead_status": "hs_lead_status",
    "country": "country",
    "city": "city",
    "acquisition_channel": "hs_analytics_source",
    "owner_id": "hubspot_owner_id",
    "created_at": "createdate",
    "updated_at": "lastmodifieddate",
}

CONTACTS = PagedSource(
    name="contacts",
    records_key="results",
    cursor=NextPageCursor(("paging", "next", "after")),
    record_schema="id string, properties struct<{}>".format(
        ", ".join(f"{name} string" for name in CONTACT_PROPERTIES.values())
    ),
    fields={
        "customer_id": "id",
        **{column: f"properties.{name}" for column, name in CONTACT_PROPERTIES.items()},
    },
)

TICKETS = PagedSource(
    name="tickets",
    records_key="tickets",
    cursor=NextPageCursor(("next_page",)),
    record_schema="""
        id string, subject string, status string, priority bigint, requester struct<email string>,
        tags array<string>, created_at string""",
    fields={
        "ticket_id": "id",
        "subject": "subject",
        "status": "status",
        "priority": "priority",
        "requester_email": "requester.email",
        "tags": "tags",
        "created_at": "created_at",
    },
)

ALL_SOURCES = (PAYMENTS, CONTACTS, TICKETS)
