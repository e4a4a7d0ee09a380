"""Fetch pages from the live APIs into the response log.

Executors fetch different pulls in parallel and log every attempt, including failures; the ingest jobs read that log.
Within a pull, pages must be requested sequentially and are streamed out as they arrive. A partially logged pull
resumes from its last recorded page.
"""

from __future__ import annotations

import json
import logging
import os
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.times import utc_midnight, utc_now
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import filter_by_keys
from tallyhouse.session import prepare, create_small_df
from tallyhouse.sources.declarations import (
    CONTACT_PROPERTIES,
    CONTACTS,
    PAYMENTS,
    PagedSource,
)
from tallyhouse.sources.paging import (
    DEFAULT_POLICY,
    FIRST_CURSOR,
    PULL_KEYS,
    PageLog,
    RetryPolicy,
)
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.files import Files
from tallyhouse.storage.scratch import materialize
from tallyhouse.workers import ship_library

log = logging.getLogger(__name__)

PAGE_SIZE = 100
TIMEOUT_SECONDS = 30

_RESPONSES_PER_BATCH = 200

HttpResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class Endpoint:
    """A source's API endpoint: its URL, query parameters per run date, and cursor parameter name."""

    source: PagedSource
    url: str
    parameters: Callable[[date], Mapping[str, object]]
    cursor_parameter: str

    def page_url(self, run_date: date, cursor: str) -> str:
        """Build the request URL for a page. The first page has no cursor parameter."""
        cursor_params = {self.cursor_parameter: cursor} if cursor else {}
        return f"{self.url}?{urlencode({'limit': PAGE_SIZE, **self.parameters(run_date), **cursor_params})}"


def payments_endpoint(url: str, lookback_days: int = 0) -> Endpoint:
    """Return the endpoint that lists charges for the run date (UTC) and the preceding ``lookback_days``."""

    def build_date_range_params(run_date: date) -> dict[str, int]:
        start, end = (
            int(utc_midnight(run_date + timedelta(offset)).timestamp())
            for offset in (-lookback_days, 1)
        )
        return {"created[gte]": start, "created[lt]": end}

    return Endpoint(PAYMENTS, url, build_date_range_params, "starting_after")


def contacts_endpoint(url: str) -> Endpoint:
    """Return the endpoint that lists contacts, which serves a full snapshot regardless of the run date."""
    return Endpoint(
        CONTACTS,
        url,
        lambda _: {"properties": ",".join(CONTACT_PROPERTIES.values())},
        "after",
    )


def key_from_environment(source_name: str, account: str) -> str:
    """Read an API key from ``<SOURCE>_API_KEY_<ACCOUNT>`` on the executor to keep it out of query plans and logs."""
    return os.environ[f"{source_name}_api_key_{account}".upper()]


def http_get(url: str, api_key: str) -> HttpResponse:
    """Send a GET request and return its status and body, or ``(None, None)`` if no response is received."""
    request = Request(url, headers={"Accept": "application/json"})
    request.add_unredirected_header("Authorization", f"Bearer {api_key}")
    try:
        try:
            response = urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """Fetches API pages on the executors, with rate limiting and retries.

    Attributes:
        connections: The number of concurrent fetch tasks.
        requests_per_second: The overall rate limit, split evenly across connections.
        requests_per_commit: The maximum number of requests per connection between commits to the log.
            This bounds how many requests are repeated after a lost task or an interrupted job.
    """

    endpoints: Sequence[Endpoint]
    policy: RetryPolicy = DEFAULT_POLICY
    connections: int = 8
    requests_per_second: float = 10.0
    requests_per_commit: int = 2000
    api_key: Callable[[str, str], str] = key_from_environment
    get: Callable[[str, str], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, pending_df: DataFrame) -> DataFrame:
        """Resume the pulls from :func:`get_pending_pulls` up to the per-commit limit and return the new responses."""
        ship_library(pending_df.sparkSession)
        schema = StructType.fromDDL(SCHEMAS["api_responses"])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = (
                response
                for batch in batches
                for pull in batch.to_pylist()
                for response in self.walk(pull)
            )
            for chunk in batched(
                islice(responses, self.requests_per_commit), _RESPONSES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        partitioned_df = pending_df.repartition(
            self.connections, *PULL_KEYS
        ).sortWithinPartitions("pull_id")
        return partitioned_df.mapInArrow(fetch_partition, schema)

    def walk(self, pull: Mapping) -> Iterator[dict]:
        """Paginate through one pull until it completes or fails, yielding a log row for every attempt."""
        endpoint = next(
            candidate
            for candidate in self.endpoints
            if candidate.source.name == pull["source_name"]
        )
        cursor = pull["request_cursor"]
        attempt = pull["attempt"]
        visited = set()
        while attempt <= self.policy.max_attempts:
            self.sleep(self.connections / self.requests_per_second)
            status, body = self._request(
                pull, endpoint.page_url(pull["run_date"], cursor)
            )
            request = {**pull, "request_cursor": cursor, "attempt": attempt}
            yield {
                **request,
                "http_status": status,
                "fetched_at": utc_now(),
                "response_body": body,
            }
            if status != HTTPStatus.OK:
                self.sleep(self.policy.wait_seconds(status, attempt))
                attempt += 1
                continue
            visited.add(cursor)
            cursor = _parse_next_cursor(endpoint.source, body)
            attempt = 1
            if not cursor or cursor in visited:
                return

    def _request(self, pull: Mapping, url: str) -> HttpResponse:
        """Send a request, treating any exception as a failed attempt for this pull only.

        Only the exception type is recorded, because the message may contain an API key.
        """
        try:
            return self.get(url, self.api_key(pull["source_name"], pull["account"]))
        except Exception as error:
            log.warning(
                "a request for account %s raised %s",
                pull["account"],
                type(error).__name__,
            )
            return None, type(error).__name__


def _parse_next_cursor(source: PagedSource, body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    cursor = (
        source.cursor.of_one_page(page, source.records_key)
        if isinstance(page, dict)
        else None
    )
    return None if cursor is None else str(cursor)


def plan_pulls(accounts: DataFrame, start: date, end: date) -> DataFrame:
    """Create one pull per ``(source_name, account)`` and run date, with a deterministic ``pull_id``."""
    account_dates_df = accounts.withColumn(
        "run_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return account_dates_df.withColumn(
        "pull_id", F.xxhash64("source_name", "account", "run_date")
    )


def get_pending_pulls(
    pulls_df: DataFrame, pages: PageLog, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the unfinished pulls, each with the ``request_cursor`` and ``attempt`` to resume from.

    Completed and permanently failed pulls are excluded. Increase ``max_attempts`` to resume a pull that has
    exhausted its retries.
    """
    last_cursor_df = latest_per_key(
        pages.cursors.where("position IS NOT NULL"), PULL_KEYS, ["position"]
    )
    has_page = F.isnotnull("page_attempt")
    pending_cursor = F.coalesce("request_cursor", F.lit(FIRST_CURSOR))
    resume_df = pulls_df.join(last_cursor_df, list(PULL_KEYS), "left").select(
        *pulls_df.columns,
        F.when(has_page, F.col("next_cursor"))
        .otherwise(pending_cursor)
        .alias("request_cursor"),
        F.when(has_page, 1)
        .otherwise(F.coalesce(F.col("last_attempt") + 1, F.lit(1)))
        .alias("attempt"),
    )
    can_resume = F.isnotnull("request_cursor") & (
        F.col("attempt") <= policy.max_attempts
    )
    # Exclude cursors whose page was already fetched, as they indicate a pagination loop.
    fetched_cursors_df = pages.cursors.where(has_page).select(
        *PULL_KEYS, "request_cursor"
    )
    return resume_df.where(can_resume).join(
        fetched_cursors_df, [*PULL_KEYS, "request_cursor"], "left_anti"
    )


def record_responses(responses: DataFrame, log_path: str) -> int:
    """Write responses to new partitions of the log and return the row count.

    Append mode shares its temporary directory with earlier jobs, so it would also commit files left by a killed job.
    """
    observation = Observation()
    tagged_df = responses.withColumn("fetch", F.lit(f"run-{uuid.uuid4().hex}"))
    writer = tagged_df.observe(observation, F.count("*").alias("rows")).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        log_path, mode="overwrite", partitionBy=["run_date", "source_name", "fetch"]
    )
    return observation.get["rows"]


def extract_live(pulls_df: DataFrame, log_path: str, fetcher: Fetcher) -> DataFrame:
    """Fetch the pulls' missing pages into the log at ``log_path`` and return a summary per source and run date."""
    spark = prepare(pulls_df.sparkSession)
    sources = [endpoint.source for endpoint in fetcher.endpoints]
    Files(spark, log_path).make_folder(log_path)
    min_date, max_date = pulls_df.agg(F.min("run_date"), F.max("run_date")).first()

    def read_response_log() -> DataFrame:
        log_df = spark.read.schema(SCHEMAS["api_responses"]).parquet(log_path)
        return log_df.where(F.col("run_date").between(min_date, max_date))

    responses_df = read_response_log()
    fetched_count = fetcher.requests_per_commit
    # If the total is below the per-connection limit, no connection hit that limit and no work remains.
    while fetched_count >= fetcher.requests_per_commit:
        pending_df = materialize(
            get_pending_pulls(
                pulls_df, PageLog(responses_df, sources, fetcher.policy), fetcher.policy
            )
        )
        fetched_count = record_responses(fetcher.fetch(pending_df), log_path)
        pulls_df = pending_df.select(*pulls_df.columns)
        responses_df = filter_by_keys(read_response_log(), pulls_df, *PULL_KEYS)
    return PageLog(read_response_log(), sources, fetcher.policy).source_days()


def fetch_from_services(
    spark: SparkSession,
    data_dir: str,
    *,
    payments_url: str,
    contacts_url: str,
    start: date,
    end: date,
    accounts: Sequence[str] = ("main",),
    connections: int = 8,
    requests_per_second: float = 10.0,
    requests_per_commit: int = 2000,
    lookback_days: int = 0,
) -> DataFrame:
    """Fetch a date range from the live payment and CRM APIs into ``<data_dir>/api_responses``."""
    endpoints = [
        payments_endpoint(payments_url, lookback_days),
        contacts_endpoint(contacts_url),
    ]
    source_accounts = [
        (endpoint.source.name, account)
        for endpoint in endpoints
        for account in accounts
    ]
    pulls_df = plan_pulls(
        create_small_df(spark, source_accounts, "source_name string, account string"),
        start,
        end,
    )
    fetcher = Fetcher(
        endpoints, DEFAULT_POLICY, connections, requests_per_second, requests_per_commit
    )
    return extract_live(pulls_df, f"{data_dir}/api_responses", fetcher)
