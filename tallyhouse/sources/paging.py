"""Extract records from the API response log.

A *pull* is one account's chain of pages for a source and run date. Traversal starts at the empty cursor and uses each
cursor's first successful attempt within the retry limit. Response bodies are parsed in the scan stage, and only the
narrow cursor link rows are traversed, so a very long pull does not slow down the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import parse_struct
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.chains import follow_chains
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.declarations import PagedSource
from tallyhouse.sources.tables import LOAD_ORDER_COLUMN

PULL_KEYS = ("source_name", "run_date", "pull_id")
FIRST_CURSOR = ""


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and backoff settings for page requests."""

    max_attempts: int = 3
    rate_limit_wait_seconds: int = 60
    backoff_base_seconds: int = 2

    def wait_seconds(self, http_status: int | None, attempt: int) -> int:
        """Return the delay in seconds after a failed attempt."""
        if http_status == HTTPStatus.TOO_MANY_REQUESTS:
            return self.rate_limit_wait_seconds
        return self.backoff_base_seconds**attempt

    def waits(self, http_status: Column, attempt: Column) -> Column:
        """Return the column expression equivalent of :meth:`wait_seconds`."""
        is_rate_limited = http_status == HTTPStatus.TOO_MANY_REQUESTS.value
        backoff = F.pow(F.lit(self.backoff_base_seconds), attempt).cast("long")
        return F.when(is_rate_limited, self.rate_limit_wait_seconds).otherwise(backoff)


DEFAULT_POLICY = RetryPolicy()


class PageLog:
    """The logged responses for a set of sources, with each cursor chain traversed once.

    Attributes:
        cursors: One row per requested cursor: its ``page_attempt`` (null if none succeeded), whether the page is
            ``readable``, its ``records`` count and ``next_cursor``, the preceding ``failed_attempts`` and
            ``wait_seconds``, the ``last_attempt`` made, and its ``position`` in the pull (null if unreachable).
    """

    def __init__(
        self,
        responses_df: DataFrame,
        sources: Sequence[PagedSource],
        policy: RetryPolicy = DEFAULT_POLICY,
    ):
        self.sources = sources
        self.responses = responses_df.filter(
            F.col("source_name").isin([source.name for source in sources])
        )
        links_df = _summarize_cursor_attempts(
            _summarize_responses(self.responses, sources), policy
        )
        self.cursors = follow_chains(
            links_df, PULL_KEYS, "request_cursor", "next_cursor", FIRST_CURSOR
        )

    def pulls(self) -> DataFrame:
        """Return one row per pull with its page, record and retry totals and ``failure`` reason (null on success)."""
        is_reachable = F.col("position").isNotNull()
        next_cursor = F.when(is_reachable, F.col("next_cursor"))
        failure_reason = (
            F.when(
                F.bool_or(is_reachable & F.col("page_attempt").isNull()),
                "retries_exhausted",
            )
            .when(F.bool_or(is_reachable & ~F.col("readable")), "unreadable_page")
            .when(F.count(next_cursor) > F.count_distinct(next_cursor), "cursor_loop")
            .when(F.count(next_cursor) == F.count_if(is_reachable), "page_not_recorded")
        )
        return self.cursors.groupBy(*PULL_KEYS).agg(
            failure_reason.alias("failure"),
            F.count_if(is_reachable & F.col("readable")).alias("pages"),
            *(
                zero_if_null(F.sum(F.when(is_reachable, F.col(name)))).alias(name)
                for name in ("records", "failed_attempts", "wait_seconds")
            ),
        )

    def source_days(self) -> DataFrame:
        """Summarize pulls by source and run date. If any pull fails, the group fails and reports zero records."""
        succeeded = F.count("failure") == 0
        return (
            self.pulls()
            .groupBy("run_date", "source_name")
            .agg(
                F.count("*").alias("pulls"),
                F.count("failure").alias("failed_pulls"),
                succeeded.alias("succeeded"),
                F.when(succeeded, F.sum("records")).otherwise(0).alias("records"),
                F.sort_array(F.collect_set("failure")).alias("failures"),
            )
        )

    def records(self, source: PagedSource, run_dates: Sequence) -> DataFrame:
        """Extract the source's raw rows, with their load order, from the reachable pages for ``run_dates``."""
        response_keys = ["run_date", "pull_id", "request_cursor", "attempt"]
        source_date_filter = (F.col("source_name") == source.name) & F.col(
            "run_date"
        ).isin(list(run_dates))
        successful_df = self.responses.filter(
            source_date_filter & (F.col("http_status") == HTTPStatus.OK.value)
        )
        reachable_df = self.cursors.filter(
            source_date_filter & F.col("position").isNotNull()
        )
        pages_df = latest_per_key(successful_df, response_keys, ["fetched_at"]).join(
            reachable_df.withColumnRenamed("page_attempt", "attempt").select(
                *response_keys, "position"
            ),
            response_keys,
        )
        page = parse_struct(
            F.col("response_body"),
            f"`{source.records_key}` array<struct<{source.record_schema}>>",
        )
        exploded_df = pages_df.select(
            F.col("run_date").alias("_partition_date"),
            F.col("pull_id").alias("_pull"),
            F.col("position").alias("_page"),
            F.posexplode(page[source.records_key]).alias("_at", "_record"),
        )
        records_df = exploded_df.select(
            "_partition_date", "_pull", "_page", "_at", "_record.*"
        ).selectExpr(
            *(
                f"{expression} AS `{name}`"
                for name, expression in source.fields.items()
            ),
            f"'{source.name}' AS source_name",
            "_partition_date",
            f"struct(_partition_date AS run_date, _pull AS pull_id, _page AS page, _at AS position) AS {LOAD_ORDER_COLUMN}",
        )
        return records_df.filter(source.keep)


def _summarize_responses(
    responses_df: DataFrame, sources: Sequence[PagedSource]
) -> DataFrame:
    """Replace each response body with its pagination metadata: parse status, record count and next cursor."""
    is_success = F.col("http_status").eqNullSafe(HTTPStatus.OK.value)
    page_columns = {}
    record_counts = []
    next_cursors = []
    for index, source in enumerate(sources):
        name, page_schema = f"_page_{index}", source.cursor.page_fields(
            source.records_key
        )
        is_page = is_success & (F.col("source_name") == source.name)
        page_columns[name] = F.when(
            is_page, parse_struct(F.col("response_body"), page_schema)
        )
        record_counts.append(F.array_size(F.col(name)[source.records_key]))
        next_cursors.append(source.cursor.of_pages(F.col(name), source.records_key))
    return responses_df.withColumns(page_columns).select(
        *PULL_KEYS,
        "request_cursor",
        "attempt",
        "http_status",
        is_success.alias("answered"),
        F.expr(" OR ".join(f"{name} IS NOT NULL" for name in page_columns)).alias(
            "readable"
        ),
        F.coalesce(*record_counts, F.lit(0)).alias("records"),
        F.nullif(F.coalesce(*next_cursors), F.lit(FIRST_CURSOR)).alias("next_cursor"),
    )


def _summarize_cursor_attempts(
    responses_df: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Aggregate each cursor's attempts into its first successful page and the failures that preceded it."""
    attempt = F.col("attempt")
    within_retry_limit = attempt.between(1, policy.max_attempts)
    page = F.struct(attempt.alias("page_attempt"), "readable", "records", "next_cursor")
    failure = F.struct(
        attempt, policy.waits(F.col("http_status"), attempt).alias("wait")
    )
    # collect_set deduplicates responses logged more than once, leaving at most one entry per allowed attempt.
    cursors_df = responses_df.groupBy(*PULL_KEYS, "request_cursor").agg(
        F.min(F.when(within_retry_limit & F.col("answered"), page)).alias("page"),
        F.collect_set(F.when(within_retry_limit & ~F.col("answered"), failure)).alias(
            "failures"
        ),
        F.max(attempt).alias("last_attempt"),
    )
    prior_failures = "filter(failures, failure -> page IS NULL OR failure.attempt < page.page_attempt)"
    return cursors_df.selectExpr(
        *PULL_KEYS,
        "request_cursor",
        "page.*",
        f"size({prior_failures}) AS failed_attempts",
        f"aggregate({prior_failures}, 0L, (waited, failure) -> waited + failure.wait) AS wait_seconds",
        "last_attempt",
    )
