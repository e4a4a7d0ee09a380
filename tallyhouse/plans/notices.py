"""Run status and failure notifications."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING
from urllib.request import Request, urlopen

if TYPE_CHECKING:
    from tallyhouse.plans.daily import RunReport

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 10


def format_run_notification(report: RunReport) -> str:
    """Format a chat message with the run's status, loaded row counts and any errors."""
    failure_message = (
        f"stopped at {report.failed_step}; the marts keep their last good data"
    )
    headline = f"The run for {report.run_date} {failure_message if report.failed_step else 'is published'}."
    row_counts = report.rows_loaded
    count_lines = [
        f"{name}: {count:,} rows"
        for name, count in [*row_counts.items(), ("total", sum(row_counts.values()))]
    ]
    return "\n".join([headline, *count_lines, *report.problems])


@contextmanager
def announcing_failure(work: str, notify: Callable[[str], object]) -> Iterator[None]:
    """Send a notification and re-raise if the block raises, so that a crash is as visible as a failed check."""
    try:
        yield
    except Exception as error:
        first_line = str(error).strip().partition("\n")[0]
        notify(f"{work} failed with {type(error).__name__}: {first_line}")
        raise


def send_notice(text: str, webhook_url: str | None = None) -> bool:
    """Log a notification and post it to the chat webhook, if given. A failed request does not fail the job."""
    log.info(text)
    if not webhook_url:
        return False
    request = Request(
        webhook_url,
        json.dumps({"text": text}).encode(),
        {"Content-Type": "application/json"},
    )
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS):
            return True
    except OSError as error:
        log.error("the notice could not be posted: %s", error)
        return False
