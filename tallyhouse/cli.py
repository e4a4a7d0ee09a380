"""Command-line interface: ``python -m tallyhouse <job> <data folder> [options]``.

CLI options are generated from each job's keyword-only arguments, so they are declared and documented in one place.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import chain
from typing import get_args, get_origin, get_type_hints

from tallyhouse.catalog import JOBS_BY_AREA
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import cached

# Job name -> SQL predicate. Any matching result row causes exit status 1, so schedulers can detect the failure.
FAILURE_CONDITIONS = {
    "daily_elt_run": "outcome != 'published'",
    "multi_source_daily_run": "outcome != 'published'",
    "warehouse_build": "status != 'built'",
    "fetch_from_services": "NOT succeeded",
    "multi_source_extract": "NOT succeeded",
    "load_raw_tables": "NOT accepted",
    "gated_mart_publish": "NOT published",
    "user_sql_models": "status != 'built'",
    "validate_sources": "true",
    "contract_type_check": "NOT passed",
    "payments_contract_check": "NOT passed",
    "contacts_contract_check": "NOT passed",
    "assert_mrr_non_negative": "true",
    "assert_customer_mrr_non_negative": "true",
}

_COLUMN_WIDTH = 60


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option_type, *_ = get_args(hints[name]) or [hints[name]]
        is_list = get_origin(hints[name]) is Sequence
        is_required = parameter.default is parameter.empty
        display_default = (
            " ".join(map(str, parameter.default)) if is_list else parameter.default
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: date.fromisoformat, datetime: _utc_time}.get(
                option_type, option_type
            ),
            nargs="*" if is_list else None,
            required=is_required,
            default=argparse.SUPPRESS,
            help=(
                None
                if is_required or display_default is None
                else f"default: {display_default}"
            ),
        )


def build_parser(
    jobs_by_area: Mapping[str, Sequence[Callable]] = JOBS_BY_AREA,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    help_sections = (
        "\n".join(
            [
                f"{area}:",
                *(f"  {job.__name__:34}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for area, jobs in jobs_by_area.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "tallyhouse", epilog="\n\n".join(help_sections), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="one of the jobs listed below"
    )
    for job in chain.from_iterable(jobs_by_area.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many result rows to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs_by_area: Mapping[str, Sequence[Callable]] = JOBS_BY_AREA,
) -> int:
    """Run a job and return its exit code: 1 if any result row matches its failure condition, otherwise 0."""
    options = vars(build_parser(jobs_by_area).parse_args(argv))
    job_name, save_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    [job] = (
        job
        for job in chain.from_iterable(jobs_by_area.values())
        if job.__name__ == job_name
    )
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if job_name not in FAILURE_CONDITIONS:
        result.show(num_rows, truncate=_COLUMN_WIDTH)
        return 0
    with cached(result):
        result.show(num_rows, truncate=_COLUMN_WIDTH)
        return int(not result.filter(FAILURE_CONDITIONS[job_name]).isEmpty())
