"""Tests for the command-line interface."""

from datetime import date

from tallyhouse.catalog import JOBS
from tallyhouse.cli import build_parser, main
from tests.rows import make_payment, parse_utc
from tests.support import write_tables


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_option_types_are_inferred_from_job_signatures():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["daily_elt_run", "data", "--run-date", "2025-07-01"]
    ).run_date == date(2025, 7, 1)
    incremental_args = ["revenue_fact_incremental", "data", "--earlier-runs"]
    assert parse_args([*incremental_args, "2025-06-01T12:00"]).earlier_runs == [
        parse_utc("2025-06-01T12:00")
    ]
    assert parse_args(incremental_args).earlier_runs == []


def test_job_saves_result_and_failed_check_sets_exit_code(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path, payments_raw=[make_payment("a", "2024-03-01", amount=-5)]
    )
    assert (
        main(["daily_net_revenue", data_dir, "--as-of", "2024-03-02", "--save", out])
        == 0
    )
    assert spark.read.parquet(out).collect() == [(date(2024, 3, 1), -5)]
    assert main(["assert_mrr_non_negative", data_dir]) == 1
    assert main(["contacts_contract_check", data_dir]) == 0
