"""Tests for validation, data contracts, quarantine and alerts."""

from datetime import date, timedelta

import pytest

from tallyhouse.quality.anomalies import revenue_anomaly_alerts
from tallyhouse.quality.contracts import (
    DataContract,
    SchemaMismatch,
    check_contract,
    payments_quarantine,
)
from tallyhouse.quality.landed_checks import check_landed_types
from tallyhouse.quality.validation import (
    EMPTY_BATCH_MESSAGE,
    validate_landed,
    validate_rows,
)
from tallyhouse.session import create_small_df
from tests.rows import make_landed_lines, make_payment
from tests.support import write_tables

CONTRACT = """
[columns]
id = { type = "string", not_null = true, unique = true }
code = { type = "int", unique = true, accepted_values = [1, 2] }

[conditions.small]
column = "code"
holds = "code < 2"
"""


def test_validate_landed_reports_high_null_rates_missing_columns_and_empty_batches(
    table,
):
    valid_record = {"a": 1, "b": ""}
    batches = {
        "repeats": ([valid_record] * 10, None),
        "at the threshold": ([valid_record] * 19 + [{"a": None, "b": ""}], None),
        "above it": (
            [valid_record] * 15 + [{"b": 1}],
            "Column 'a' has 6.2% null rate (1/16 records). Threshold: 5%.",
        ),
        "renamed": (
            [{"A": 1, "b": None}, "not json"],
            "Column 'a' missing from all 2 records. Possible API schema change.; "
            "Column 'b' has 100.0% null rate (2/2 records). Threshold: 5%.",
        ),
    }
    landed_lines = [
        line
        for source, (records, _) in batches.items()
        for line in make_landed_lines(source, records)
    ]
    landed_lines += make_landed_lines("undeclared", [{}]) + make_landed_lines(
        "silent", [{}], day="2025-07-08"
    )
    required_columns = dict.fromkeys(batches, ("a", "b"))
    result_df = validate_landed(
        table("landed_records", landed_lines),
        required_columns,
        expected_sources=["never seen"],
    )
    errors = dict(
        result_df.filter("run_date = '2025-07-09'")
        .select("source_name", "errors")
        .collect()
    )
    expected = {source: error for source, (_, error) in batches.items()}
    assert errors == expected | {
        "undeclared": None,
        "silent": EMPTY_BATCH_MESSAGE,
        "never seen": EMPTY_BATCH_MESSAGE,
    }


def test_validate_rows_applies_custom_null_rate_threshold(spark):
    df = create_small_df(spark, [(1, None), (1, 1), (2, None)], "batch int, a int")
    assert dict(
        validate_rows(df, ["batch"], ["a"], max_null_rate=0.5)
        .drop("record_count")
        .collect()
    ) == {
        1: None,
        2: "Column 'a' has 100.0% null rate (1/1 records). Threshold: 50%.",
    }
    assert (
        "Column 'b' missing from all 3 records"
        in validate_rows(df, [], ["b"]).first().errors
    )


def test_contract_check_reports_every_declared_rule(spark):
    df = create_small_df(
        spark,
        [("a", 1), ("a", 1), ("b", 1), (None, 3), (None, None)],
        "id string, code int",
    )
    report = check_contract(df, DataContract.from_toml(CONTRACT)).collect()
    assert {(row.check_name, row.column_name): row.failed_rows for row in report} == {
        ("not_null", "id"): 2,
        ("unique", "id"): 2,
        ("unique", "code"): 3,
        ("accepted_values", "code"): 1,
        ("small", "code"): 1,
    }
    assert {(row.total_rows, row.bad_rows, row.passed) for row in report} == {
        (5, 2, False)
    }


def test_contract_check_raises_on_schema_mismatch(spark):
    with pytest.raises(
        SchemaMismatch, match="id is bigint, not string; code is missing, not int"
    ):
        check_contract(spark.range(1), DataContract.from_toml(CONTRACT))


def test_integer_type_check_uses_json_literal_format(table):
    expected_failures = {
        "7": 0,
        "-7": 0,
        str(10**25): 0,
        "null": 0,
        "7.0": 1,
        "7e0": 1,
        f"{10**25}.0": 1,
        '"7"': 1,
    }
    literal_by_day = {
        str(date(2025, 7, 1) + timedelta(offset)): literal
        for offset, literal in enumerate(expected_failures)
    }
    landed_lines = [
        line
        for day, literal in literal_by_day.items()
        for line in make_landed_lines("payments", [f'{{"created_at": {literal}}}'], day)
    ]
    result_df = check_landed_types(
        table("landed_records", landed_lines),
        {"payments": DataContract.of_source("payments")},
    )
    created_at_checks = result_df.filter("column_name = 'created_at'").collect()
    assert {
        literal_by_day[str(row.run_date)]: row.failed_rows for row in created_at_checks
    } == expected_failures


def test_every_payment_is_either_clean_or_quarantined(spark, tmp_path, out):
    raw_payments = [
        make_payment("good"),
        make_payment("repaired", amount=None),
        make_payment("repaired", run_date="2025-06-02"),
        make_payment(
            "bad", amount=-1, status="disputed", paid=None, description="kept in full"
        ),
    ]
    payments_quarantine(
        spark, write_tables(tmp_path, payments_raw=raw_payments), output_dir=out
    )
    assert sorted(
        row.payment_id for row in spark.read.parquet(f"{out}/payments_clean").collect()
    ) == ["good", "repaired"]
    assert spark.read.parquet(f"{out}/payments_quarantine").select(
        "description", "broken_rules"
    ).collect() == [
        (
            "kept in full",
            ["null_paid", "unknown_status", "negative_amount", "refund_exceeds_amount"],
        )
    ]


def test_revenue_spike_raises_one_alert_unless_baseline_has_zero_variance(
    spark, tmp_path, out
):
    amounts_by_currency = {"usd": [100, 110] * 14 + [500], "eur": [100] * 28 + [500]}
    raw_payments = [
        make_payment(
            f"{currency}{offset}",
            str(date(2025, 6, 1) + timedelta(offset)),
            amount=amount,
            currency=currency,
        )
        for currency, daily_amounts in amounts_by_currency.items()
        for offset, amount in enumerate(daily_amounts)
    ]
    scores_df = revenue_anomaly_alerts(
        spark, write_tables(tmp_path, payments_raw=raw_payments), output_dir=out
    )
    assert scores_df.filter("currency = 'EUR'").select(
        "z_score", "is_anomaly"
    ).collect() == [(None, False)]
    [alert] = spark.read.parquet(f"{out}/revenue_alerts").collect()
    assert alert.message.startswith(
        "USD net revenue on 2025-06-29 was 500.00, against a usual 105.00"
    )
