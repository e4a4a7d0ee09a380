"""Tests for running SQL model projects and their data tests."""

from graphlib import CycleError

import pytest

from tallyhouse.plans.sql_models import run_project, user_sql_models
from tests.rows import make_contact, make_payment
from tests.support import write_tables


def test_failed_data_test_keeps_previous_table_and_skips_only_downstream_models(
    spark, tmp_path, out
):
    contacts = [make_contact("c1", owner_id="o1"), make_contact("c2", owner_id="o1")]
    valid_dir = write_tables(
        tmp_path / "good",
        payments_raw=[make_payment("a", refund=10)],
        contacts_raw=contacts,
    )
    assert {
        row.status
        for row in user_sql_models(spark, valid_dir, output_dir=out).collect()
    } == {"built"}

    invalid_dir = write_tables(
        tmp_path / "bad",
        payments_raw=[make_payment("b", refund=101, customer_id="c2")],
        contacts_raw=contacts,
    )
    report = user_sql_models(spark, invalid_dir, output_dir=out).collect()
    assert {row.model: (row.status, row.failed_tests) for row in report} == {
        "succeeded_payments": ("built", []),
        "customer_revenue": ("built", []),
        "owner_revenue": ("built", []),
        "refunds": ("failed", ["refunds_stay_within_the_charge"]),
        "monthly_refunds": ("skipped", []),
    }
    assert spark.table("succeeded_payments").select("payment_id").collect() == [("b",)]
    assert spark.read.parquet(f"{out}/refunds").select("payment_id").collect() == [
        ("a",)
    ]
    assert spark.read.parquet(f"{out}/owner_revenue").collect() == [("o1", 2, 89)]


def test_incremental_model_loads_only_rows_past_high_water_mark(spark, tmp_path, out):
    (tmp_path / "models").mkdir()
    (tmp_path / "models" / "amounts.sql").write_text(
        "SELECT payment_id, amount, _partition_date FROM stg_payments"
    )
    (tmp_path / "project.toml").write_text("""
        [models.amounts]
        materialized = "incremental"
        unique_key = ["payment_id"]
        high_water_mark = "_partition_date"
        partition_by = "_partition_date"
    """)
    for raw_payments in (
        [make_payment("a")],
        [make_payment("a", run_date="2025-06-02", amount=5), make_payment("skipped")],
    ):
        user_sql_models(
            spark,
            write_tables(tmp_path, payments_raw=raw_payments),
            output_dir=out,
            project_dir=str(tmp_path),
        )
    assert spark.table("amounts").select("payment_id", "amount").collect() == [("a", 5)]


def test_data_tests_run_on_merged_table_and_query_errors_are_reported(
    spark, tmp_path, out
):
    queries = {
        "models/payers": "SELECT payment_id, customer_id FROM stg_payments",
        "models/counted": "SELECT count(*) AS payers FROM payers",
        "models/broken": "SELECT no_such_column FROM stg_payments",
        "tests/pays_once": "SELECT customer_id FROM payers GROUP BY customer_id HAVING count(*) > 1",
    }
    for name, query in queries.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.sql").write_text(query)
    (tmp_path / "project.toml").write_text("""
        [models]
        payers = { materialized = "incremental", unique_key = ["payment_id"], tests = ["pays_once"] }
        counted = { depends_on = ["payers"] }
        broken = { materialized = "table" }
    """)
    for payment_id, expected_statuses in [
        ("a", ["built", "built", "failed"]),
        ("b", ["failed", "skipped", "failed"]),
    ]:
        data_dir = write_tables(tmp_path, payments_raw=[make_payment(payment_id)])
        report = user_sql_models(
            spark, data_dir, output_dir=out, project_dir=str(tmp_path)
        ).collect()
        assert [row.status for row in report] == expected_statuses
    assert "no_such_column" in report[2].error
    assert spark.read.parquet(f"{out}/payers").collect() == [("a", "c1")]


@pytest.mark.parametrize(
    ("project", "error"),
    [
        ('a = { depends_on = ["b"] }\nb = { depends_on = ["a"] }', CycleError),
        ('a = { depends_on = ["nowhere"] }', ValueError),
        ('a = { materialized = "incremental" }', ValueError),
        ('a = { materialized = "snapshot" }', ValueError),
    ],
)
def test_invalid_project_is_rejected_before_execution(
    spark, tmp_path, out, project, error
):
    (tmp_path / "project.toml").write_text(f"[models]\n{project}")
    with pytest.raises(error):
        run_project(spark, tmp_path, out)
