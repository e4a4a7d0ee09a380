"""Tests for the full warehouse build."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyhouse.plans.warehouse import warehouse_build
from tallyhouse.sources.tables import SCHEMAS
from tests.rows import make_contact, make_payment
from tests.support import (
    run_sql_definition,
    random_hex,
    collect_task_metrics,
    write_tables,
)

FIRST, SECOND = date(2025, 6, 1), date(2025, 6, 2)


def test_model_row_counts_match_sql_definitions_as_of_run_date(
    spark, sample_dir, tmp_path
):
    run_date = date(2025, 5, 31)
    for name in SCHEMAS:
        source_table = pq.read_table(f"{sample_dir('sf0.01')}/{name}.parquet")
        as_of_table = (
            source_table.filter(pc.field("_partition_date") <= run_date)
            if name.endswith("_raw")
            else source_table
        )
        pq.write_table(as_of_table, tmp_path / f"{name}.parquet")
    report = {
        row.model: row
        for row in warehouse_build(
            spark, sample_dir("sf0.01"), run_dates=[run_date]
        ).collect()
    }
    assert len(report) == 15
    missing_denominator_count = sum(
        run_sql_definition(str(tmp_path), "cac_by_channel")[
            "missing_denominator"
        ].to_pylist()
    )
    assert report.pop("cac_by_channel")[2:] == ("failed", missing_denominator_count, 0)
    for name, row in report.items():
        expected_count = (
            None
            if name.startswith("stage_")
            else run_sql_definition(str(tmp_path), name).num_rows
        )
        assert row[1:] == (name, "built", 0, expected_count)


def test_contract_violation_skips_only_downstream_models(spark, tmp_path, out):
    project_dir = Path(tmp_path, "project")
    (project_dir / "models").mkdir(parents=True)
    (project_dir / "models" / "payers.sql").write_text(
        "SELECT DISTINCT customer_id FROM revenue_fact_build"
    )
    model_config = 'models.payers = { materialized = "table", depends_on = ["revenue_fact_build"] }'
    (project_dir / "project.toml").write_text(model_config)
    data_dir = write_tables(
        tmp_path,
        payments_raw=[
            make_payment("good"),
            make_payment("bad", str(SECOND), amount=-1),
        ],
        contacts_raw=[make_contact("c1"), make_contact("c2", str(SECOND))],
    )
    warehouse_build(
        spark,
        data_dir,
        output_dir=out,
        run_dates=[FIRST, SECOND],
        project_dir=str(project_dir),
    )
    runs = spark.read.parquet(f"{out}/build_runs").collect()
    assert {row.status for row in runs if row.run_date == FIRST} == {"built"}
    second_run = {row.model: row[1:6] for row in runs if row.run_date == SECOND}
    violated_rules = [
        "payments.amount amount_non_negative",
        "payments.amount_refunded refund_not_exceeds_charge",
    ]
    assert second_run["stage_payments"] == ("failed", 2, None, violated_rules, [])
    assert second_run["revenue_fact_build"] == (
        "skipped",
        None,
        1,
        [],
        ["stage_payments"],
    )
    assert second_run["payers"] == ("skipped", None, 1, [], ["revenue_fact_build"])
    assert second_run["customer_history_scd2"] == ("built", 0, 2, [], [])
    assert spark.read.parquet(f"{out}/revenue_fact_build").select(
        "payment_id"
    ).collect() == [("good",)]


def test_unused_text_columns_are_not_shuffled(spark, tmp_path):
    payments = [
        make_payment(f"p{i}", description=random_hex(i, 10_000)) for i in range(100)
    ]
    contacts = [make_contact(f"c{i}", phone=random_hex(i, 10_000)) for i in range(100)]
    data_dir = write_tables(tmp_path, payments_raw=payments, contacts_raw=contacts)

    def run_build():
        assert {
            row.status
            for row in warehouse_build(spark, data_dir, run_dates=[FIRST]).collect()
        } == {"built"}

    assert (
        sum(collect_task_metrics(spark, "Shuffle Bytes Written", run_build)) < 500_000
    )
