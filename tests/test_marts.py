"""Tests for persisted marts across multiple runs."""

from datetime import date

import pytest

from tallyhouse.marts.customer_dimension import (
    customer_states_merge,
    dimension_table,
    refresh_dimension,
)
from tallyhouse.marts.customer_history import (
    close_deleted_customers,
    customer_history_scd2,
    intervals_table,
    invalidate_hard_deletes,
)
from tallyhouse.marts.revenue_fact import fact_table, revenue_fact_build, with_measures
from tallyhouse.marts.revenue_upkeep import (
    backfill_published_fact,
    late_data_restatement,
    refresh_fact,
    revenue_fact_backfill,
    revenue_fact_drift_audit,
)
from tallyhouse.marts.snapshots import (
    contact_snapshot_changes,
    merge_snapshots,
    snapshot_history_table,
)
from tallyhouse.staging.contacts import get_latest_contacts
from tallyhouse.staging.payments import get_latest_payments
from tallyhouse.storage.files import Files
from tests.rows import make_contact, make_payment
from tests.support import list_data_files, collect_sorted_rows, write_tables

JAN = "2025-01-31"
FEB = "2025-02-28"
MAR = "2025-03-31"


def test_revenue_measures(table):
    payments = [
        make_payment("partly refunded", refund=25),
        make_payment("refunded", refund=100, refunded=True),
        make_payment("failed", status="failed"),
        make_payment("unknown refund", refund=None, refunded=None),
    ]
    rows = with_measures(get_latest_payments(table("payments_raw", payments))).collect()
    assert {
        row.payment_id: (row.net_revenue, row.mrr_contribution) for row in rows
    } == {
        "partly refunded": (75, 100),
        "refunded": (0, 0),
        "failed": (100, 0),
        "unknown refund": (None, 0),
    }


def test_refresh_loads_only_rows_after_high_water_mark(spark, table, tmp_path, out):
    fact = fact_table(spark, out)
    contacts_df = get_latest_contacts(table("contacts_raw", []))
    first_batch = [
        make_payment("old", "2025-05-01"),
        make_payment("moves", "2025-06-01"),
    ]
    second_batch = [
        make_payment("moves", "2025-06-02"),
        make_payment("same day", "2025-06-01", loaded="2025-06-02T20:00"),
        make_payment("backfilled", "2025-06-02"),
        make_payment(
            "backfilled", "2025-06-02", run_date="2025-05-15", loaded="2025-06-09"
        ),
    ]

    def refresh_and_collect(payments, **options):
        refresh_fact(fact, table("payments_raw", payments), contacts_df, **options)
        return sorted(
            (row.payment_id, row.payment_date.day) for row in fact.read().collect()
        )

    assert refresh_and_collect([]) == []
    assert refresh_and_collect(first_batch) == [("moves", 1), ("old", 1)]
    assert refresh_and_collect(first_batch + second_batch) == [("moves", 2), ("old", 1)]
    files_before = list_data_files(fact.path)
    assert refresh_and_collect(first_batch + second_batch) == [("moves", 2), ("old", 1)]
    assert list_data_files(fact.path) == files_before
    assert ("reloaded", 2) in refresh_and_collect(
        [*first_batch, *second_batch, make_payment("reloaded", "2025-06-02")],
        inclusive=True,
    )

    audit_df = revenue_fact_drift_audit(
        spark,
        write_tables(tmp_path, payments_raw=first_batch + second_batch),
        fact_dir=out,
    )
    assert dict(audit_df.select("payment_id", "drift").collect()) == {
        "same day": "missing",
        "backfilled": "missing",
    }
    backfill_published_fact(
        spark, str(tmp_path), fact_dir=out, start=date(2025, 6, 1), end=date(2025, 6, 1)
    )
    audit_df = revenue_fact_drift_audit(spark, str(tmp_path), fact_dir=out)
    assert [row.payment_id for row in audit_df.collect()] == ["backfilled"]


def test_rerun_completes_refresh_interrupted_after_high_water_mark_advanced(
    spark, table, out, monkeypatch
):
    fact = fact_table(spark, out)
    contacts_df = get_latest_contacts(table("contacts_raw", []))
    original_move = Files.move
    payments = [
        make_payment("a"),
        make_payment("b", "2025-06-02"),
        make_payment("c", "2025-06-03"),
    ]
    refresh_fact(fact, table("payments_raw", payments[:1]), contacts_df)

    def fail_on_last_partition(files, source, target):
        if target.endswith("2025-06-03"):
            raise InterruptedError
        original_move(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "move", fail_on_last_partition)
        refresh_fact(fact, table("payments_raw", payments), contacts_df)
    refresh_fact(fact, table("payments_raw", payments), contacts_df)
    assert sorted(
        row.payment_id for row in spark.read.parquet(fact.path).collect()
    ) == ["a", "b", "c"]


def test_rebuild_overwrites_entire_fact_table(spark, tmp_path, out):
    revenue_fact_build(
        spark,
        write_tables(tmp_path / "a", payments_raw=[make_payment("a", "2025-05-01")]),
        output_dir=out,
    )
    revenue_fact_build(
        spark,
        write_tables(tmp_path / "b", payments_raw=[make_payment("b")]),
        output_dir=out,
    )
    assert spark.read.parquet(f"{out}/revenue_fact").select("payment_id").collect() == [
        ("b",)
    ]


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, tmp_path, out):
    payments = [
        make_payment("leaves", "2025-05-10"),
        make_payment("leaves", "2025-05-20", loaded="2025-06-20"),
        make_payment("stale", "2025-05-01"),
        make_payment("stale", "2025-05-01", loaded="2025-06-20", amount=1),
    ]
    data_dir = write_tables(tmp_path, payments_raw=payments)
    results = []
    out_of_range_files = []
    for _ in range(2):
        results.append(
            collect_sorted_rows(
                revenue_fact_backfill(spark, data_dir, output_dir=out).drop(
                    "status", "_loaded_at"
                )
            )
        )
        out_of_range_files.append(
            list_data_files(f"{out}/payment_revenue/payment_date=2025-05-01")
        )
    assert (
        results
        == [
            [
                ("leaves", date(2025, 5, 20), 100, True),
                ("stale", date(2025, 5, 1), 100, False),
            ]
        ]
        * 2
    )
    assert out_of_range_files[0] and out_of_range_files[0] == out_of_range_files[1]


def test_restatement_is_idempotent_and_supports_longer_lookback(spark, tmp_path, out):
    payments = [
        make_payment("a"),
        make_payment("a", run_date="2025-06-03", refund=10),
        make_payment("a", run_date="2025-06-04", refund=30),
    ]
    data_dir = write_tables(tmp_path, payments_raw=payments)
    runs = (
        late_data_restatement(
            spark, data_dir, output_dir=out, lookback_days=days
        ).first()
        for days in (2, 2, 3)
    )
    assert [(run.reported_net, run.adjustment) for run in runs] == [
        (100, -10),
        (100, -10),
        (100, -30),
    ]


def test_recurring_state_has_one_dimension_row_and_two_scd2_rows(spark, tmp_path, out):
    contacts = [
        make_contact("c1", JAN, "lead"),
        make_contact("c1", FEB, "customer"),
        make_contact("c1", MAR, "lead"),
    ]
    data_dir = write_tables(tmp_path, contacts_raw=contacts)
    earlier_runs = [date.fromisoformat(day) for day in (JAN, FEB)]
    states = collect_sorted_rows(
        customer_states_merge(
            spark, data_dir, output_dir=out, earlier_runs=earlier_runs
        )
    )
    refresh_timestamps = (
        spark.read.parquet(f"{out}/customer_dimension").select("refreshed_at").collect()
    )
    assert len(states) == 2
    assert (
        collect_sorted_rows(
            customer_states_merge(spark, data_dir, output_dir=out, earlier_runs=[])
        )
        == states
    )
    assert max(
        spark.read.parquet(f"{out}/customer_dimension").select("refreshed_at").collect()
    ) > max(refresh_timestamps)

    history = (
        customer_history_scd2(spark, data_dir, output_dir=out)
        .orderBy("valid_from")
        .collect()
    )
    assert [row.is_current for row in history] == [False, False, True]
    assert len({row.customer_surrogate_key for row in history}) == 3


def test_initially_empty_dimension_picks_up_new_and_reloaded_snapshots(
    spark, table, out
):
    dimension = dimension_table(spark, out)
    contacts = [make_contact("c1", JAN, "lead"), make_contact("c1", FEB, "customer")]
    reloaded_contacts = [
        make_contact("c1", JAN, "other", loaded=MAR),
        make_contact("forgotten", JAN, loaded=MAR),
    ]
    for rows in ([], contacts, contacts + reloaded_contacts):
        refresh_dimension(dimension, table("contacts_raw", rows))
    states_df = dimension.read().select("customer_id", "lifecycle_stage")
    assert sorted(states_df.collect()) == [("c1", "customer"), ("forgotten", "lead")]


def test_empty_or_failed_snapshot_does_not_close_history_rows(
    spark, table, tmp_path, out
):
    contacts = [
        make_contact("stays", JAN),
        make_contact("goes", JAN),
        make_contact("stays", FEB),
    ]
    rows_before = collect_sorted_rows(
        invalidate_hard_deletes(
            spark, write_tables(tmp_path, contacts_raw=contacts), output_dir=out
        )
    )
    assert [(row[0], *row[-2:]) for row in rows_before] == [
        ("goes", False, True),
        ("stays", True, False),
    ]
    history = intervals_table(spark, out)
    for snapshot_df in (None, table("contacts_raw", [])):
        close_deleted_customers(history, snapshot_df)
        assert collect_sorted_rows(history.read().drop("closed_month")) == rows_before


def test_hard_delete_does_not_rewrite_closed_rows(spark, tmp_path, out):
    contacts = [
        make_contact("stays", JAN),
        make_contact("stays", "2025-02-01", "customer"),
        make_contact("goes", "2025-02-01"),
    ]
    closed_partition_files = []
    for rows in (
        contacts,
        [*contacts, make_contact("stays", "2025-02-15", "customer")],
    ):
        history_df = invalidate_hard_deletes(
            spark, write_tables(tmp_path, contacts_raw=rows), output_dir=out
        )
        closed_partition_files.append(
            list_data_files(f"{out}/customer_intervals/closed_month=2025-02-01")
        )
    assert (
        closed_partition_files[0]
        and closed_partition_files[0] < closed_partition_files[1]
    )
    flags = sorted(
        history_df.select("customer_id", "is_current", "is_deleted").collect()
    )
    assert flags == [
        ("goes", False, True),
        ("stays", False, False),
        ("stays", True, False),
    ]


def test_snapshots_merge_incrementally_without_earlier_snapshots(spark, table, out):
    history = snapshot_history_table(spark, out)
    snapshots = {JAN: ["stays", "returns"], FEB: ["stays"], MAR: ["stays", "returns"]}
    for day in [JAN, FEB, MAR, MAR, FEB]:
        merge_snapshots(
            history,
            table(
                "contacts_raw",
                [make_contact(customer_id, day) for customer_id in snapshots[day]],
            ),
        )
    actual_df = history.read().selectExpr(
        "customer_id", "string(valid_from)", "string(valid_to)", "end_reason"
    )
    assert sorted(actual_df.collect()) == [
        ("returns", JAN, FEB, "deleted"),
        ("returns", MAR, None, None),
        ("stays", JAN, None, None),
    ]


def test_change_feed_contains_new_values(spark, tmp_path, out):
    contacts = [
        make_contact("a", JAN),
        make_contact("b", JAN),
        make_contact("a", FEB, "Customer"),
    ]
    contact_snapshot_changes(
        spark, write_tables(tmp_path, contacts_raw=contacts), output_dir=out
    )
    changes_df = spark.read.parquet(f"{out}/contact_changes/snapshot_date={FEB}")
    assert sorted(
        changes_df.select("customer_id", "change_type", "lifecycle_stage").collect()
    ) == [
        ("a", "update", "Customer"),
        ("b", "delete", None),
    ]
