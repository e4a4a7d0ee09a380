"""Tests that streaming jobs match batch results despite out-of-order data, restarts and micro-batch replays."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import JOBS
from tallyhouse.storage.table import Table
from tallyhouse.streaming.monitors import (
    stream_null_rate_monitor,
    stream_unsettled_payments,
)
from tallyhouse.streaming.visits import stream_web_sessions
from tests.rows import make_contact, make_payment, make_load_metadata, parse_utc
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    run_sql_definition,
    count_shuffled_records,
)

STREAMS = {
    "stream_raw_load": ["landed_records"],
    "stream_revenue_fact": ["payments_raw"],
    "stream_daily_revenue": ["payments_raw"],
    "stream_customer_history": ["contacts_raw"],
    "stream_null_rate_monitor": ["payments_raw"],
    "stream_unsettled_payments": ["payments_raw"],
    "stream_web_sessions": ["web_events_raw"],
    "stream_order_payment_match": ["shop_orders_raw", "payments_raw"],
}


def write_landing_file(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    folder = landing_dir / table_name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def delete_checkpoint_commit(folder: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash just after processing, so that Spark replays it."""
    commit_files = list(folder.glob(f"streams/*/checkpoint/commits/*{batch_id}*"))
    assert commit_files
    for file in commit_files:
        file.unlink()


@pytest.fixture(scope="module")
def shuffled_runs(spark, odd_tables, odd_dir, tmp_path_factory):
    """Map each stream to a future of its output folder and result, with loads in random order and every batch replayed."""

    def run_with_replays(name, folder):
        def run_stream():
            return JOBS[name](
                spark,
                odd_dir,
                output_dir=str(folder),
                landing_dir=str(folder / "landing"),
            )

        for batch_id in range(3):
            for table_name in STREAMS[name]:
                seeded_rows = (
                    (Random(str(row.get("_loaded_at") or row["record_id"])), row)
                    for row in odd_tables[table_name]
                )
                write_landing_file(
                    folder / "landing",
                    table_name,
                    [row for rng, row in seeded_rows if rng.randrange(3) == batch_id],
                )
            run_stream()
            delete_checkpoint_commit(folder, batch_id)
        return folder, run_stream().toArrow()

    with ThreadPoolExecutor(max_workers=len(STREAMS)) as pool:
        return {
            name: pool.submit(run_with_replays, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_arrival_order_restarts_and_replays_do_not_change_result(
    shuffled_runs, odd_dir, name
):
    _, result = shuffled_runs[name].result()
    assert_same_rows(result, run_sql_definition(odd_dir, name))


@pytest.mark.parametrize("name", ["stream_daily_revenue", "stream_web_sessions"])
@pytest.mark.parametrize(
    "step", ["stage", "_swap"], ids=["before the change is noted", "after it"]
)
def test_additive_streams_recover_from_mid_batch_failure(
    spark, odd_dir, out, monkeypatch, name, step
):
    original_method = getattr(Table, step)

    def fail_after_first_batch(table, *args):
        if table.batch_id:
            raise InterruptedError
        return original_method(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, step, fail_after_first_batch)
        JOBS[name](spark, odd_dir, output_dir=out)
    assert_same_rows(
        JOBS[name](spark, odd_dir, output_dir=out), run_sql_definition(odd_dir, name)
    )


def test_every_payment_row_is_either_appended_or_rejected(
    spark, shuffled_runs, odd_tables
):
    folder, _ = shuffled_runs["stream_revenue_fact"].result()
    rejected_loads = spark.read.parquet(f"{folder}/rejected_loads").collect()
    appended_count = spark.read.parquet(f"{folder}/payments_raw").count()
    assert rejected_loads and all("null rate" in load.errors for load in rejected_loads)
    assert appended_count + sum(load.record_count for load in rejected_loads) == len(
        odd_tables["payments_raw"]
    )


def test_malformed_lines_are_quarantined_unchanged(spark, shuffled_runs, odd_tables):
    folder, _ = shuffled_runs["stream_raw_load"].result()
    quarantined = spark.read.parquet(f"{folder}/raw/table=quarantine").collect()
    assert quarantined and all(
        line.payload == odd_tables["landed_records"][line.record_id]["payload"]
        for line in quarantined
    )


def test_pending_payment_becomes_overdue_without_being_updated(
    spark, tmp_path, empty_dir, out
):
    overdue_by_batch = []
    for row in (
        make_payment("slow", status="pending"),
        make_payment("other", "2025-06-04"),
    ):
        write_landing_file(tmp_path, "payments_raw", [row])
        unsettled_df = stream_unsettled_payments(
            spark, empty_dir, output_dir=out, landing_dir=str(tmp_path)
        )
        overdue_by_batch.append(
            unsettled_df.select("payment_id", "days_pending").collect()
        )
    assert overdue_by_batch == [[], [("slow", 3)]]


def test_late_event_merges_sessions_across_midnight_without_rewriting_other_partitions(
    spark, tmp_path, empty_dir, out
):
    event_counts, old_partition_files = [], []
    for event_times in (
        ["2025-05-01T12:00", "2025-06-01T23:40", "2025-06-02T00:40"],
        ["2025-06-02T00:10"],
    ):
        events = [
            {
                "event_id": 1,
                "visitor_id": "v",
                "event_at": parse_utc(event_time),
                **make_load_metadata("2025-06-02"),
            }
            for event_time in event_times
        ]
        write_landing_file(tmp_path, "web_events_raw", events)
        sessions_df = stream_web_sessions(
            spark, empty_dir, output_dir=out, landing_dir=str(tmp_path)
        )
        event_counts.append(
            [
                session.event_count
                for session in sessions_df.orderBy("started_at").collect()
            ]
        )
        old_partition_files.append(
            list_data_files(f"{out}/web_visits/visit_date=2025-05-01")
        )
    assert event_counts == [[1, 1, 1], [1, 3]]
    assert old_partition_files[0] == old_partition_files[1]


def test_stored_table_is_replayed_only_once(spark, odd_dir, out):
    for _ in range(2):
        report_df = stream_null_rate_monitor(spark, odd_dir, output_dir=out)
    assert_same_rows(report_df, run_sql_definition(odd_dir, "stream_null_rate_monitor"))


def make_unique_rows(table_name: str, ids: range) -> list[dict]:
    """Build rows with unique IDs, all on the same date."""
    if table_name == "payments_raw":
        return [make_payment(f"p{i}") for i in ids]
    if table_name == "contacts_raw":
        return [make_contact(f"c{i}") for i in ids]
    time_fields = {
        "event_at": parse_utc("2025-06-01"),
        **make_load_metadata("2025-06-01"),
    }
    return [{"event_id": i, "visitor_id": f"v{i}", **time_fields} for i in ids]


@pytest.mark.parametrize(
    "name",
    [
        "stream_revenue_fact",
        "stream_daily_revenue",
        "stream_customer_history",
        "stream_unsettled_payments",
        "stream_web_sessions",
        "stream_order_payment_match",
    ],
)
def test_small_batch_does_not_shuffle_existing_data(
    spark, empty_dir, tmp_path, out, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_name = STREAMS[name][-1]
    shuffled_counts = []
    for ids in (range(3000), range(3000, 3005)):
        write_landing_file(tmp_path, table_name, make_unique_rows(table_name, ids))
        run_stream = partial(
            JOBS[name], spark, empty_dir, output_dir=out, landing_dir=str(tmp_path)
        )
        shuffled_counts.append(count_shuffled_records(spark, run_stream))
    assert shuffled_counts[1] < 200 < shuffled_counts[0]
    assert not list_data_files(f"{out}/watched_payments")
