"""Tests for Parquet table merges, raw table appends and crash recovery."""

from contextlib import suppress
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.session import create_small_df
from tallyhouse.storage.files import Files
from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.raw import append_load, read_loads
from tallyhouse.storage.scratch import get_shared_folder, spooled
from tallyhouse.storage.table import Table, commit, commit_together
from tests.support import list_data_files, random_hex, collect_task_metrics

MON, TUE, WED = (date(2025, 6, day) for day in (2, 3, 4))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "id string, day date, n int")


@pytest.fixture
def stored(spark, out, rows):
    table = Table(spark, out, "facts", partition_by="day", cluster_by=["n"])
    table.merge(rows(("a", MON, 2), ("b", MON, 1), ("c", TUE, 1), ("d", None, 1)), "id")
    return table


def read_raw_table(table):
    """Return sorted rows read directly from the table's Parquet files, bypassing the commit log."""
    return sorted(
        table.spark.read.parquet(table.path).select("id", "day", "n").collect()
    )


def test_merge_rewrites_only_changed_partitions(stored, rows):
    files_before = list_data_files(stored.path)
    stored.merge(rows(("c", TUE, 5), ("e", WED, 1)), "id")
    assert read_raw_table(stored) == [
        ("a", MON, 2),
        ("b", MON, 1),
        ("c", TUE, 5),
        ("d", None, 1),
        ("e", WED, 1),
    ]
    assert {file.parts[0] for file in list_data_files(stored.path) ^ files_before} == {
        f"day={TUE}",
        f"day={WED}",
    }
    assert {file.parts[0] for file in list_data_files(stored.journal.path)} == {
        "replaced"
    }


def test_moved_rows_leave_no_duplicates_in_emptied_or_null_partitions(stored, rows):
    for _ in range(2):
        stored.merge(rows(("c", WED, 1), ("d", WED, 1)), "id")
        assert read_raw_table(stored) == [
            ("a", MON, 2),
            ("b", MON, 1),
            ("c", WED, 1),
            ("d", WED, 1),
        ]


def test_empty_and_unchanged_merges_write_nothing(stored, rows):
    files_before = list_data_files(stored.path)
    stored.merge(rows(), "id")
    stored.merge(rows(("a", MON, 2), ("d", None, 1)), "id", skip_unchanged=True)
    assert list_data_files(stored.path) == files_before


def test_older_row_does_not_overwrite_newer_row(stored, rows):
    stored.merge(rows(("a", WED, 1), ("b", WED, 3)), "id", newest_by="n")
    assert read_raw_table(stored)[:2] == [("a", MON, 2), ("b", WED, 3)]


def test_merge_with_newest_by_shuffles_unmatched_rows_only_once(spark, stored, rows):
    existing_rows = [(random_hex(i, 1000), MON, 1) for i in range(500)]
    stored.replace(
        rows(*existing_rows, ("twice", MON, 1), ("twice", MON, 2), (None, MON, 3))
    )
    updates_df = rows(
        (existing_rows[0][0], TUE, 2),
        (existing_rows[1][0], TUE, 0),
        ("new", TUE, 1),
        ("new", WED, 2),
        (None, TUE, 1),
    )
    shuffle_bytes = collect_task_metrics(
        spark,
        "Shuffle Bytes Written",
        lambda: stored.merge(updates_df, "id", newest_by="n"),
    )
    expected = [
        (existing_rows[0][0], TUE, 2),
        *existing_rows[1:],
        ("twice", MON, 2),
        ("new", WED, 2),
        (None, MON, 3),
    ]
    assert sorted(map(tuple, stored.read().collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sum(shuffle_bytes) < 1.5 * 1000 * len(existing_rows)


def test_large_merge_does_not_collect_keys_to_driver(spark, out):
    table = Table(spark, out, "states")
    table.replace(spark.range(1000).selectExpr("md5(string(id)) AS key", "0 AS n"))
    updates_df = spark.range(500, 50_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS key", "1 AS n"
    )
    assert (
        max(
            collect_task_metrics(
                spark, "Result Size", lambda: table.merge(updates_df, "key")
            )
        )
        < 100_000
    )
    assert dict(table.read().groupBy("n").count().collect()) == {0: 500, 1: 49_500}


def test_rows_are_clustered_within_partition(stored):
    [file] = Path(stored.path, f"day={MON}").glob("part-*")
    assert pq.ParquetFile(file).read()["n"].to_pylist() == [1, 2]


def test_replace_drops_partitions_missing_from_new_data(stored, rows):
    stored.replace(rows(("z", TUE, 1)))
    assert read_raw_table(stored) == [("z", TUE, 1)]


def test_schema_change_is_rejected_or_applied_to_whole_table(spark, stored):
    evolved_df = create_small_df(
        spark, [("a", MON, 0.5, "x")], "id string, day date, n double, note string"
    )
    with pytest.raises(
        ValueError, match="added note string, retyped n from int to double"
    ):
        stored.merge(evolved_df, "id")
    stored.merge(evolved_df, "id", sync_schema=True)
    result_df = (
        spark.read.option("mergeSchema", True)
        .parquet(stored.path)
        .select("id", "n", "note")
    )
    assert sorted(result_df.collect())[:2] == [("a", 0.5, "x"), ("b", 1.0, None)]


def test_staging_failure_leaves_all_tables_unchanged(spark, out, stored, rows):
    rows_before = read_raw_table(stored)
    other_table = Table(spark, out, "other")
    failing_df = spark.range(1).select(
        F.raise_error("the model broke").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="the model broke"):
        commit_together(
            spark,
            lambda: stored.stage_merge(rows(("a", WED, 9)), "id"),
            lambda: other_table.stage(failing_df),
        )
    assert sorted(stored.read().collect()) == rows_before
    assert not other_table.exists()
    assert not list_data_files(f"{out}/_journal")


@pytest.mark.parametrize("renames", range(11))
def test_multi_table_commit_is_atomic_when_interrupted_at_any_step(
    spark, stored, rows, monkeypatch, renames
):
    other_table = Table(spark, stored.folder, "other")
    original_move = Files.move
    remaining_renames = iter(range(renames))
    other_table.replace(rows(("old", MON, 1)))

    def fail_after_n_renames(files, source, target):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_move(files, source, target)

    changes = stored.stage_merge(rows(("a", WED, 9)), "id"), other_table.stage(
        rows(("new", MON, 1))
    )
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(Files, "move", fail_after_n_renames)
        commit(*changes)
    first_row, other_id = (
        (("a", WED, 9), "new") if renames >= 3 else (("a", MON, 2), "old")
    )
    expected = [first_row, ("b", MON, 1), ("c", TUE, 1), ("d", None, 1)]
    assert (sorted(stored.read().collect()), other_table.read().collect()) == (
        expected,
        [(other_id, MON, 1)],
    )
    stored.merge(rows(("e", TUE, 1)), "id")
    other_table.finish_change()
    assert (read_raw_table(stored), read_raw_table(other_table)) == (
        [*expected, ("e", TUE, 1)],
        [(other_id, MON, 1)],
    )


def test_indexed_merge_skips_unaffected_partitions_and_maintains_summary_stats(
    spark, out, rows
):
    table = Table(
        spark, out, "facts", "day", indexed_by=["id"], summary={"n": "sum(n)"}
    )
    table.replace(rows(("a", MON, 1), ("b", TUE, 2)))
    [unaffected_file] = Path(table.path, f"day={MON}").glob("part-*")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"deliberately unreadable")
    for day in (WED, TUE):
        table.merge(rows(("b", day, 5)), "id")
        assert sorted(table.figures("n")) == ["1", "5"]
    unaffected_file.write_bytes(original_bytes)
    assert read_raw_table(table) == [("a", MON, 1), ("b", TUE, 5)]


def test_append_only_table_compacts_parts_and_appends_each_batch_once(
    spark, out, rows, monkeypatch
):
    monkeypatch.setattr("tallyhouse.storage.ledger.PARTS_PER_MERGE", 2)
    table = AppendOnlyTable(spark, out, "seen", rows().schema, sort_by="n")
    for batch_id in (0, 1, 2, 2, 5, 6, 6):
        table.append(rows(("a", MON, batch_id)), batch_id)
    for before_batch_id, expected in [(6, [0, 1, 2, 5]), (7, [0, 1, 2, 5, 6])]:
        assert (
            sorted(row.n for row in table.read(before_batch_id).collect()) == expected
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_interrupted_initial_write_is_discarded(spark, out, rows, monkeypatch):
    table = Table(spark, out, "facts", partition_by="day")
    original_add = CommitLog.add

    def fail_before_commit(commit_log, entry):
        if "schema" in entry:
            raise InterruptedError
        original_add(commit_log, entry)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", fail_before_commit)
        table.merge(rows(("a", MON, 1)), "id")
    table.merge(rows(("b", TUE, 1)), "id")
    assert read_raw_table(table) == [("b", TUE, 1)]


def test_replace_refuses_to_overwrite_non_table_folder(spark, tmp_path, rows):
    (tmp_path / "facts").mkdir()
    (tmp_path / "facts" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), "facts").replace(rows())
    assert (tmp_path / "facts" / "notes.txt").read_text() == "keep"


def test_partition_column_must_be_date(spark, out, rows):
    with pytest.raises(ValueError, match="must be a date column"):
        Table(spark, out, "facts", partition_by="id").replace(rows())


def test_table_can_be_truncated_and_repopulated(stored, rows):
    assert stored.replace(rows()).isEmpty()
    stored.merge(rows(("z", MON, 1)), "id")
    assert read_raw_table(stored) == [("z", MON, 1)]


def test_micro_batch_is_applied_only_once(stored, rows):
    stored.for_batch(0).merge(rows(("a", MON, 3)), "id")
    assert stored.for_batch(0) is None
    assert stored.for_batch(1) is not None


def test_commit_log_returns_latest_entry(spark, out):
    commit_log = CommitLog(spark, out, "facts")
    assert commit_log.last() == {}
    for i in range(20):
        commit_log.add({"number": i})
        assert commit_log.last() == {"number": i}


def test_append_load_is_idempotent_per_load_id(spark, out):
    df = create_small_df(
        spark, [("a", MON), ("a", MON)], "id string, _partition_date date"
    )
    assert read_loads(spark, out, df.schema).count() == 0
    assert append_load(df.limit(0), out) == 0 and not list_data_files(out)
    for load_id, expected_count in [("first", 2), ("first", 2), ("reload", 4)]:
        assert append_load(df, out, load_id) == 2
        assert (
            read_loads(spark, out, df.schema).filter("_loaded_at IS NOT NULL").count()
            == expected_count
        )


def test_spooled_files_are_deleted_on_exit(rows):
    with spooled(rows(("a", MON, 1))) as spooled_df:
        files = [Path(file.removeprefix("file:")) for file in spooled_df.inputFiles()]
        assert spooled_df.collect() == [("a", MON, 1)]
    assert files and not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(conf={"spark.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
