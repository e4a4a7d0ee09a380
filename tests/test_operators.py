"""Tests comparing the generic operators with brute-force results on skewed random data (one key has half the rows)."""

import statistics
from datetime import date
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.operators import running
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.chains import follow_chains
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import compact_bloom_prefilter
from tallyhouse.operators.median import exact_median
from tallyhouse.operators.running import (
    running_max,
    reverse_running_min,
    next_row,
    previous_row,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.timeline import collapse_runs, merge_spans_within_gap
from tallyhouse.session import create_small_df
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def events():
    """Return sorted ``(key, second, value)`` rows, unique on key and second."""
    rng = Random(7)
    event_keys = {
        (rng.choice("aaaabcde"), rng.randrange(-200, 800)) for _ in range(600)
    }
    return [
        (*event_key, rng.choice([None, 1, 1, 1, 2])) for event_key in sorted(event_keys)
    ]


@pytest.fixture
def timeline(spark, events):
    return create_small_df(
        spark, events, "key string, second int, value int"
    ).withColumn("at", F.timestamp_seconds("second"))


@pytest.fixture(params=["none", "the largest", "too many to list"])
def busy_keys(request, monkeypatch, settings):
    """Lower the hot-key thresholds so that small inputs exercise each partitioning strategy for running aggregates."""
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    if request.param != "none":
        monkeypatch.setattr(running, "BUSY_KEY_ROWS", 5)
        monkeypatch.setattr(running, "MAX_LISTED_KEYS", 1)
    if request.param == "too many to list":
        monkeypatch.setattr(running, "MAX_TASK_ROWS", 5)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_latest_per_key_ranks_nulls_last_and_removes_duplicates(spark):
    df = create_small_df(
        spark,
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("a", 1, 2), (None, None, 0)],
        "k string, x int, y int",
    )
    assert set(latest_per_key(df, ["k"], ["x", "y"]).collect()) == {
        ("a", 1, 2),
        (None, None, 0),
    }
    assert latest_per_key(df, ["k"], ["x", "y"]).count() == 2


@pytest.mark.usefixtures("busy_keys")
def test_previous_and_next_row_return_lag_and_lead_values(timeline, events):
    expected = []
    for rows in group_by_key(events):
        values = [None, *(value for *_, value in rows), None]
        expected += zip(values[:-2], values[2:], strict=True)
    aggregates = {
        "previous": previous_row(["at"], "value"),
        "next": next_row(["at"], "value"),
    }
    actual_df = with_running_aggregates(timeline, ["key"], ["at"], aggregates).orderBy(
        "key", "at"
    )
    assert actual_df.select("previous.value", "next.value").collect() == expected


@pytest.mark.parametrize("slice_seconds", [1, 25, 100_000])
def test_collapse_runs_merges_consecutive_equal_values(timeline, events, slice_seconds):
    expected = []
    for rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for run, next_run in pairwise([*runs, None]):
            expected.append(
                (
                    *run[-1],
                    run[0][1],
                    next_run and next_run[0][1],
                    next_run and next_run[0][2:],
                )
            )
    actual_df = collapse_runs(
        timeline, ["key"], "at", ["value"], slice_seconds
    ).orderBy("key", "at")
    bounds = map(F.unix_seconds, ["valid_from", "valid_to"])
    assert (
        actual_df.select("key", "second", "value", *bounds, "next_state").collect()
        == expected
    )


@pytest.mark.usefixtures("busy_keys")
def test_running_aggregates_do_not_depend_on_hot_key_splitting(timeline, events):
    expected = []
    for rows in group_by_key(events):
        for _, second, _ in rows:
            preceding = [
                (ts, value) for _, ts, value in rows if value and ts // 3 <= second // 3
            ]
            following = [
                ts for _, ts, value in rows if value == 2 and ts // 3 >= second // 3
            ]
            expected.append(
                (
                    sum(value for _, value in preceding) or None,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    tied_df = timeline.withColumn(
        "at", F.timestamp_seconds(F.floor(F.col("second") / 3))
    )
    aggregates = {
        "sum": running_sum(F.col("value")),
        "last": running_max(F.when(F.isnotnull("value"), F.struct("second", "value"))),
        "next": reverse_running_min(F.expr("if(value = 2, second, NULL)")),
    }
    actual_df = with_running_aggregates(tied_df, ["key"], ["at"], aggregates)
    assert actual_df.columns == [*tied_df.columns, *aggregates]
    assert actual_df.orderBy("key", "second").select(*aggregates).collect() == expected


def test_hot_key_with_identical_timestamps_is_split_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "TIMESTAMP '2025-06-01' AS at", "id"
    )
    hot_key_df = with_running_aggregates(
        df, ["key"], ["at", "id"], {"number": running_sum(F.lit(1))}
    ).filter("key IS NULL")
    partition_stats = (
        hot_key_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("bool_and(number = id / 3 + 1)"))
        .collect()
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 100_000
    assert all(
        is_correct and row_count < 30_000
        for _, row_count, is_correct in partition_stats
    )


@pytest.mark.parametrize("busy_keys", ["too many to list"], indirect=True)
@pytest.mark.parametrize(
    "name",
    ["revenue_fact_point_in_time", "failed_payment_recovery", "touch_attribution"],
)
def test_jobs_match_sql_definitions_when_all_keys_are_split(
    spark, odd_dir, busy_keys, name
):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql_definition(odd_dir, name))


def test_merges_spans_within_gap_including_nested_spans(spark):
    rng, max_gap = Random(3), 10
    starts = sorted((rng.choice("aab"), rng.randrange(3000)) for _ in range(300))
    spans = [
        (key, start, start + rng.choice([0, 0, 0, 5, 60]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, count in spans:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, previous_end, previous_count = expected.pop()
            end = max(end, previous_end)
            count = count + previous_count
        expected.append((key, start, end, count))
    bounds = ["started_at", "ended_at"]
    spans_df = create_small_df(
        spark, spans, "key string, started_at int, ended_at int, n int"
    )
    merged_df = merge_spans_within_gap(
        spans_df.withColumns({name: F.timestamp_seconds(name) for name in bounds}),
        "key",
        max_gap,
        ["n"],
    )
    assert (
        sorted(merged_df.select("key", *map(F.unix_seconds, bounds), "n").collect())
        == expected
    )


@pytest.mark.usefixtures("busy_keys")
def test_exact_median(spark):
    rng = Random(5)
    groups = {
        size: [float(rng.randrange(-60, 60)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 101, 500)
    }
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(df, ["key"], "x").collect()) == expected


@pytest.mark.parametrize("short_chain_links", [0, 5, 1000])
def test_chain_positions_match_for_in_row_and_distributed_traversal(
    spark, short_chain_links
):
    nodes = ["", *(f"n{number}" for number in Random(1).sample(range(99), 20))]
    chains = {
        "long": dict(pairwise([*nodes, None])) | {"stray": nodes[3]},
        "loop": dict(pairwise([*nodes[:7], nodes[2]])),
        "self": {"": "a", "a": "a"},
        "broken": {"": "a", "a": "missing", "b": None},
        "headless": {"a": "b", "b": "a"},
    }
    expected = {}
    for chain, links in chains.items():
        path = [""]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        expected |= {
            (chain, node): path.index(node) + 1 if node in path else None
            for node in links
        }
    rows = [(chain, *link) for chain, links in chains.items() for link in links.items()]
    links = create_small_df(spark, rows, "chain string, node string, next string")
    actual = follow_chains(
        links, ["chain"], "node", "next", "", short_chain_links
    ).collect()
    assert len(actual) == len(rows)
    assert {(row.chain, row.node): row.position for row in actual} == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    path_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(300, node) for node in range(250, 400)]
    edges = [
        *path_edges,
        *star_edges,
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)),
    ]
    component_by_node = {}
    for src, dst in edges:
        merged_component = component_by_node.get(src, {src}) | component_by_node.get(
            dst, {dst}
        )
        component_by_node |= dict.fromkeys(merged_component, merged_component)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        sorted(
            connected_components(
                create_small_df(spark, edges, "a int, b int")
            ).collect()
        )
        == expected
    )


def test_fill_gaps_stops_at_end_date(spark):
    months = [date(2025, month, 1) for month in range(1, 7)]
    df = create_small_df(
        spark,
        [(None, months[0], 5), (None, months[2], 7), (None, months[5], 9)],
        "k string, m date, n int",
    )
    filled_df = fill_gaps(df, ["k"], "m", "month", F.lit(months[3]))
    assert dict(filled_df.select("m", "n").collect()) == dict(
        zip(months[:4], [5, 0, 7, 0], strict=True)
    )


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark, count):
    stored_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS place")
    filtered_df = compact_bloom_prefilter(
        stored_df, stored_df.filter(stored_df.place < count), "key"
    )
    assert filtered_df.columns == stored_df.columns
    row_ids = sorted(row.place for row in filtered_df.collect())
    assert row_ids[:count] == list(range(count))
    assert len(row_ids) - count < 0.025 * (100_000 - count)
