"""Tests for report behavior the SQL definitions cannot check: sort order, output files, estimates and the Markov model."""

import csv
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, pairwise, takewhile
from pathlib import Path
from random import Random

import pytest

from tallyhouse.plans.dashboard import dashboard_refresh
from tallyhouse.quality.loads import approx_raw_profile
from tallyhouse.reports import kpis
from tallyhouse.reports.attribution import markov_channel_attribution
from tallyhouse.reports.estimates import (
    PERCENTILES,
    approx_active_payers,
    approx_payment_percentiles,
    estimate_payers_between,
)
from tallyhouse.reports.payments import revenue_rollup_export
from tallyhouse.session import create_small_df
from tests.rows import make_contact, make_payment, make_load_metadata, parse_utc
from tests.support import assert_same_rows, run_sql_definition, run_sql, write_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (kpis.daily_revenue_summary, "payment_date", True),
        (kpis.daily_net_revenue, "payment_date", False),
        (kpis.revenue_by_channel, "net_revenue", True),
        (kpis.lifecycle_funnel, "stage_order", False),
    ],
)
def test_chart_data_is_sorted(spark, odd_dir, report, column, descending):
    values = [row[column] for row in report(spark, odd_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)


def test_customer_counts_use_only_current_history_rows(spark):
    rows = [
        ("lead", "email", False),
        ("customer", "email", True),
        ("evangelist", "direct", True),
    ]
    history_df = create_small_df(
        spark,
        rows,
        "lifecycle_stage string, acquisition_channel string, is_current boolean",
    )
    summary_df = kpis.summarize_customers(history_df)
    assert kpis.compute_conversion_rate(summary_df).collect() == [(2, 1, 50.0)]
    assert [row.customer_count for row in kpis.build_funnel(summary_df).collect()] == [
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_dashboard_refresh_writes_chart_datasets(spark, odd_dir, out):
    dashboard_refresh(spark, odd_dir, output_dir=out)
    for name in ("daily_net_revenue", "revenue_by_channel", "lifecycle_funnel"):
        assert_same_rows(
            spark.read.parquet(f"{out}/{name}"), run_sql_definition(odd_dir, name)
        )


def test_export_round_trips_through_standard_csv_reader(spark, tmp_path, out):
    country = ' "éire", north '
    data_dir = write_tables(
        tmp_path,
        payments_raw=[make_payment("a"), make_payment("b", "2025-05-01")],
        contacts_raw=[make_contact("c1", country=country)],
    )
    revenue_rollup_export(spark, data_dir, output_dir=out)
    csv_files = sorted(Path(out, "revenue_rollup").glob("*/*.csv"))
    assert [file.parent.name for file in csv_files] == [
        "revenue_month=2025-05-01",
        "revenue_month=2025-06-01",
    ]
    rows = {
        row["breakdown"]: row
        for row in csv.DictReader(csv_files[0].read_text("utf-8").splitlines())
    }
    assert (rows["detail"]["country"], rows["total"]["net_revenue"]) == (
        country,
        "100.00",
    )


def test_payer_estimates_are_close_to_exact_counts(spark, data_dir, out):
    payers_by_day = defaultdict(list)
    revenue = run_sql_definition(data_dir, "dated_revenue")
    for row in revenue.select(["payment_date", "customer_id"]).drop_null().to_pylist():
        payers_by_day[row["payment_date"]].append(row["customer_id"])

    def count_distinct_payers(end_date, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        ids
                        for day, ids in payers_by_day.items()
                        if 0 <= (end_date - day).days < window_days
                    )
                )
            )
        )

    expected = [
        (
            day,
            len(payers_by_day[day]),
            *(count_distinct_payers(day, window_days) for window_days in (1, 7, 30)),
        )
        for day in sorted(payers_by_day)
    ]
    assert (
        sorted(approx_active_payers(spark, data_dir, output_dir=out).collect())
        == expected
    )
    quarter_df = estimate_payers_between(
        spark.read.parquet(f"{out}/daily_payer_sketches"),
        date(2025, 1, 1),
        date(2025, 3, 31),
    )
    assert quarter_df.first().payers == count_distinct_payers(date(2025, 3, 31), 90)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in (
        run_sql_definition(data_dir, "dated_revenue")
        .select(["payment_month", "currency", "amount"])
        .to_pylist()
    ):
        if row["amount"] is not None:
            amounts_by_group[row["payment_month"], row["currency"]].append(
                row["amount"]
            )
    percentile_rows = approx_payment_percentiles(spark, data_dir).collect()
    assert len(percentile_rows) == len(amounts_by_group)
    for row in percentile_rows:
        amounts = sorted(amounts_by_group[row.revenue_month, row.currency])
        count = len(amounts)
        assert (row.payment_count, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for name, quantile in PERCENTILES.items():
            assert row[name] in [
                x
                for rank, x in enumerate(amounts, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]


def test_raw_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile_rows = approx_raw_profile(spark, data_dir).collect()
    assert len(profile_rows) == 16 + 17
    for row in profile_rows:
        query = f"""
            SELECT count(*), count(*) - count(x), max(if(typeof(x) = 'VARCHAR', length(x::VARCHAR), NULL)),
                   count(DISTINCT x)
            FROM (SELECT {row.column_name} AS x FROM {row.table_name})"""
        [expected] = run_sql(data_dir, query).to_pylist()
        *exact_stats, distinct_count = expected.values()
        assert (
            row.row_count,
            row.null_count,
            row.max_length,
            row.distinct_estimate,
        ) == (*exact_stats, approx_count(distinct_count))


def load_channel_paths(data_dir):
    """Yield each visitor's channel path, from the start state ``None`` to ``True`` if they converted, else ``False``."""
    events = run_sql_definition(data_dir, "staged_web_events").sort_by(
        [("visitor_id", "ascending"), ("place", "ascending")]
    )
    for visitor_id, group in groupby(
        events.to_pylist(), key=lambda event: event["visitor_id"]
    ):
        visitor_events = list(group)
        pre_purchase_events = list(
            takewhile(lambda event: event["event_name"] != "purchase", visitor_events)
        )
        channels = [
            event["channel"]
            for event in pre_purchase_events
            if event["event_name"] == "session_start"
        ]
        if channels and visitor_id is not None:
            yield [
                None,
                *("other" if name is None else name for name in channels),
                len(pre_purchase_events) < len(visitor_events),
            ]


def compute_conversion_probability(transitions, removed_channel=False, iterations=3000):
    """Compute the conversion probability by fixed-point iteration; paths through ``removed_channel`` never convert."""
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probs = Counter()
    for _ in range(iterations):
        prev_probs, probs = probs, Counter({True: 1.0})
        for (source, target), count in transitions.items():
            probs[source] += (
                count
                / outgoing_counts[source]
                * prev_probs[target]
                * (target != removed_channel)
            )
    return probs[None]


def test_removal_effects_match_brute_force_channel_removal(spark, data_dir):
    paths = list(load_channel_paths(data_dir))
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    path_counts = Counter(channel for path in paths for channel in set(path[1:-1]))
    baseline_prob = compute_conversion_probability(transitions)
    conversions = sum(path[-1] for path in paths)
    effects = {
        channel: 1
        - compute_conversion_probability(transitions, channel) / baseline_prob
        for channel in path_counts
    }
    assert {
        row.channel: row[1:]
        for row in markov_channel_attribution(spark, data_dir).collect()
    } == {
        channel: pytest.approx(
            (
                path_counts[channel],
                baseline_prob,
                effect,
                conversions * effect / sum(effects.values()),
            )
        )
        for channel, effect in effects.items()
    }


def test_attribution_is_zero_without_conversions(spark, tmp_path):
    event = {
        "event_id": 1,
        "visitor_id": "v",
        "event_name": "session_start",
        "event_at": parse_utc("2025-06-01"),
    }
    data_dir = write_tables(
        tmp_path, web_events_raw=[event | make_load_metadata("2025-06-01")]
    )
    assert markov_channel_attribution(spark, data_dir).collect() == [
        ("other", 1, 0.0, 0.0, 0.0)
    ]


def test_attribution_handles_high_channel_cardinality(spark, tmp_path):
    rng = Random(0)
    channel_names = [f"channel {i}" for i in range(2001)]
    paths = [
        [name, *rng.choices(channel_names, k=rng.randrange(3))]
        for name in channel_names
    ]
    events = [
        {
            "visitor_id": path[0],
            "event_name": "session_start" if channel else "purchase",
            "channel": channel,
        }
        for i, path in enumerate(paths)
        for channel in [*path, *[None] * (i % 3 == 0)]
    ]
    time_fields = {
        "event_at": parse_utc("2025-06-01"),
        **make_load_metadata("2025-06-01"),
    }
    data_dir = write_tables(
        tmp_path,
        web_events_raw=[
            event | time_fields | {"event_id": i} for i, event in enumerate(events)
        ],
    )
    effects = {
        row.channel: row.removal_effect
        for row in markov_channel_attribution(spark, data_dir).collect()
    }
    assert sorted(effects) == sorted(channel_names)
    transitions = Counter(
        transition
        for path in load_channel_paths(data_dir)
        for transition in pairwise(path)
    )
    for name in channel_names[:6]:
        assert effects[name] == pytest.approx(
            1 - 3 * compute_conversion_probability(transitions, name, iterations=60),
            abs=1e-9,
        )
