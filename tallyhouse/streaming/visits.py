"""Sessionize streaming web events into visits using an inactivity gap.

Spark's session window requires a watermark, which would drop late events, and it processes a hot key such as a busy
crawler in a single task. Instead, the visits table serves as the streaming state, and each micro-batch's new events are
merged into it.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import MINUTE, utc_midnight, add_seconds, to_utc_date
from tallyhouse.operators.lookup import filter_by_keys
from tallyhouse.operators.timeline import merge_spans_within_gap
from tallyhouse.storage.ledger import AppendOnlyTable
from tallyhouse.storage.scratch import cached, resolve_output_folder
from tallyhouse.storage.table import Table, commit, date_partition_filter
from tallyhouse.streaming.history_lookup import with_nearby_rows
from tallyhouse.streaming.landing import for_each_batch, run_stream

INACTIVITY_MINUTES = 30

_VISITS_SCHEMA = "visitor_id string, started_at timestamp, ended_at timestamp, event_count bigint, purchases bigint"


def visits_table(spark: SparkSession, folder: str) -> Table:
    """Return the visits table, partitioned by visit start date."""
    return Table(spark, folder, "web_visits", partition_by="visit_date")


def visits_writer(
    events_raw: DataFrame, folder: str, inactivity_minutes: int = INACTIVITY_MINUTES
) -> DataStreamWriter:
    """Extend, merge or create visits from each micro-batch, deduplicating its events against ``counted_events``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target_table = visits_table(batch.sparkSession, folder).for_batch(batch_id)
        if not target_table:
            return
        history_table = AppendOnlyTable(
            batch.sparkSession,
            folder,
            "counted_events",
            batch.schema,
            sort_by="event_at",
        )
        flagged_events = with_nearby_rows(
            batch, history_table.read(batch_id), "event_id", "event_at"
        )
        with cached(flagged_events.filter("is_new").drop("is_new")) as new_events:
            history_table.append(new_events, batch_id)
            merge_events_into_visits(
                target_table, new_events, inactivity_minutes * MINUTE
            )

    events = events_raw.filter("visitor_id IS NOT NULL").select(
        "event_id", "visitor_id", "event_at", "event_name"
    )
    return for_each_batch(events, process_batch)


def merge_events_into_visits(
    target_table: Table, events: DataFrame, gap_seconds: int
) -> None:
    """Treat each event as a zero-length visit and merge it with the visitor's existing visits within the gap.

    A date partition is rewritten only if one of its visits may have changed. Otherwise, new visits are appended to it.
    """
    spans = events.selectExpr(
        "visitor_id",
        "event_at AS started_at",
        "event_at AS ended_at",
        "1L AS event_count",
        "if(event_name = 'purchase', 1L, 0L) AS purchases",
    )

    def sessionize(spans: DataFrame) -> DataFrame:
        merged = merge_spans_within_gap(
            spans, "visitor_id", gap_seconds, ["event_count", "purchases"]
        )
        return merged.withColumn("visit_date", to_utc_date("started_at"))

    if not target_table.exists():
        target_table.replace(sessionize(spans))
        return
    existing_visits = target_table.read()
    candidate_visits = existing_visits.filter(
        date_partition_filter(
            "visit_date", _find_affected_dates(existing_visits, events, gap_seconds)
        )
    )
    with cached(
        filter_by_keys(candidate_visits, events, "visitor_id")
    ) as affected_visits:
        rewrite_dates = [
            day for (day,) in affected_visits.select("visit_date").distinct().collect()
        ]
        unchanged = existing_visits.filter(
            date_partition_filter("visit_date", rewrite_dates)
        ).join(affected_visits, "visitor_id", "left_anti")
        merged = sessionize(spans.unionByName(affected_visits.drop("visit_date")))
        commit(target_table.stage(merged.unionByName(unchanged), rewrite_dates))


def _find_affected_dates(
    existing_visits: DataFrame, events: DataFrame, gap_seconds: int
) -> set[date]:
    """Return the dates within ``gap_seconds`` of an event, plus the start dates of visits that extend into them."""
    date_range = F.sequence(
        *(
            to_utc_date(add_seconds("event_at", seconds))
            for seconds in (-gap_seconds, gap_seconds)
        )
    )
    nearby_dates = {
        day for (day,) in events.select(F.explode(date_range)).distinct().collect()
    }
    if not nearby_dates:
        return nearby_dates
    candidate_visits = existing_visits.filter(
        (F.col("ended_at") >= utc_midnight(min(nearby_dates)))
        & (F.col("visit_date") < max(nearby_dates))
    )
    partition_ranges = (
        candidate_visits.groupBy("visit_date")
        .agg(to_utc_date(F.max("ended_at")))
        .collect()
    )
    return nearby_dates | {
        start
        for start, end in partition_ranges
        if any(start < day <= end for day in nearby_dates)
    }


def stream_web_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    inactivity_minutes: int = INACTIVITY_MINUTES,
) -> DataFrame:
    """Sessionize each visitor's web events into visits by inactivity gap. A late event may merge two visits."""
    folder = resolve_output_folder(spark, output_dir)
    build_writer = partial(
        visits_writer, folder=folder, inactivity_minutes=inactivity_minutes
    )
    run_stream(
        spark,
        data_dir,
        ["web_events_raw"],
        build_writer,
        f"{folder}/streams/web_visits",
        landing_dir,
    )
    return (
        visits_table(spark, folder).read(if_missing=_VISITS_SCHEMA).drop("visit_date")
    )
