"""Lifecycle stage transitions and daily funnel snapshots for contacts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import ratio
from tallyhouse.functions.times import DAY, MICROS_PER_SECOND, to_utc_date
from tallyhouse.operators.calendar import days
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.median import exact_median
from tallyhouse.operators.timeline import collapse_runs
from tallyhouse.sources.tables import get_load_order_columns, read_table
from tallyhouse.staging.contacts import (
    FUNNEL_STAGES,
    get_contact_versions,
    get_timestamped_contacts,
)
from tallyhouse.storage.scratch import materialize


def get_stage_transitions(versions: DataFrame) -> DataFrame:
    """Return one row per customer stage transition, with the ``days`` spent in the previous stage."""
    stage_history = versions.filter("lifecycle_stage IS NOT NULL").select(
        "customer_id", "version_at", "lifecycle_stage"
    )
    stage_intervals = collapse_runs(
        stage_history, ["customer_id"], "version_at", ["lifecycle_stage"]
    )
    return stage_intervals.filter("valid_to IS NOT NULL").select(
        "customer_id",
        F.col("lifecycle_stage").alias("from_stage"),
        F.col("next_state.lifecycle_stage").alias("to_stage"),
        (
            (F.unix_micros("valid_to") - F.unix_micros("valid_from"))
            / (DAY * MICROS_PER_SECOND)
        ).alias("days"),
    )


def summarize_transitions(versions: DataFrame) -> DataFrame:
    """Summarise the transitions between each pair of stages."""
    group_keys = ["from_stage", "to_stage"]
    transitions = materialize(get_stage_transitions(versions))
    counts = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("customer_id").alias("contacts"),
        F.avg("days").alias("avg_days"),
    )
    medians = exact_median(transitions, group_keys, "days").withColumnRenamed(
        "median", "median_days"
    )
    total_exits = F.sum("transitions").over(Window.partitionBy("from_stage"))
    return counts.join(medians, group_keys).withColumn(
        "share_of_exits", ratio("transitions", total_exits)
    )


def build_daily_funnel(contacts_raw: DataFrame, start: date, end: date) -> DataFrame:
    """Count contacts per funnel stage at the end of each day from ``start`` through ``end``.

    Each transition emits +1 for the new stage and -1 for the previous one, and the counts are running totals of
    these deltas. This avoids expanding the data to one row per customer per day.
    """
    baseline_date = start - timedelta(1)
    versions = get_timestamped_contacts(contacts_raw).withColumn(
        "funnel_date", F.greatest(to_utc_date("version_at"), F.lit(baseline_date))
    )
    daily_latest = latest_per_key(
        versions.filter(F.col("funnel_date") <= end),
        ["customer_id", "funnel_date"],
        ["version_at", *get_load_order_columns(versions)],
    )
    previous_stage = F.lag("lifecycle_stage").over(
        Window.partitionBy("customer_id").orderBy("funnel_date")
    )
    deltas = daily_latest.withColumn("left_stage", previous_stage).selectExpr(
        "funnel_date",
        "stack(2, lifecycle_stage, 1, left_stage, -1) AS (lifecycle_stage, step)",
    )
    date_spine = days(contacts_raw.sparkSession, "funnel_date", start, end).select(
        "funnel_date",
        F.explode(F.lit(list(FUNNEL_STAGES))).alias("lifecycle_stage"),
        F.lit(0).alias("step"),
    )
    net_changes = (
        deltas.filter(F.col("lifecycle_stage").isin(*FUNNEL_STAGES))
        .unionByName(date_spine)
        .groupBy("funnel_date", "lifecycle_stage")
        .agg(F.sum("step").alias("net_change"))
    )
    running_count = F.sum("net_change").over(
        Window.partitionBy("lifecycle_stage").orderBy("funnel_date")
    )
    daily_counts = net_changes.select(
        "funnel_date",
        "lifecycle_stage",
        running_count.alias("customer_count"),
        "net_change",
    )
    return daily_counts.filter(F.col("funnel_date") >= start)


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifecycle stage transition counts and the time spent in the previous stage."""
    return summarize_transitions(
        get_contact_versions(read_table(spark, data_dir, "contacts_raw"))
    )


def lifecycle_funnel_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = periods.REPORTING_START,
    end: date = periods.AS_OF,
) -> DataFrame:
    """Reconstruct end-of-day funnel snapshots from the customer history."""
    return build_daily_funnel(read_table(spark, data_dir, "contacts_raw"), start, end)
