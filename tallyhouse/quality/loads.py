"""Raw table monitoring: load summaries, freshness checks and column profiling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import zero_if_null, ratio
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.times import DAY, MINUTE, day_start, add_seconds
from tallyhouse.operators.calendar import days
from tallyhouse.sources.tables import LOAD_ORDER_COLUMN, read_table

RAW_SOURCES = (
    "payments",
    "contacts",
    "shop_orders",
    "web_events",
    "email_events",
    "ad_spend",
)
DAILY_SOURCES = ("payments", "shop_orders", "web_events")

# Each day's run starts at 06:00 UTC the next morning and must finish within 90 minutes.
DEADLINE_MINUTES = 6 * 60 + 90


def read_load_metadata(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    """Return ``source_name``, ``run_date`` and ``_loaded_at`` for every row in the sources' raw tables."""
    metadata_dfs = (
        read_table(spark, data_dir, f"{source}_raw").select(
            F.lit(source).alias("source_name"),
            F.col("_partition_date").alias("run_date"),
            "_loaded_at",
        )
        for source in sources
    )
    return reduce(DataFrame.union, metadata_dfs)


def summarize_loads(metadata: DataFrame) -> DataFrame:
    """Count rows per run date and source, with a ``total`` per date and summary lines for the daily notification."""
    loads = metadata.groupBy("run_date", "source_name").agg(
        F.count("*").alias("rows"), F.max("_loaded_at").alias("last")
    )
    rollup = loads.groupingSets(
        [["run_date", "source_name"], ["run_date"]], "run_date", "source_name"
    ).agg(
        F.sum("rows").alias("rows_loaded"),
        F.count("*").alias("sources_loaded"),
        F.max("last").alias("last_loaded_at"),
    )
    summary_line = F.format_string("%s: %,d rows", "source_name", "rows_loaded")
    return rollup.fillna({"source_name": "total"}).withColumn(
        "summary_line", summary_line
    )


def check_freshness(
    metadata: DataFrame,
    sources: Sequence[str],
    start: date,
    end: date,
    deadline_minutes: int = DEADLINE_MINUTES,
) -> DataFrame:
    """Check that each source's daily load arrived within ``deadline_minutes`` after the end of the run date."""
    deadline = add_seconds(day_start("run_date"), DAY + deadline_minutes * MINUTE)
    run_dates = days(metadata.sparkSession, "run_date", start, end)
    expected_loads = run_dates.withColumn(
        "source_name", F.explode(F.lit(list(sources)))
    )
    first_load = F.min("_loaded_at")
    return (
        metadata.filter(F.col("run_date").between(start, end))
        .unionByName(expected_loads, allowMissingColumns=True)
        .groupBy("source_name", "run_date")
        .agg(
            F.count("_loaded_at").alias("rows_loaded"),
            first_load.alias("first_loaded_at"),
            F.when(first_load.isNull(), "missing")
            .when(first_load > deadline, "late")
            .otherwise("on_time")
            .alias("freshness"),
            F.count_if(F.col("_loaded_at") > deadline).alias("rows_after_deadline"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count and rate, maximum string length and approximate distinct count in one pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            (
                F.max(F.length(name)) if dtype == "string" else F.lit(None).cast("int")
            ).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name, dtype in df.dtypes
    ]
    profile = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    null_count = F.col("row_count") - F.col("filled")
    return profile.select("row_count", F.inline("columns")).select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        zero_if_null(ratio(null_count, "row_count")).alias("null_rate"),
        "max_length",
        "distinct_estimate",
    )


def load_summary(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = RAW_SOURCES
) -> DataFrame:
    """Report per-source and total row counts by run date for the daily success notification."""
    return summarize_loads(read_load_metadata(spark, data_dir, sources))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = DAILY_SOURCES,
    start: date = periods.REPORTING_START,
    end: date = periods.AS_OF,
    deadline_minutes: int = DEADLINE_MINUTES,
) -> DataFrame:
    """Report whether each source's daily load was on time, late or missing."""
    return check_freshness(
        read_load_metadata(spark, data_dir, sources),
        sources,
        start,
        end,
        deadline_minutes,
    )


def approx_raw_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("payments_raw", "contacts_raw"),
) -> DataFrame:
    """Profile every column of the raw payments and contacts, as the basis for writing data contracts."""
    profiles = (
        profile_columns(
            read_table(spark, data_dir, name).drop(LOAD_ORDER_COLUMN)
        ).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    )
    return reduce(DataFrame.union, profiles)
