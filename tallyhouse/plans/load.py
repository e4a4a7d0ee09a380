"""Load landed JSON lines into one raw table per source and build the revenue fact from them."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_now
from tallyhouse.marts.revenue_fact import revenue_fact_build
from tallyhouse.quality.validation import validate_landed
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.sources.casting import summarize_cast_failures
from tallyhouse.sources.landed import (
    BATCH_KEYS,
    infer_column_type,
    parse_json_objects,
    count_key_types,
    read_landed,
)
from tallyhouse.sources.tables import get_source_schema
from tallyhouse.storage.files import Files
from tallyhouse.storage.inferred import InferredTable
from tallyhouse.storage.raw import raw_path
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.table import Table

_REPORT_SCHEMA = """
    run_date date, source_name string, table_name string, accepted boolean, rows_loaded bigint, table_rows bigint"""


def load_landed(landed: DataFrame, folder: str) -> DataFrame:
    """Load the run dates on which every source passes validation and report row counts per source and date.

    Previously loaded lines are skipped. Types are inferred per run date, so loading several dates at once produces
    the same tables as loading them one at a time.
    """
    spark, loaded_at = landed.sparkSession, utc_now()
    batches = validate_landed(landed).collect()
    run_dates = {batch.run_date for batch in batches}
    valid_dates = run_dates - {batch.run_date for batch in batches if batch.errors}
    valid_lines = landed.filter(F.col("run_date").isin(list(valid_dates)))
    types_by_source = _infer_types_by_source(valid_lines)

    def load(source: str) -> list[tuple]:
        table = InferredTable(spark, folder, source)
        records = parse_json_objects(valid_lines.filter(F.col("source_name") == source))
        load_id = (
            table.append(records, types_by_source[source], valid_dates, loaded_at)
            if valid_dates
            else None
        )
        counts = table.read().groupBy("_partition_date", "_load_id").count().collect()
        report_rows = []
        for run_date in run_dates:
            rows_loaded = sum(
                n
                for row_date, row_load, n in counts
                if (row_date, row_load) == (run_date, load_id)
            )
            cumulative_rows = sum(
                n for row_date, _, n in counts if row_date <= run_date
            )
            report_rows.append(
                (
                    run_date,
                    source,
                    f"{source}_raw",
                    run_date in valid_dates,
                    rows_loaded,
                    cumulative_rows,
                )
            )
        return report_rows

    reports = run_concurrently(
        spark,
        *(partial(load, source) for source in {batch.source_name for batch in batches}),
    )
    return create_small_df(
        spark, sorted(row for report in reports for row in report), _REPORT_SCHEMA
    )


def _infer_types_by_source(
    landed: DataFrame,
) -> dict[str, dict[str, dict[date, str | None]]]:
    """Infer each load's schema, returned as ``{source: {column: {run_date: type}}}``."""
    has_values = F.bool_or(F.col("kind") != "null")
    grouped_keys = (
        count_key_types(landed)
        .filter("column_name IS NOT NULL")
        .groupBy(*BATCH_KEYS, "column_name")
    )
    types_by_source = defaultdict(lambda: defaultdict(dict))
    for row in sorted(
        grouped_keys.agg(
            F.when(has_values, infer_column_type()).alias("type")
        ).collect()
    ):
        types_by_source[row.source_name][row.column_name][row.run_date] = row.type
    return types_by_source


def load_raw_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append each day's validated JSON records to one raw table per source and report the row counts."""
    return load_landed(
        read_landed(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def landed_to_revenue_fact(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate landed JSON lines, load them into the raw tables, stage them and build the revenue fact.

    The ``uncast_values`` table counts, per column, the payment values that cannot be cast to their declared type.
    """
    folder = resolve_output_folder(spark, output_dir)
    load_landed(read_landed(spark, data_dir), folder)
    for source in ("payments", "contacts"):
        Files(spark, folder).make_folder(raw_path(folder, source))
    schema = get_source_schema("payments_raw")
    cast_failures = summarize_cast_failures(
        InferredTable(spark, folder, "payments").texts(schema.names), schema
    )
    build_fact = partial(revenue_fact_build, spark, folder, output_dir=folder)
    return run_concurrently(
        spark,
        build_fact,
        partial(Table(spark, folder, "uncast_values").replace, cast_failures),
    )[0]
