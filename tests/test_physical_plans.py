"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS_BY_AREA
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.dashboard import dashboard_from_marts
from tallyhouse.quality.contracts import payments_contract_check
from tallyhouse.reports.customers import customer_ltv
from tallyhouse.reports.kpis import daily_net_revenue
from tallyhouse.sources.landed import json_schema_inference
from tallyhouse.storage.table import Table, date_partition_filter
from tests.rows import make_payment
from tests.support import (
    make_arrow_table,
    list_data_files,
    get_executed_plan,
    get_physical_plan,
)

TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}
AREAS = ("Dashboard", "Finance", "Customers", "Marketing")
REPORTS_ON_RAW_TABLES = [
    job
    for area in AREAS
    for job in JOBS_BY_AREA[area]
    if job is not dashboard_from_marts
]


@pytest.mark.parametrize("job", REPORTS_ON_RAW_TABLES)
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, odd_dir, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(job(spark, odd_dir))
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)


def test_recent_period_report_prunes_columns_and_skips_old_files(
    spark, tmp_path, settings
):
    old_path = tmp_path / "payments_raw" / "old.parquet"
    recent_path = tmp_path / "payments_raw" / "recent.parquet"
    old_path.parent.mkdir()
    pq.write_table(
        make_arrow_table("payments_raw", [make_payment("a", "2025-01-01")]), old_path
    )
    pq.write_table(
        make_arrow_table("payments_raw", [make_payment("b", "2025-06-01")]), recent_path
    )
    # Corrupt the old file's data pages so that reading anything but its footer statistics fails.
    with old_path.open("r+b") as file:
        file.write(
            bytes(
                old_path.stat().st_size - pq.read_metadata(old_path).serialized_size - 8
            )
        )
    with pytest.raises(Exception, match="old.parquet"):
        customer_ltv(spark, str(tmp_path)).collect()

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    report_df = daily_net_revenue(spark, str(tmp_path))
    assert report_df.collect() == [(date(2025, 6, 1), 100)]
    assert "description" not in get_physical_plan(report_df)


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_executed_plan(
        latest_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_uniqueness_check_reuses_staging_shuffle(spark, odd_dir):
    assert (
        get_executed_plan(payments_contract_check(spark, odd_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_json_lines_are_parsed_once(spark, odd_dir):
    assert (
        get_executed_plan(json_schema_inference(spark, odd_dir)).count("parseJson") == 1
    )


def test_lookup_join_enables_skew_handling_unlike_plain_join(spark, settings):
    settings(TINY_PARTITIONS_CONF)
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    dim_df = latest_per_key(
        spark.range(900).selectExpr("id % 300 AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    assert "skew=true" not in get_executed_plan(fact_df.join(dim_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup_join(fact_df, dim_df, "key"))


def test_skewed_partition_is_written_by_multiple_tasks_and_reads_prune_partitions(
    spark, settings, out
):
    settings(TINY_PARTITIONS_CONF)
    day = F.date_from_unix_date(F.expr("int(if(id % 3 = 0, 0, id % 10))"))
    df = spark.range(60_000, numPartitions=8).select(
        day.alias("day"), F.xxhash64("id").alias("payload")
    )
    stored_df = Table(spark, out, "facts", partition_by="day").replace(df)
    assert len(list_data_files(f"{out}/facts/day=1970-01-01")) > 1
    plan = get_executed_plan(
        stored_df.filter(date_partition_filter("day", [date(1970, 1, 2), None]))
    )
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[[^\]]", plan)
