"""Type and schema drift checks on landed JSON lines, to detect upstream format changes before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import get_json_type
from tallyhouse.functions.times import parse_utc_timestamp
from tallyhouse.quality.contracts import ColumnSpec, DataContract
from tallyhouse.sources.landed import (
    BATCH_KEYS,
    parse_json_objects,
    count_key_types,
    read_landed,
)
from tallyhouse.storage.scratch import materialize


def check_landed_types(
    landed: DataFrame, contracts: Mapping[str, DataContract]
) -> DataFrame:
    """For each batch and declared key, check that at least one record has the key and count type mismatches."""
    type_checks = [
        F.when(
            F.col("source_name") == source,
            F.array(
                *(_build_type_check(spec) for spec in contract.columns if spec.json)
            ),
        )
        for source, contract in contracts.items()
    ]
    records = parse_json_objects(
        landed.filter(F.col("source_name").isin(list(contracts)))
    )
    return (
        records.select(*BATCH_KEYS, F.inline(F.coalesce(*type_checks)))
        .groupBy("run_date", "source_name", "column_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.bool_or("present").alias("column_present"),
            F.count_if("mistyped").alias("failed_rows"),
        )
        .withColumn("passed", F.col("column_present") & (F.col("failed_rows") == 0))
    )


def _build_type_check(spec: ColumnSpec) -> Column:
    value = F.col("fields")[spec.landed_name]
    return F.struct(
        F.lit(spec.landed_name).alias("column_name"),
        value.isNotNull().alias("present"),
        (
            ~F.is_variant_null(value)
            & ~_matches_declared_type(value, spec)
            & value.isNotNull()
        ).alias("mistyped"),
    )


def _matches_declared_type(value: Column, spec: ColumnSpec) -> Column:
    json_type = get_json_type(value)
    match spec.json:
        case "text":
            return json_type == "string"
        case "boolean":
            return json_type == "boolean"
        case "number":
            return json_type.isin("integer", "number")
        case "time_text":
            return (json_type == "string") & parse_utc_timestamp(
                value.try_cast("string")
            ).isNotNull()
        case "whole_number":
            # For numbers beyond 64 bits, only the raw JSON text shows whether there is a fractional part.
            raw_text = F.get_json_object("payload", f"$['{spec.landed_name}']")
            return (json_type == "integer") | (
                (json_type == "number") & raw_text.rlike(r"^-?[0-9]+$")
            )
    raise ValueError(f"{spec.name} declares the unknown JSON type {spec.json!r}")


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """Return the keys that were added, removed or changed type since the same source's previous batch."""
    json_type = F.expr(
        "CASE kind WHEN 'integer' THEN 'number' WHEN 'null' THEN NULL ELSE kind END"
    )
    json_types = F.array_join(F.sort_array(F.collect_set(json_type)), ",").alias(
        "kinds"
    )
    key_types = materialize(
        count_key_types(landed).groupBy(*BATCH_KEYS, "column_name").agg(json_types)
    )

    previous_date = F.lag("run_date").over(
        Window.partitionBy("source_name").orderBy("run_date")
    )
    batch_pairs = (
        key_types.select(*BATCH_KEYS)
        .distinct()
        .withColumn("previous_date", previous_date)
        .dropna()
    )
    comparison_dates = batch_pairs.withColumn(
        "seen_on", F.explode(F.array("previous_date", "run_date"))
    )
    observed_keys = key_types.filter("column_name IS NOT NULL").withColumnRenamed(
        "run_date", "seen_on"
    )
    comparison = (
        observed_keys.join(comparison_dates, ["source_name", "seen_on"])
        .groupBy(*BATCH_KEYS, "column_name", "previous_date")
        .agg(
            F.expr("max(kinds) FILTER (WHERE seen_on = previous_date)").alias(
                "old_kinds"
            ),
            F.expr("max(kinds) FILTER (WHERE seen_on = run_date)").alias("new_kinds"),
        )
    )
    change = (
        F.when(F.isnull("old_kinds"), "added")
        .when(F.isnull("new_kinds"), "removed")
        .otherwise("retyped")
    )
    return comparison.filter("old_kinds IS DISTINCT FROM new_kinds").select(
        *BATCH_KEYS,
        "column_name",
        "previous_date",
        change.alias("change_type"),
        "old_kinds",
        "new_kinds",
    )


def contract_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that landed payments and contacts have the declared keys, with values of the declared types."""
    contracts = {
        source: DataContract.of_source(source) for source in ("payments", "contacts")
    }
    return check_landed_types(read_landed(spark, data_dir), contracts)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added keys, removed keys and type changes between consecutive landed batches."""
    return detect_schema_drift(read_landed(spark, data_dir))
