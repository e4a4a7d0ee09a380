"""Read landed JSON lines and infer their schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import get_json_type, parse_fields
from tallyhouse.session import prepare
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.files import Files

BATCH_KEYS = ("source_name", "run_date")


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON lines awaiting validation and loading. A *batch* is all lines for one source and run date.

    Reads the files under ``<data_dir>/landed_json`` if it exists, and falls back to the ``landed_records`` table.
    """
    json_dir = f"{data_dir}/landed_json"
    if Files(spark, data_dir).exists(json_dir):
        return read_json_lines(spark, json_dir)
    return read_table(spark, data_dir, "landed_records")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read newline-delimited JSON files under ``source_name=<name>/run_date=<date>/`` as landed records.

    ``record_id`` only orders lines within a file. Across runs, a line is identified by ``landed_file`` and ``payload``.
    """
    lines_df = (
        prepare(spark)
        .read.schema("payload string, source_name string, run_date date")
        .text(folder)
    )
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    landed_file = F.col("_metadata.file_name").alias("landed_file")
    return lines_df.select(
        F.monotonically_increasing_id().alias("record_id"),
        *BATCH_KEYS,
        landed_at,
        "payload",
        landed_file,
    )


def parse_json_objects(landed_df: DataFrame) -> DataFrame:
    """Parse each payload into ``fields``, dropping lines that are not JSON objects.

    Uses ``explode`` because a filter would be pushed below the projection and parse every line twice.
    """
    parsed = F.array_compact(F.array(parse_fields(F.col("payload"))))
    return landed_df.withColumn("fields", F.explode(parsed))


def count_key_types(landed_df: DataFrame) -> DataFrame:
    """Count the ``records`` in each batch by top-level key (``column_name``) and JSON type (``kind``).

    Empty objects are counted under a null key, so every batch that contains an object has a row.
    """
    entries_df = parse_json_objects(landed_df).select(
        *BATCH_KEYS, F.explode_outer("fields").alias("column_name", "value")
    )
    json_type = get_json_type(F.col("value")).alias("kind")
    return entries_df.groupBy(*BATCH_KEYS, "column_name", json_type).agg(
        F.count("*").alias("records")
    )


def infer_column_type() -> Column:
    """Build an aggregate over :func:`count_key_types` that infers the narrowest type for a key's non-null values."""
    json_type = F.nullif(F.col("kind"), F.lit("null"))
    return (
        F.when(F.bool_and(json_type == "integer"), "bigint")
        .when(F.bool_and(json_type.isin("integer", "number")), "double")
        .when(F.bool_and(json_type == "boolean"), "boolean")
        .when(F.bool_and(json_type == "array"), "array")
        .when(F.bool_and(json_type == "object"), "struct")
        .otherwise("string")
    )


def infer_columns(landed_df: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence count and null count for each source's keys."""
    return (
        count_key_types(landed_df)
        .filter("column_name IS NOT NULL")
        .groupBy("source_name", "column_name")
        .agg(
            infer_column_type().alias("inferred_type"),
            F.sum("records").alias("present_count"),
            F.expr("sum(if(kind = 'null', records, 0))").alias("null_count"),
        )
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's raw column types from all of its landed JSON lines, without sampling."""
    return infer_columns(read_landed(spark, data_dir))
