"""Append-only raw tables, partitioned by run date and load ID."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallyhouse.functions.times import utc_now
from tallyhouse.storage.files import Files

log = logging.getLogger(__name__)

SCHEDULED_LOAD = "scheduled"
# Load ID prefix for loads with an inferred schema. All other loads use the source's declared schema.
INFERRED_LOAD = "inferred"

_ROUTED_SCHEMA = """
    table string, record_id bigint, source_name string, _partition_date date, landed_at timestamp, payload string"""


def raw_path(folder: str, source_name: str) -> str:
    """Return the path of a source's raw table. The name is URL-encoded because it can come from the data."""
    return f"{folder}/{quote(source_name, safe='')}_raw"


def append_load(
    rows: DataFrame,
    path: str,
    load_id: str = SCHEDULED_LOAD,
    loaded_at: datetime | None = None,
    split_by: Sequence[str] = (),
) -> int:
    """Append ``rows`` and return the row count. Requires ``_partition_date`` and adds ``_loaded_at`` if missing.

    Each load gets its own partition within a date. Reusing a ``load_id`` overwrites only that partition, so retries
    are idempotent, while a reload under a new ID is added alongside it. Dates without rows are not touched.
    ``split_by`` names columns that route the rows to separate tables under ``path``.
    """
    if "_loaded_at" not in rows.columns:
        rows = rows.withColumn("_loaded_at", F.lit(loaded_at or utc_now()))
    observation = Observation()
    load_df = rows.withColumn("_load_id", F.lit(load_id)).observe(
        observation, F.count("*").alias("rows")
    )
    writer = load_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        path, mode="overwrite", partitionBy=[*split_by, "_partition_date", "_load_id"]
    )
    row_count = observation.get["rows"]
    log.info("load %s appended %d rows to %s", load_id, row_count, path)
    return row_count


def append_new(
    rows: DataFrame,
    path: str,
    partition_dates: Collection[date],
    dedup_keys: Sequence[str] | None = None,
    load_type: str = "load",
    loaded_at: datetime | None = None,
) -> str:
    """Append the rows not already stored in ``partition_dates`` as a new load, and return the load ID.

    Rows are matched on ``dedup_keys``, which defaults to all columns. A later delivery for a date is stored alongside
    earlier ones, while reloading the same delivery adds nothing.
    """
    keys_df = rows.select(
        "_partition_date",
        *sorted(set(dedup_keys or rows.columns) - {"_partition_date"}),
    )
    files = Files(rows.sparkSession, path)
    load_id = f"{load_type}-{uuid.uuid4().hex}"
    if existing_dates := [
        day for day in partition_dates if files.exists(f"{path}/_partition_date={day}")
    ]:
        read_fn = read_loads if load_type == INFERRED_LOAD else read_declared_loads
        existing_df = read_fn(rows.sparkSession, path, keys_df.schema).filter(
            F.col("_partition_date").isin(existing_dates)
        )
        key_hash = F.md5(F.to_json(F.struct(*keys_df.columns)))
        rows = rows.join(
            existing_df.select(key_hash.alias("_stored")),
            key_hash == F.col("_stored"),
            "left_anti",
        )
    append_load(rows, path, load_id, loaded_at)
    return load_id


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a raw table with ``schema`` plus the load metadata columns. A missing table reads as empty."""
    metadata_fields = [
        StructField("_loaded_at", TimestampType()),
        StructField("_load_id", StringType()),
    ]
    full_schema = StructType(
        [
            *schema,
            *(field for field in metadata_fields if field.name not in schema.names),
        ]
    )
    paths = [path] if Files(spark, path).exists(path) else []
    return spark.read.schema(full_schema).parquet(*paths).select(*full_schema.names)


def read_declared_loads(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a raw table like :func:`read_loads`, excluding loads with an inferred schema."""
    return read_loads(spark, path, schema).filter(
        ~F.col("_load_id").startswith(INFERRED_LOAD).eqNullSafe(True)
    )


def read_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all unparsed JSON lines written by a stream, with the ``table`` each was routed to."""
    return read_loads(spark, f"{folder}/raw", StructType.fromDDL(_ROUTED_SCHEMA))
