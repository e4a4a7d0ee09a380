"""Schemas and readers for the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.json_values import parse_fields
from tallyhouse.session import prepare, create_small_df
from tallyhouse.sources.casting import cast_columns
from tallyhouse.storage.files import Files
from tallyhouse.storage.inferred import InferredTable
from tallyhouse.storage.raw import read_declared_loads, read_routed

# Every raw row includes its run date and load timestamp.
LOAD_METADATA_COLUMNS = ("_partition_date", "_loaded_at")
_LOAD_METADATA_SCHEMA = "_partition_date date, _loaded_at timestamp"

SCHEMAS = {
    "payments_raw": f"""
        payment_id string, customer_id string, amount decimal(18,2), amount_refunded decimal(18,2),
        currency string, status string, paid boolean, refunded boolean, description string,
        receipt_email string, failure_code string, failure_message string, created_at bigint,
        source_name string, {_LOAD_METADATA_SCHEMA}""",
    "contacts_raw": f"""
        customer_id string, email string, first_name string, last_name string, phone string, company string,
        lifecycle_stage string, lead_status string, country string, city string, acquisition_channel string,
        owner_id string, created_at string, updated_at string, source_name string, {_LOAD_METADATA_SCHEMA}""",
    "shop_orders_raw": f"""
        order_id bigint, customer_id string, payment_id string, total_price decimal(18,2), currency string,
        order_status string, created_at timestamp, {_LOAD_METADATA_SCHEMA}""",
    "web_events_raw": f"""
        event_id bigint, session_id string, visitor_id string, customer_id string, event_name string,
        event_date string, event_at timestamp, channel string, page_url string, {_LOAD_METADATA_SCHEMA}""",
    "email_events_raw": f"""
        activity_id bigint, campaign_id bigint, email string, activity string, occurred_at timestamp,
        {_LOAD_METADATA_SCHEMA}""",
    "ad_spend_raw": f"""
        spend_id bigint, spend_date date, channel string, ad_name string, spend decimal(18,2), {_LOAD_METADATA_SCHEMA}""",
    "subscriptions_raw": f"""
        subscription_id bigint, customer_id string, plan string, price decimal(18,2), currency string,
        billing_interval string, interval_count int, started_at timestamp, ended_at timestamp, {_LOAD_METADATA_SCHEMA}""",
    "api_responses": """
        pull_id bigint, source_name string, run_date date, request_cursor string, attempt int, http_status int,
        fetched_at timestamp, response_body string""",
    "landed_records": "record_id bigint, source_name string, run_date date, landed_at timestamp, payload string",
    "email_campaigns": "campaign_id bigint, campaign_name string, sent_at timestamp",
    "fx_rates": "rate_date date, currency string, usd_rate decimal(18,6)",
}

# Raw tables written by the ingest jobs also store each record's position within its load.
LOAD_ORDER_COLUMN = "_load_order"
_LOAD_ORDER_TYPE = (
    "struct<run_date: date, pull_id: bigint, page: bigint, position: int>"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, end_date: date | None = None
) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``, falling back to the job output in ``data_dir``.

    For raw tables, ``end_date`` is an inclusive upper bound on ``_partition_date``.
    """
    reader = prepare(spark).read.schema(SCHEMAS[name])
    files = Files(spark, data_dir)
    if files.exists(f"{data_dir}/{name}.parquet"):
        df = reader.parquet(f"{data_dir}/{name}.parquet")
    elif name.endswith("_raw") and any(
        files.exists(f"{data_dir}/{subdir}") for subdir in (name, f"raw/table={name}")
    ):
        df = _read_raw_table(spark, data_dir, name)
    else:
        df = reader.parquet(f"{data_dir}/{name}")
    return df.filter(F.col("_partition_date") <= end_date) if end_date else df


def get_source_schema(name: str) -> StructType:
    """Return a raw table's declared schema without the load metadata columns. The first field is the source ID."""
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS[name])
            if field.name not in LOAD_METADATA_COLUMNS
        ]
    )


def _read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, combining paginated, JSON lines and streaming loads.

    JSON records with a null source ID are dropped.
    """
    schema = StructType.fromDDL(
        f"{SCHEMAS[name]}, {LOAD_ORDER_COLUMN} {_LOAD_ORDER_TYPE}"
    )
    source_schema = get_source_schema(name)
    df = read_declared_loads(spark, f"{folder}/{name}", schema).select(*schema.names)
    inferred_table = InferredTable(spark, folder, name.removesuffix("_raw"))
    json_dfs = []
    if inferred_table.exists():
        json_dfs.append(inferred_table.texts(source_schema.names))
    if Files(spark, folder).exists(f"{folder}/raw/table={name}"):
        lines_df = read_routed(spark, folder).filter(F.col("table") == name)
        parsed_df = lines_df.select(
            *LOAD_METADATA_COLUMNS,
            "record_id",
            "landed_at",
            parse_fields(F.col("payload")).alias("fields"),
        )
        parsed_df = parsed_df.withColumnsRenamed(
            {"record_id": "_record_id", "landed_at": "_landed_at"}
        )
        json_dfs.append(
            parsed_df.withColumns(
                {
                    key: F.col("fields")[key].cast("string")
                    for key in source_schema.names
                }
            )
        )
    for json_df in json_dfs:
        load_order = F.struct(
            "_partition_date", F.unix_micros("_landed_at"), "_record_id", F.lit(0)
        ).cast(_LOAD_ORDER_TYPE)
        typed_df = (
            cast_columns(json_df, source_schema)
            .dropna(subset=source_schema.names[:1])
            .withColumn(LOAD_ORDER_COLUMN, load_order)
        )
        df = df.union(typed_df.select(*schema.names))
    return df


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with an input table's schema."""
    return create_small_df(spark, [], SCHEMAS[name])


def get_load_order_columns(raw_df: DataFrame) -> list[str]:
    """Return the columns that sort a raw table's rows in load order."""
    return (
        ["_loaded_at", LOAD_ORDER_COLUMN]
        if LOAD_ORDER_COLUMN in raw_df.columns
        else ["_loaded_at"]
    )
