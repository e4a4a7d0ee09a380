"""Pre-load validation that catches common upstream API failures.

A batch fails if it is empty, if a required key is missing from all its records, or if a required key exceeds the
null rate threshold. Data contracts check the values themselves after the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import parse_fields
from tallyhouse.session import create_small_df
from tallyhouse.sources.landed import BATCH_KEYS, read_landed
from tallyhouse.storage.scratch import materialize

# Required keys per source. Errors are reported in this order.
REQUIRED_KEYS = {
    "payments": ("payment_id", "amount", "currency", "status", "created_at"),
    "contacts": ("customer_id", "email", "created_at"),
    "orders": ("order_id", "total_price", "created_at"),
    "web_events": ("session_id", "event_name", "event_date"),
}
MAX_NULL_RATE = 0.05

# Alerts and runbooks quote the wording of these error messages.
EMPTY_BATCH_MESSAGE = "No records returned — API may be down or auth expired."
MISSING_KEY_MESSAGE = (
    "Column '%s' missing from all %d records. Possible API schema change."
)
NULL_RATE_MESSAGE = "Column '%s' has %s%% null rate (%d/%d records). Threshold: %s%%."


def validate_rows(
    df: DataFrame,
    batch_keys: Sequence[str],
    required_columns: Sequence[str],
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Validate typed rows and return each batch's ``record_count`` and ``errors`` (null if the batch passes)."""
    count = F.count("*")
    errors = [
        (
            _build_key_error(
                F.lit(name), count, F.lit(True), count - F.count(name), max_null_rate
            )
            if name in df.columns
            else _build_key_error(
                F.lit(name), count, F.lit(False), count, max_null_rate
            )
        )
        for name in required_columns
    ]
    return df.groupBy(*batch_keys).agg(
        count.alias("record_count"), _concat_errors(errors).alias("errors")
    )


def validate_landed(
    landed: DataFrame,
    required_keys: Mapping[str, Sequence[str]] = REQUIRED_KEYS,
    max_null_rate: float = MAX_NULL_RATE,
    expected_sources: Sequence[str] = (),
) -> DataFrame:
    """Validate JSON lines and return ``record_count`` and ``errors`` for each source and run date.

    A source with no records on a date when other sources have data is reported as an empty batch. This includes
    ``expected_sources`` that never landed any data. A line that is not a JSON object counts as a record without keys.
    """
    count, errors = F.count("*"), []
    for position in range(max(map(len, required_keys.values()), default=0)):
        key_by_source = {
            source: names[position]
            for source, names in required_keys.items()
            if position < len(names)
        }
        key = F.create_map(
            *(F.lit(name) for pair in key_by_source.items() for name in pair)
        )[F.col("source_name")]
        value = F.col("fields")[key]
        null_count = F.count_if(value.isNull() | F.is_variant_null(value))
        errors.append(
            F.when(
                key.isNotNull(),
                _build_key_error(
                    key, count, F.count(value) > 0, null_count, max_null_rate
                ),
            )
        )
    # Exploding a single-element array keeps Spark from inlining the JSON parse into every count that uses it.
    parsed = landed.withColumn(
        "fields", F.explode(F.array(parse_fields(F.col("payload"))))
    )
    batches = materialize(
        parsed.groupBy(*BATCH_KEYS).agg(
            count.alias("record_count"), _concat_errors(errors).alias("errors")
        )
    )

    run_dates = batches.agg(F.collect_set("run_date")).scalar()
    expected = create_small_df(
        landed.sparkSession,
        [(name,) for name in expected_sources],
        "source_name string",
    )
    sources = batches.unionByName(expected, allowMissingColumns=True)
    dates_by_source = sources.groupBy("source_name").agg(
        F.collect_set("run_date").alias("run_dates")
    )
    empty_batches = dates_by_source.withColumn(
        "run_dates", F.array_except(run_dates, "run_dates")
    ).select(
        "source_name",
        F.explode("run_dates").alias("run_date"),
        F.lit(0).alias("record_count"),
        F.lit(EMPTY_BATCH_MESSAGE).alias("errors"),
    )
    return batches.unionByName(empty_batches).select(
        "run_date", "source_name", "record_count", "errors"
    )


def validate_sources(
    spark: SparkSession,
    data_dir: str,
    required_keys: Mapping[str, Sequence[str]] = REQUIRED_KEYS,
    *,
    max_null_rate: float = MAX_NULL_RATE,
    expected_sources: Sequence[str] = (),
) -> DataFrame:
    """Return the landed batches that are empty, lack a required key or exceed the null rate threshold."""
    batches = validate_landed(
        read_landed(spark, data_dir), required_keys, max_null_rate, expected_sources
    )
    return batches.filter("errors IS NOT NULL")


def _build_key_error(
    key: Column,
    count: Column,
    is_present: Column,
    null_count: Column,
    max_null_rate: float,
) -> Column:
    null_pct = F.bround(null_count.cast("decimal(18,0)") * 100 / count, 1).cast(
        "string"
    )
    null_error = F.format_string(
        NULL_RATE_MESSAGE,
        key,
        null_pct,
        null_count,
        count,
        F.lit(f"{max_null_rate * 100:g}"),
    )
    return F.when(~is_present, F.format_string(MISSING_KEY_MESSAGE, key, count)).when(
        null_count / count > max_null_rate, null_error
    )


def _concat_errors(errors: Sequence[Column]) -> Column:
    return F.nullif(F.concat_ws("; ", *errors), F.lit(""))
