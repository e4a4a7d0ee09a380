"""Revenue fact table maintenance: incremental refreshes, schema evolution, late data, backfills and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.times import to_utc_date
from tallyhouse.marts.revenue_fact import (
    CONTACT_ATTRIBUTES,
    PAYMENT_VALUES,
    fact_table,
    revenue_fact,
    succeeded,
    with_measures,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import get_latest_contacts, read_contacts
from tallyhouse.staging.payments import (
    get_latest_payments,
    read_payments,
    get_recent_payments,
)
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table


def refresh_fact(
    table: Table, payments_raw: DataFrame, contacts: DataFrame, inclusive: bool = False
) -> None:
    """Upsert the payments whose latest load has a partition date after the fact table's high-water mark.

    Reloads of the high-water mark date are included only if ``inclusive``. Backfills of older dates are always skipped;
    see :func:`backfill`. Existing rows keep the contact attributes from the run that wrote them. ``contacts`` can be
    staged contacts or a dimension's latest states.
    """
    watermark = max(
        map(date.fromisoformat, table.figures("loaded_through")), default=None
    )
    is_new = (
        F.col("_partition_date") >= watermark
        if inclusive
        else F.col("_partition_date") > watermark
    )
    payments = (
        get_recent_payments(payments_raw, is_new)
        if watermark
        else get_latest_payments(payments_raw)
    )
    table.merge(revenue_fact(payments, contacts), "revenue_key", sync_schema=True)


def refresh_contacts(
    spark: SparkSession, folder: str, contacts_raw: DataFrame
) -> DataFrame:
    """Return each contact's latest attributes, persisting them in ``fact_contacts`` to stage only new snapshots."""
    table = Table(
        spark,
        folder,
        "fact_contacts",
        summary={"loaded_through": "unix_micros(max(_loaded_at))"},
    )
    table.finish_change()
    columns = ("customer_id", *CONTACT_ATTRIBUTES, "updated_at", "_loaded_at")
    match table.figures("loaded_through"):
        case [watermark]:
            new_loads = contacts_raw.filter(
                F.col("_loaded_at") > F.timestamp_micros(F.lit(int(watermark)))
            )
            versions = (
                get_latest_contacts(new_loads).select(*columns).union(table.read())
            )
            return table.replace(
                latest_per_key(versions, ["customer_id"], ["updated_at", "_loaded_at"])
            )
    return table.replace(get_latest_contacts(contacts_raw).select(*columns))


def backfill(
    table: Table, rebuilt: DataFrame, start: date, end: date, key: str = "payment_id"
) -> None:
    """Upsert the ``rebuilt`` rows whose new or stored payment date is between ``start`` and ``end``, inclusive."""
    in_range = F.col("payment_date").between(start, end)
    table.finish_change()
    stored_in_range = (
        table.read().filter(in_range).select(key, F.lit(True).alias("_was_in_range"))
    )
    updates = rebuilt.join(stored_in_range, key, "left").filter(
        in_range | F.col("_was_in_range")
    )
    table.merge(updates.select(*rebuilt.columns), key)


def find_drifted_payments(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the payments whose stored fact row is missing or differs from a full rebuild."""

    def any_column_differs(columns: Sequence[str]) -> Column:
        return F.expr(
            " OR ".join(
                f"stored.{name} IS DISTINCT FROM rebuilt.{name}" for name in columns
            )
        )

    drift_type = (
        F.when(F.isnull("stored.payment_id"), "missing")
        .when(
            any_column_differs(["customer_id", "created_at", *PAYMENT_VALUES]),
            "stale_payment",
        )
        .when(any_column_differs(CONTACT_ATTRIBUTES), "stale_contact")
    )
    join_condition = F.expr("rebuilt.payment_id = stored.payment_id")
    joined = rebuilt.alias("rebuilt").join(
        stored.alias("stored"), join_condition, "left"
    )
    return joined.select(
        "rebuilt.payment_id",
        drift_type.alias("drift"),
        "rebuilt.payment_date",
        F.col("stored.net_revenue").alias("stored_net"),
        F.col("rebuilt.net_revenue").alias("rebuilt_net"),
    ).filter("drift IS NOT NULL")


def revenue_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_runs: Sequence[datetime] = periods.FACT_REFRESH_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the revenue fact table, upserting only payments loaded after its high-water mark.

    First runs a catch-up refresh for each cutoff in ``earlier_runs``, using the data loaded before that cutoff.
    """
    table = fact_table(spark, resolve_output_folder(spark, output_dir))
    payments_raw = read_table(spark, data_dir, "payments_raw")
    contacts_raw = read_table(spark, data_dir, "contacts_raw")
    for run_filter in [
        *(F.col("_loaded_at") < cutoff for cutoff in earlier_runs),
        F.lit(True),
    ]:
        refresh_fact(
            table,
            payments_raw.filter(run_filter),
            refresh_contacts(spark, table.folder, contacts_raw.filter(run_filter)),
        )
    return table.read()


def revenue_fact_drift_audit(
    spark: SparkSession, data_dir: str, *, fact_dir: str | None = None
) -> DataFrame:
    """Detect drift in an incrementally maintained fact table: missing payments, stale values and outdated contacts.

    Audits the table in ``fact_dir``. If omitted, a table is first built by incremental refreshes.
    """
    stored = (
        fact_table(spark, fact_dir).read()
        if fact_dir
        else revenue_fact_incremental(spark, data_dir)
    )
    return find_drifted_payments(
        stored,
        revenue_fact(read_payments(spark, data_dir), read_contacts(spark, data_dir)),
    )


def revenue_fact_schema_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    changed_after: date = periods.MODEL_CHANGE_DATE,
) -> DataFrame:
    """Evolve a fact table's schema during an incremental run: add columns, drop columns and change types.

    Loads up to ``changed_after`` use the old schema, with ``is_paid``. Later loads use the new schema, which drops the
    flag, widens ``amount`` to four decimals, and adds ``currency`` and ``net_revenue``. Both are null in old rows.
    """
    table = Table(spark, resolve_output_folder(spark, output_dir), "payment_amounts")
    raw = read_table(spark, data_dir, "payments_raw")
    uses_old_schema = F.col("_partition_date") <= changed_after
    common_columns = ("payment_id", "payment_date", "status")
    if not table.exists():
        table.replace(
            _stage_with_measures(raw.filter(uses_old_schema)).select(
                *common_columns, "is_paid", "amount", "_partition_date"
            )
        )
    new_schema_rows = _stage_with_measures(raw.filter(~uses_old_schema)).select(
        *common_columns,
        F.col("amount").cast("decimal(20,4)"),
        "currency",
        "net_revenue",
        "_partition_date",
    )
    table.merge(new_schema_rows, "payment_id", sync_schema=True)
    return table.read()


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookback_days: int = 2,
) -> DataFrame:
    """Restate revenue for charges that arrive, settle or are refunded late, and return the adjustments.

    The *reported* figures for a date come from that date's own load. They seed the fact table, and the
    loads from the next ``lookback_days`` days are then upserted into it.
    """
    table = Table(
        spark,
        resolve_output_folder(spark, output_dir),
        "restated_revenue",
        partition_by="payment_date",
    )
    raw = read_table(spark, data_dir, "payments_raw")
    lag_days = F.datediff("_partition_date", _raw_payment_date())
    columns = (
        "payment_id",
        "payment_date",
        "currency",
        "status",
        "net_revenue",
        "_loaded_at",
    )
    reported = materialize(
        _stage_with_measures(raw.filter(lag_days == 0)).select(*columns)
    )
    table.merge(reported, "payment_id", newest_by="_loaded_at")
    late_arrivals = _stage_with_measures(
        raw.filter(lag_days.between(1, lookback_days))
    ).select(*columns)
    table.merge(late_arrivals, "payment_id", newest_by="_loaded_at")

    is_restated = F.col("restated")
    combined = reported.withColumn("restated", F.lit(False)).unionByName(
        table.read().withColumn("restated", F.lit(True))
    )
    return (
        succeeded(combined)
        .groupBy("payment_date", "currency")
        .agg(
            F.count_if(~is_restated).alias("reported_count"),
            total("net_revenue", ~is_restated).alias("reported_net"),
            F.count_if(is_restated).alias("restated_count"),
            total("net_revenue", is_restated).alias("restated_net"),
        )
        .withColumn(
            "adjustment", F.expr("restated_net - reported_net").cast(TOTAL_TYPE)
        )
    )


def revenue_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: date = periods.BACKFILL_START,
    end: date = periods.BACKFILL_END,
    first_built_at: datetime = periods.FACT_REFRESH_CUTOFFS[0],
) -> DataFrame:
    """Backfill a range of payment dates in a fact table from all raw loads, leaving other dates unchanged.

    If the table does not exist yet, it is first built from the data loaded before ``first_built_at``.
    """
    table = Table(
        spark,
        resolve_output_folder(spark, output_dir),
        "payment_revenue",
        partition_by="payment_date",
    )
    raw = read_table(spark, data_dir, "payments_raw")

    def build_fact_rows(loads: DataFrame, backfilled: bool) -> DataFrame:
        columns = ("payment_id", "payment_date", "status", "net_revenue", "_loaded_at")
        return _stage_with_measures(loads).select(
            *columns, F.lit(backfilled).alias("backfilled")
        )

    if not table.exists():
        table.replace(
            build_fact_rows(
                raw.filter(F.col("_loaded_at") < first_built_at), backfilled=False
            )
        )
    backfill(
        table,
        build_fact_rows(_find_backfill_candidates(raw, start, end), backfilled=True),
        start,
        end,
    )
    return table.read()


def backfill_published_fact(
    spark: SparkSession, data_dir: str, *, fact_dir: str, start: date, end: date
) -> DataFrame:
    """Backfill a range of payment dates, including contact attributes, in the revenue fact table in ``fact_dir``."""
    table = fact_table(spark, fact_dir)
    payments = get_latest_payments(
        _find_backfill_candidates(
            read_table(spark, data_dir, "payments_raw"), start, end
        )
    )
    backfill(
        table,
        revenue_fact(payments, read_contacts(spark, data_dir)),
        start,
        end,
        "revenue_key",
    )
    return table.read().filter(F.col("payment_date").between(start, end))


def _find_backfill_candidates(
    payments_raw: DataFrame, start: date, end: date
) -> DataFrame:
    """Return all raw rows of payments dated within the range in any load. No other payment can need a backfill."""
    payment_ids = (
        payments_raw.filter(_raw_payment_date().between(start, end))
        .select("payment_id")
        .distinct()
    )
    return lookup_join(payments_raw, payment_ids, "payment_id", how="left_semi")


def _raw_payment_date() -> Column:
    return to_utc_date(F.timestamp_seconds("created_at"))


def _stage_with_measures(payments_raw: DataFrame) -> DataFrame:
    return with_measures(get_latest_payments(payments_raw))
