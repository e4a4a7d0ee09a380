"""Refresh the datasets for the executive dashboard."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.marts.customer_dimension import dimension_table, get_latest_states
from tallyhouse.marts.revenue_fact import fact_table, with_contact
from tallyhouse.reports import kpis
from tallyhouse.session import run_concurrently
from tallyhouse.staging.contacts import read_contacts
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table


def refresh_dashboard(
    fact: DataFrame, customers: DataFrame, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Write the headline KPIs and the three chart datasets, and return them keyed by table name.

    ``fact`` and ``customers`` are each scanned once to build small aggregates from which all outputs are derived.
    """
    spark = fact.sparkSession
    revenue_summary, customer_summary = run_concurrently(
        spark,
        lambda: materialize(
            kpis.summarize_revenue(
                fact, as_of, 2 * kpis.PERIOD_DAYS, by=["acquisition_channel"]
            )
        ),
        lambda: materialize(kpis.summarize_customers(customers)),
    )
    conversion = (
        kpis.compute_conversion_rate(customer_summary).select(F.struct("*")).scalar()
    )
    headline = kpis.compare_periods(revenue_summary, as_of).withColumn(
        "conversion", conversion
    )
    datasets = {
        "headline": headline.select(
            "net_revenue",
            "prior_net_revenue",
            "change_pct",
            "avg_daily_mrr",
            "conversion.*",
        ),
        "daily_net_revenue": kpis.sum_net_revenue_by_day(
            kpis.filter_current_period(revenue_summary, as_of)
        ),
        "revenue_by_channel": kpis.sum_net_revenue_by_channel(
            kpis.filter_current_period(revenue_summary, as_of)
        ),
        "lifecycle_funnel": kpis.build_funnel(customer_summary),
    }
    writes = (
        partial(Table(spark, folder, name).replace, df) for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, *writes), strict=True))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = periods.AS_OF,
) -> DataFrame:
    """Refresh the executive dashboard from the raw tables and return its headline KPIs."""
    contacts = read_contacts(spark, data_dir)
    fact = with_contact(
        kpis.read_period_payments(spark, data_dir, as_of, 2 * kpis.PERIOD_DAYS),
        contacts,
    )
    return refresh_dashboard(
        fact, contacts, resolve_output_folder(spark, output_dir), as_of
    )["headline"]


def dashboard_from_marts(
    spark: SparkSession, data_dir: str, *, as_of: date, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard from the published marts in ``data_dir`` so that it shows only validated data."""
    fact = fact_table(spark, data_dir).read()
    customers = get_latest_states(dimension_table(spark, data_dir).read())
    return refresh_dashboard(
        fact, customers, resolve_output_folder(spark, output_dir), as_of
    )["headline"]
