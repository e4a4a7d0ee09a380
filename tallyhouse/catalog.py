"""Registry of jobs runnable by name. Each job takes ``(spark, data_dir)`` plus options and returns a DataFrame."""

from tallyhouse.learning import forecast, leads, payers, segments
from tallyhouse.marts import (
    customer_activity,
    customer_dimension,
    customer_history,
    identity,
    revenue_fact,
    revenue_upkeep,
    snapshots,
    subscriptions,
)
from tallyhouse.plans import (
    daily,
    dashboard,
    ingest,
    load,
    publish,
    sql_models,
    warehouse,
)
from tallyhouse.quality import (
    anomalies,
    assertions,
    audits,
    contracts,
    landed_checks,
    loads,
    validation,
)
from tallyhouse.reports import (
    attribution,
    customers,
    estimates,
    kpis,
    lifecycle,
    marketing,
    orders,
    payments,
    recurring,
)
from tallyhouse.sources import landed, live
from tallyhouse.staging.contacts import stage_contacts
from tallyhouse.staging.payments import stage_payments
from tallyhouse.streaming import history, monitors, raw_load, revenue, visits
from tallyhouse.streaming.orders import stream_order_payment_match

JOBS_BY_AREA = {
    "Ingestion": (
        daily.daily_elt_run,
        daily.multi_source_daily_run,
        live.fetch_from_services,
        ingest.paged_source_scan,
        ingest.multi_source_extract,
        ingest.ingest_payments,
        ingest.ingest_contacts,
        ingest.custom_source_ingest,
        landed.json_schema_inference,
        load.load_raw_tables,
        load.landed_to_revenue_fact,
    ),
    "Staging and marts": (
        stage_payments,
        stage_contacts,
        warehouse.warehouse_build,
        publish.gated_mart_publish,
        sql_models.user_sql_models,
        revenue_fact.revenue_fact_build,
        revenue_fact.revenue_fact_point_in_time,
        revenue_upkeep.revenue_fact_incremental,
        revenue_upkeep.revenue_fact_schema_sync,
        revenue_upkeep.revenue_fact_backfill,
        revenue_upkeep.backfill_published_fact,
        revenue_upkeep.late_data_restatement,
        customer_dimension.customer_states_merge,
        customer_history.customer_history_scd2,
        customer_history.invalidate_hard_deletes,
        snapshots.customer_history_merge,
        snapshots.contact_snapshot_changes,
        subscriptions.customer_plan_history,
        customer_activity.customer_activity_mart,
        identity.payment_contact_match,
        identity.customer_identity_resolution,
    ),
    "Data quality": (
        validation.validate_sources,
        landed_checks.contract_type_check,
        landed_checks.schema_drift_report,
        contracts.payments_contract_check,
        contracts.contacts_contract_check,
        contracts.payments_quarantine,
        assertions.assert_mrr_non_negative,
        assertions.assert_customer_mrr_non_negative,
        revenue_upkeep.revenue_fact_drift_audit,
        anomalies.revenue_anomaly_alerts,
        loads.load_summary,
        loads.source_freshness,
        loads.approx_raw_profile,
        audits.channel_mapping_audit,
        audits.unreadable_time_audit,
        audits.orphan_key_check,
        audits.lookback_coverage,
    ),
    "Dashboard": (
        dashboard.dashboard_refresh,
        dashboard.dashboard_from_marts,
        kpis.daily_revenue_summary,
        kpis.customer_summary,
        kpis.revenue_period_over_period,
        kpis.daily_net_revenue,
        kpis.revenue_by_channel,
        kpis.lifecycle_funnel,
        kpis.conversion_by_channel,
    ),
    "Finance": (
        subscriptions.subscription_mrr,
        recurring.subscription_mrr_movements,
        recurring.monthly_mrr_arr,
        recurring.mrr_movements,
        recurring.net_revenue_retention,
        payments.payment_trends,
        payments.failed_payment_recovery,
        payments.double_charge_review,
        payments.revenue_in_usd,
        payments.revenue_rollup_export,
        estimates.approx_payment_percentiles,
        orders.daily_order_counts,
        orders.order_payment_reconciliation,
    ),
    "Customers": (
        customers.customer_ltv,
        customers.cohort_retention,
        customers.monthly_churn,
        customers.at_risk_customers,
        customers.top_customers_by_channel,
        estimates.approx_active_payers,
        lifecycle.lifecycle_transitions,
        lifecycle.lifecycle_funnel_daily,
    ),
    "Marketing": (
        marketing.cac_by_channel,
        marketing.cac_payback,
        marketing.channel_roas,
        marketing.email_campaign_metrics,
        marketing.web_channel_funnel,
        attribution.touch_attribution,
        attribution.markov_channel_attribution,
    ),
    "Streams": (
        raw_load.stream_raw_load,
        revenue.stream_revenue_fact,
        revenue.stream_daily_revenue,
        history.stream_customer_history,
        monitors.stream_null_rate_monitor,
        monitors.stream_unsettled_payments,
        visits.stream_web_sessions,
        stream_order_payment_match,
    ),
    "Learned models": (
        payers.churn_prediction,
        payers.customer_value_prediction,
        leads.lead_scoring,
        segments.customer_segments,
        forecast.revenue_forecast,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
