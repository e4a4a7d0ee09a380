"""Lead scoring based on conversion outcomes in historical CRM snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.times import to_utc_date
from tallyhouse.learning.training import (
    evaluate_classifier,
    fit_linear_model,
    save_model,
    score,
)
from tallyhouse.marts.snapshots import get_snapshot_dates
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.staging.contacts import (
    CHANNELS,
    FUNNEL_STAGES,
    clean_contacts,
    deduplicate_snapshots,
)
from tallyhouse.storage.scratch import materialize, resolve_output_folder
from tallyhouse.storage.table import Table

LEAD_STAGES = FUNNEL_STAGES[:-1]
CONVERTED_STAGES = ("customer", "evangelist")

# Categories are one-hot encoded with fixed vocabularies, so null or unseen values encode as all zeros.
LEAD_FEATURES = {
    **{stage: f"lifecycle_stage = '{stage}'" for stage in LEAD_STAGES[1:]},
    **{channel: f"acquisition_channel = '{channel}'" for channel in CHANNELS.values()},
    **{f"has_{name}": f"{name} != ''" for name in ("company", "phone", "owner_id")},
    "unqualified": "lead_status = 'unqualified'",
    "age": "ln(1 + greatest(age_days, 0))",
    "quiet_time": "ln(1 + greatest(quiet_days, 0))",
}


def get_outcome_dates(
    snapshots: Sequence[date], horizon: timedelta
) -> dict[date, date]:
    """Map each snapshot date whose ``horizon`` has fully elapsed to the last subsequent snapshot within it.

    If the history is shorter than the horizon, pair only the first and last snapshots.
    """
    eligible_dates = [
        day for day in snapshots if day + horizon <= snapshots[-1]
    ] or snapshots[:1]
    outcome_dates = {
        day: max(candidate for candidate in snapshots if candidate <= day + horizon)
        for day in eligible_dates
    }
    return {
        day: outcome_date
        for day, outcome_date in outcome_dates.items()
        if outcome_date > day
    }


def label_leads(
    contacts_raw: DataFrame, outcome_dates: Mapping[date, date]
) -> DataFrame:
    """Label the leads of each snapshot in ``outcome_dates`` with their ``converted`` status on its outcome date."""
    snapshot_date = F.col("_partition_date")
    stage = F.col("lifecycle_stage")
    contacts = clean_contacts(deduplicate_snapshots(contacts_raw))
    outcome_date = F.create_map(
        *(F.lit(day) for pair in outcome_dates.items() for day in pair)
    )[snapshot_date]
    leads = contacts.filter(
        snapshot_date.isin(list(outcome_dates)) & stage.isin(*LEAD_STAGES)
    ).select(
        "customer_id",
        snapshot_date,
        outcome_date.alias("judged_on"),
        *(
            "lifecycle_stage",
            "lead_status",
            "acquisition_channel",
            "company",
            "phone",
            "owner_id",
        ),
        F.datediff(snapshot_date, to_utc_date("created_at")).alias("age_days"),
        F.datediff(snapshot_date, to_utc_date("updated_at")).alias("quiet_days"),
    )
    customers = contacts.filter(
        snapshot_date.isin(list(outcome_dates.values())) & stage.isin(*CONVERTED_STAGES)
    ).select(
        "customer_id", snapshot_date.alias("judged_on"), F.lit(True).alias("converted")
    )
    return leads.join(customers, ["customer_id", "judged_on"], "left").fillna(
        {"converted": False}
    )


def lead_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot: date = periods.LEAD_SCORING_DATE,
    converted_by: date = periods.AS_OF,
) -> DataFrame:
    """Predict each lead's probability of converting by a later snapshot, alongside the actual outcome.

    Training excludes snapshots after ``snapshot``. Saves ``lead_model`` and writes holdout metrics to ``lead_quality``.
    """
    folder = resolve_output_folder(spark, output_dir)
    contacts_raw = read_table(spark, data_dir, "contacts_raw")
    is_holdout = F.col("_partition_date") == snapshot
    outcome_dates = get_outcome_dates(
        get_snapshot_dates(contacts_raw.filter(F.col("_partition_date") <= snapshot)),
        converted_by - snapshot,
    )
    leads = materialize(
        label_leads(contacts_raw, {**outcome_dates, snapshot: converted_by})
    )
    model = fit_linear_model(
        leads.filter(~is_holdout).withColumnRenamed("converted", "label"),
        LEAD_FEATURES,
        "binomial",
    )

    def score_and_evaluate() -> DataFrame:
        scored = score(model, leads.filter(is_holdout), "conversion_probability")
        predictions = materialize(
            scored.select(
                "customer_id", "lifecycle_stage", "conversion_probability", "converted"
            )
        )
        Table(spark, folder, "lead_quality").replace(
            evaluate_classifier(predictions, "conversion_probability", "converted")
        )
        return predictions

    return run_concurrently(
        spark,
        score_and_evaluate,
        lambda: save_model(model, spark, folder, "lead_model"),
    )[0]
