"""Tests for the ML models: holdout accuracy, data leakage, reproducibility and model persistence."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.learning.forecast import revenue_forecast
from tallyhouse.learning.leads import lead_scoring, get_outcome_dates
from tallyhouse.learning.payers import (
    churn_prediction,
    customer_value_prediction,
    build_month_end_features,
)
from tallyhouse.learning.segments import RFM_COLUMNS, customer_segments
from tallyhouse.learning.training import load_model, score
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tests.rows import make_contact, make_payment, parse_utc
from tests.support import assert_same_rows, run_sql_definition, write_tables

# Job -> (input table, prediction column, filter for the rows available at training time).
SUPERVISED_JOBS = {
    churn_prediction: (
        "payments_raw",
        "churn_probability",
        pc.field("_loaded_at") < parse_utc("2025-06-02"),
    ),
    customer_value_prediction: (
        "payments_raw",
        "predicted_value",
        pc.field("_loaded_at") < parse_utc("2025-06-02"),
    ),
    lead_scoring: (
        "contacts_raw",
        "conversion_probability",
        pc.field("_partition_date") <= date(2025, 4, 30),
    ),
}
# Job -> the SQL definition of its output, excluding the prediction column.
POPULATIONS = {
    churn_prediction: "churn_outcomes",
    customer_value_prediction: "value_outcomes",
    lead_scoring: "lead_outcomes",
    customer_segments: "recency_frequency_value",
}


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    """Return each job's output on the edge-case dataset."""
    results = run_concurrently(
        spark, *(partial(job, spark, odd_dir) for job in POPULATIONS)
    )
    return {
        job: result_df.toArrow()
        for job, result_df in zip(POPULATIONS, results, strict=True)
    }


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_are_accurate_calibrated_and_reproduced_by_saved_model(
    spark, sample_dir, out
):
    result_df = churn_prediction(spark, sample_dir("sf0.1"), output_dir=out)
    scores = result_df.toPandas()
    auc = roc_auc(scores.churn_probability, scores.churned)
    assert auc >= 0.72
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.08
    )
    assert spark.read.parquet(f"{out}/churn_quality").first().roc_auc == pytest.approx(
        auc, abs=0.005
    )

    features_df = build_month_end_features(
        read_table(spark, sample_dir("sf0.1"), "payments_raw"), date(2025, 6, 1)
    )
    payers_df = features_df.where("month = '2025-05-01' AND payments > 0")
    rescored_df = score(
        load_model(spark, out, "churn_model"), payers_df, "churn_probability"
    )
    assert_same_rows(
        rescored_df.select("customer_id", "churn_probability"),
        result_df.drop("churned"),
    )


def test_value_predictions_outperform_mean_baseline(spark, sample_dir, out):
    predictions = customer_value_prediction(
        spark, sample_dir("sf0.1"), output_dir=out
    ).toPandas()
    actual = predictions.actual_value.astype(float)
    mae = (actual - predictions.predicted_value).abs().mean()
    baseline_mae = (actual - actual.mean()).abs().mean()
    assert mae <= 0.7 * baseline_mae
    assert spark.read.parquet(f"{out}/value_quality").first() == pytest.approx(
        (len(predictions), mae, baseline_mae)
    )


def test_lead_scoring_meets_auc_threshold(spark, sample_dir):
    scores = lead_scoring(spark, sample_dir("sf0.1")).toPandas()
    assert roc_auc(scores.conversion_probability, scores.converted) >= 0.7


@pytest.mark.parametrize("job", [*SUPERVISED_JOBS, customer_segments])
def test_scored_population_and_labels_match_sql_definition(odd_results, odd_dir, job):
    expected = run_sql_definition(odd_dir, POPULATIONS[job])
    assert_same_rows(odd_results[job].select(expected.column_names), expected)


@pytest.mark.parametrize("job", SUPERVISED_JOBS)
def test_scores_do_not_depend_on_future_data_or_row_order(
    spark, odd_results, odd_dir, tmp_path, settings, job
):
    table_name, score_column, cutoff_filter = SUPERVISED_JOBS[job]
    scores = odd_results[job].select(["customer_id", score_column])
    assert (
        scores.num_rows
        and np.isfinite(scores[score_column]).all()
        and pc.min(scores[score_column]).as_py() >= 0
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    pre_cutoff_rows = (
        pq.read_table(f"{odd_dir}/{table_name}.parquet")
        .filter(cutoff_filter)
        .to_pylist()[::-1]
    )
    assert_same_rows(
        job(spark, write_tables(tmp_path, **{table_name: pre_cutoff_rows})).select(
            "customer_id", score_column
        ),
        scores,
    )


@pytest.mark.parametrize("job", [*SUPERVISED_JOBS, customer_segments])
def test_scoring_handles_cold_start_and_empty_input(spark, tmp_path, empty_dir, job):
    data_dir = write_tables(
        tmp_path,
        payments_raw=[make_payment("a", "2025-05-20")],
        contacts_raw=[make_contact("c1", "2025-04-30")],
    )
    single_row_df, empty_df = run_concurrently(
        spark, partial(job, spark, data_dir), partial(job, spark, empty_dir)
    )
    [row] = single_row_df.collect()
    assert None not in tuple(row)
    assert empty_df.isEmpty()


def test_training_uses_only_snapshots_with_known_outcomes():
    days = [date(2025, 1, day) for day in (1, 8, 15, 22)]
    assert get_outcome_dates(days, timedelta(14)) == {
        days[0]: days[2],
        days[1]: days[3],
    }
    assert get_outcome_dates(days, timedelta(60)) == {days[0]: days[3]}
    assert get_outcome_dates(days[:1], timedelta(14)) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segment_clusters_are_compact_and_converged(spark, sample_dir, out, scale):
    customers = customer_segments(spark, sample_dir(scale), output_dir=out).toPandas()
    features = np.log1p(customers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (
        squared_distances[range(len(features)), customers.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    saved_centroids = (
        spark.read.parquet(f"{out}/segment_centres").orderBy("segment").collect()
    )
    assert [row.customers for row in saved_centroids] == list(
        customers.segment.value_counts().sort_index()
    )
    assert np.allclose([row.centre for row in saved_centroids], centroids)


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, settings):
    expected = customer_segments(spark, sample_dir("sf0.01")).toArrow()
    settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(customer_segments(spark, sample_dir("sf0.01")), expected)


def test_forecast_matches_least_squares_fit(spark, tmp_path):
    start = date(2025, 1, 1)
    revenue = np.random.default_rng(1).integers(-50, 500, 181) * (
        np.arange(181) % 5 > 0
    )
    payments = [
        make_payment(f"p{day}", str(start + timedelta(day)), amount=int(net))
        for day, net in enumerate(revenue)
        if net
    ]
    days = np.arange(181 + 30)
    design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
    coefficients, [squared_error], *_ = np.linalg.lstsq(design_matrix[:181], revenue)
    forecast = (
        revenue_forecast(spark, write_tables(tmp_path, payments_raw=payments))
        .orderBy("forecast_date")
        .toPandas()
    )
    assert np.allclose(forecast.forecast_net, design_matrix[181:] @ coefficients)
    assert np.allclose(forecast.fit_rmse, np.sqrt(squared_error / 181))
