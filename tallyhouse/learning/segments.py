"""K-means customer segmentation on payment recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import periods
from tallyhouse.functions.money import total
from tallyhouse.marts.revenue_fact import read_measured_payments, succeeded
from tallyhouse.storage.scratch import cached, materialize, resolve_output_folder
from tallyhouse.storage.table import Table

RFM_COLUMNS = ("recency_days", "payment_count", "net_revenue")

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 4


def recency_frequency_value(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics for each customer with a successful payment on or before ``as_of``."""
    return (
        succeeded(payments)
        .filter(F.isnotnull("customer_id") & (F.col("payment_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("payment_date")).alias("recency_days"),
            F.count("*").alias("payment_count"),
            total("net_revenue").alias("net_revenue"),
        )
    )


def segment(customers: DataFrame, segments: int, seed: int = 1) -> DataFrame:
    """Add standardised features (``point``) and a cluster ID (``segment``), numbered by ascending monetary value."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    customer_count, *stats = customers.agg(
        F.count("*"),
        *(
            F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
            for feature in log_features
        ),
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    with_features = customers.withColumn("point", F.array(*scaled_features))
    if not any(stddev for _, stddev in stats):
        return with_features.withColumn("segment", F.lit(0))
    centroids = _fit_centroids(
        with_features.select("point"), customer_count, segments, seed
    )
    return with_features.withColumn(
        "segment", _nearest_centroid(F.col("point"), centroids)
    )


def _fit_centroids(
    points: DataFrame, customer_count: int, segments: int, seed: int
) -> list[list[float]]:
    # K-means initialisation samples each partition in order, so partition and sort deterministically for reproducibility.
    num_partitions = max(_MIN_TASKS, customer_count // _CUSTOMERS_PER_TASK)
    weighted_points = (
        points.groupBy("point")
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
    )
    with cached(
        weighted_points.select(
            array_to_vector(F.col("point")).alias("features"), "count"
        )
    ) as features:
        model = KMeans(
            k=segments, seed=seed, weightCol="count", maxIter=100, tol=2e-3
        ).fit(features)
    return sorted(
        (centroid.round(9).tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )


def _nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count, centroid and unscaled mean RFM metrics."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.array(
            *(F.avg(F.col("point")[axis]) for axis in range(len(RFM_COLUMNS)))
        ).alias("centre"),
        *(F.avg(name).cast("double").alias(f"mean_{name}") for name in RFM_COLUMNS),
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = periods.AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers into segments (five by default) by payment recency, frequency and monetary value.

    Writes each segment's size and centroid to ``segment_centres``.
    """
    segmented = segment(
        materialize(
            recency_frequency_value(read_measured_payments(spark, data_dir), as_of)
        ),
        segments,
    )
    Table(spark, resolve_output_folder(spark, output_dir), "segment_centres").replace(
        describe_segments(segmented)
    )
    return segmented.drop("point")
