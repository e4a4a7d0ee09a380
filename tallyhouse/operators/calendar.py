"""Fill gaps in time series so that days and months without data still get a row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def days(
    spark: SparkSession, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Return a date spine with one row per day from ``start_date`` through ``end_date``."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(column)
    )


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery. Materialize ``df`` first if it is expensive to compute."""
    return df.agg(F.max(column)).scalar()


def fill_gaps(
    series: DataFrame, keys: Sequence[str], period: str, unit: str, end_period: Column
) -> DataFrame:
    """Return a row per key and ``unit`` (day or month) from the key's first ``period`` through ``end_period``.

    ``series`` must have one row per key and period. All other columns must be numeric and are zero-filled in the
    added rows. Rows after ``end_period`` are dropped.
    """
    step = F.expr(f"interval 1 {unit}")
    next_period = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    bounded = series.withColumn("_end", end_period).filter(
        F.col(period) <= F.col("_end")
    )
    exploded = bounded.withColumn(
        "_end", F.least(next_period - step, "_end")
    ).withColumn("_period", F.explode(F.sequence(period, "_end", step)))
    is_original = F.col("_period") == F.col(period)
    measures = [name for name in series.columns if name not in (*keys, period)]
    return exploded.select(
        *keys,
        F.col("_period").alias(period),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
