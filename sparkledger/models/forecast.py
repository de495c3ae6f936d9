"""Forecasting the daily number of transfer requests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions.clock import day_of
from sparkledger.sources.catalog import TRANSFERS
from sparkledger.sources.tables import Inputs

TRAIN_START_DATE = date(2025, 4, 1)
TRAIN_END_DATE = date(2025, 6, 16)


def transfer_volume_forecast(
    spark: SparkSession,
    inputs: Inputs,
    learn_from: date = TRAIN_START_DATE,
    learn_to: date = TRAIN_END_DATE,
    days_ahead: int = 14,
) -> DataFrame:
    """Return predicted and actual transfer volumes for the days after the training period.

    A day's volume is modelled as its weekday baseline times a linear trend. Both are estimated from
    medians, so the forecast is robust to a few days of outages or traffic spikes.
    """
    training_days = (learn_to - learn_from).days + 1
    if training_days < 7:
        raise ValueError("the learning period must hold every weekday")
    day = F.datediff(day_of("requested_at"), F.lit(learn_from)).alias("day")
    daily_counts = (
        TRANSFERS.read_once(spark, inputs, "requested_at")
        .filter(
            day_of("requested_at").between(
                learn_from, learn_to + timedelta(days=days_ahead)
            )
        )
        .groupBy(day)
        .agg(F.count("*").alias("actual"))
    )
    calendar = spark.range(training_days + days_ahead).select(
        F.col("id").cast("int").alias("day")
    )
    series = calendar.join(daily_counts, "day", "left").fillna({"actual": 0})
    return (
        _with_prediction(series, training_days)
        .filter(F.col("day") >= training_days)
        .select(
            F.date_add(F.lit(learn_from), "day").alias("forecast_date"),
            "actual",
            "predicted",
        )
    )


def _with_prediction(series: DataFrame, training_days: int) -> DataFrame:
    """Fit on the first `training_days` of the series and add a `predicted` column.

    The series has only one row per day, so it is small enough for an unpartitioned window.
    """
    day = F.col("day")
    days_per_third = training_days // 3
    training_volume = F.when(day < training_days, F.col("actual"))
    with_baseline = series.withColumn(
        "level", F.median(training_volume).over(Window.partitionBy(day % 7))
    )

    def median_ratio(day_filter: Column) -> Column:
        """Return the median ratio of volume to weekday baseline over the selected training days."""
        return F.median(
            F.when(day_filter, F.try_divide(training_volume, "level"))
        ).over(Window.partitionBy())

    # Estimate the slope from the first and last thirds. The trend is 1 at the training midpoint.
    ratio_change = median_ratio(day >= training_days - days_per_third) - median_ratio(
        day < days_per_third
    )
    slope = F.coalesce(ratio_change / (training_days - days_per_third), F.lit(0.0))
    trend = 1 + slope * (day - (training_days - 1) / 2)
    return with_baseline.withColumn(
        "predicted", F.greatest(F.col("level") * trend, F.lit(0.0))
    )
