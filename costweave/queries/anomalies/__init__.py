"""Reports that detect, explain and backtest cost spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import anomalies, detectors, learning, tuning
from costweave.queries.common import (
    read_main_export,
    read_daily_view,
    report,
    read_anomaly_view,
)
from costweave.schema import SERIES_KEYS


@report
def cost_anomalies(
    spark: SparkSession, folder: str, split_days: bool = False
) -> DataFrame:
    """Compare daily cost per project and service with its trailing average, and flag spikes.

    `split_days` distributes a series across tasks to mitigate skew when many names share one ID.
    """
    return anomalies.cost_anomalies(
        read_daily_view(spark, folder), split_days=split_days
    )


@report
def trailing_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily cost view with the mean of the previous seven rows in each series."""
    return anomalies.with_trailing_average(read_daily_view(spark, folder))


@report
def cost_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily cost view with each row's difference from its trailing average."""
    return anomalies.cost_difference(read_daily_view(spark, folder))


@report
def swing_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum percentage increase per project and service."""
    return (
        read_anomaly_view(spark, folder)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("percentage_increase").alias("scored_rows"),
            F.min("percentage_increase").alias("lowest_increase"),
            F.max("percentage_increase").alias("highest_increase"),
        )
    )


@report
def flags_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return anomaly count and last flagged date per project and service, to find noisy series."""
    return (
        read_anomaly_view(spark, folder)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_anomaly").alias("flagged_rows"),
            F.max(F.when(F.col("is_anomaly"), F.col("usage_date"))).alias(
                "last_flagged_on"
            ),
        )
    )


@report
def calendar_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes against the previous seven calendar days, zero-filling unbilled days."""
    return detectors.calendar_day_anomalies(read_daily_view(spark, folder))


@report
def weekday_robust_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes against the median for the same weekday over the previous six weeks."""
    return detectors.weekday_robust_anomalies(read_daily_view(spark, folder))


@report
def cost_center_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each cost centre's daily spend."""
    return detectors.cost_center_anomalies(read_main_export(spark, folder))


@report
def new_spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect significant spend that has no positive baseline to compare against."""
    return detectors.new_spend_alerts(read_main_export(spark, folder))


@report
def capped_baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes against a baseline in which earlier spikes are capped."""
    return detectors.capped_baseline_anomalies(read_daily_view(spark, folder))


@report
def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each project's days by an anomaly score over spend mix, usage, prices and credits."""
    return learning.learned_anomaly_scores(
        read_main_export(spark, folder), read_anomaly_view(spark, folder)
    )


@report
def anomaly_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts for each of 36 detector configurations."""
    return tuning.anomaly_threshold_sweep(read_daily_view(spark, folder))


@report
def spike_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the detection rate for simulated spikes of 2, 3, 5 and 12 times the daily cost."""
    return tuning.spike_backtest(read_daily_view(spark, folder))


@report
def morning_run_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily runs to find alerts confirmed, cleared or missed due to late-arriving data."""
    return tuning.morning_run_replay(read_main_export(spark, folder))
