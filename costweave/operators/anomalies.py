"""Detect cost spikes by comparing each daily cost with its trailing mean.

Windows run over daily aggregates rather than line items, so even a project with a third of all
line items does not skew the window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costweave.functions.money import DECIMAL_PLACES
from costweave.functions.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    alert_severity,
    anomaly_flag,
    percentage_increase,
)
from costweave.operators.costs import SERIES_COST
from costweave.schema import POOLED_SERIES_KEYS, SERIES_KEYS, SERIES_ORDER

BASELINE = "avg_cost_past_7_days"
SUBJECT_COLUMNS = ("usage_date", "project_id", "project_name", "service_description")
SCORE_COLUMNS = (
    "net_cost",
    BASELINE,
    "cost_difference",
    "percentage_increase",
    "is_anomaly",
)
ALERT_COLUMNS = (*SUBJECT_COLUMNS, "net_cost", BASELINE, "percentage_increase")
ALERTS_PER_RUN = 5


def series_window(
    series: Sequence[str] = SERIES_KEYS, order: Sequence[str] = SERIES_ORDER
) -> WindowSpec:
    """Return a window partitioned by the series keys, in chronological order by default."""
    return Window.partitionBy(*series).orderBy(*order)


def trailing_mean(
    window: WindowSpec, lookback: int, cost_column: str = "net_cost"
) -> Column:
    """Return the unrounded mean cost of up to `lookback` preceding rows, skipping missing days."""
    return F.avg(F.col(cost_column).cast(SERIES_COST)).over(
        window.rowsBetween(-lookback, -1)
    )


def baseline_and_difference(cost: Column, mean: Column) -> tuple[Column, Column]:
    """Return the rounded mean and the rounded difference between cost and the unrounded mean."""
    return F.round(mean, DECIMAL_PLACES), F.round(
        cost.cast(SERIES_COST) - mean, DECIMAL_PLACES
    )


def is_spike(cost: Column, mean: Column, rule: SpikeRule = DEFAULT_RULE) -> Column:
    """Return whether `rule` flags the cost as a spike, given its unrounded trailing mean."""
    baseline, difference = baseline_and_difference(cost, mean)
    return anomaly_flag(difference, baseline, rule.min_ratio, rule.min_increase)


def score_against_baseline(
    rows: DataFrame, mean: Column, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score `net_cost` against an unrounded mean: add baseline, difference, percentage and flag."""
    baseline, difference = baseline_and_difference(F.col("net_cost"), F.col("_mean"))
    is_anomaly = anomaly_flag(
        "cost_difference", BASELINE, rule.min_ratio, rule.min_increase
    )
    increase_pct = percentage_increase("cost_difference", BASELINE)
    return (
        rows.withColumn("_mean", mean)
        .withColumns({BASELINE: baseline, "cost_difference": difference})
        .withColumns({"percentage_increase": increase_pct, "is_anomaly": is_anomaly})
        .drop("_mean")
    )


def score_series(
    rows: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    series: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
) -> DataFrame:
    """Score each `net_cost` series against its trailing mean, keeping all input columns."""
    return score_against_baseline(
        rows, trailing_mean(series_window(series, order), rule.lookback), rule
    )


def with_trailing_average(
    daily: DataFrame, lookback: int = DEFAULT_RULE.lookback
) -> DataFrame:
    """Add the trailing mean baseline to each daily row."""
    return score_series(daily, SpikeRule(lookback)).select(*daily.columns, BASELINE)


def cost_difference(
    daily: DataFrame, lookback: int = DEFAULT_RULE.lookback
) -> DataFrame:
    """Add the signed difference between each daily cost and its unrounded trailing mean."""
    return score_series(daily, SpikeRule(lookback)).select(
        *daily.columns, "cost_difference"
    )


def score_split_by_day(
    daily: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    series: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the same scores as `score_series`, partitioning by series and day to reduce skew.

    On a day with many rows, most lookback frames fall entirely within that day. Only each day's
    first and last `lookback` rows go through a series-wide window, which scores the first ones.
    """
    day_window = series_window((*series, "usage_date"), SERIES_ORDER[1:])
    annotated = daily.withColumns(
        {
            "_opens_day": F.row_number().over(day_window) <= rule.lookback,
            "_closes_day": F.lead(F.lit(True), rule.lookback).over(day_window).isNull(),
            "_mean": trailing_mean(day_window, rule.lookback),
        }
    )
    intraday_scores = score_against_baseline(
        annotated.filter("NOT _opens_day"), F.col("_mean"), rule
    )
    boundary_scores = score_series(
        annotated.filter("_opens_day OR _closes_day"), rule, series
    )
    return intraday_scores.unionByName(boundary_scores.filter("_opens_day")).drop(
        "_opens_day", "_closes_day"
    )


def cost_anomalies(
    daily: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    by_currency: bool = False,
    split_days: bool = False,
) -> DataFrame:
    """Score every daily row and flag the spikes.

    A series mixes currencies by default; `by_currency` partitions by currency and keeps the column.
    `split_days` gives the same result for twice the work. Use it only when a series is skewed by
    many project names sharing one ID, such as in an export with missing project IDs.
    """
    score_fn = score_split_by_day if split_days else score_series
    if by_currency:
        scored = score_fn(daily, rule, POOLED_SERIES_KEYS)
        return scored.select(*SUBJECT_COLUMNS, "currency", *SCORE_COLUMNS)
    return score_fn(daily, rule).select(*SUBJECT_COLUMNS, *SCORE_COLUMNS)


def with_severity(alerts: DataFrame) -> DataFrame:
    """Add `severity` and `color` according to `percentage_increase`."""
    level = alert_severity("percentage_increase")
    return alerts.withColumns({"severity": level["severity"], "color": level["color"]})


def flagged_anomalies(scored: DataFrame) -> DataFrame:
    """Return all flagged rows with their `severity` and `color`."""
    return with_severity(scored.filter("is_anomaly").select(*ALERT_COLUMNS))


def anomaly_sort_order() -> list[Column]:
    """Return the sort order for reports and alerts: latest date, then largest cost increase."""
    tiebreakers = (
        "project_id",
        "service_description",
        "project_name",
        "net_cost",
        BASELINE,
    )
    return [F.desc("usage_date"), F.desc("cost_difference"), *map(F.asc, tiebreakers)]


def _get_latest_flagged(scored: DataFrame, limit: int) -> DataFrame:
    return scored.filter("is_anomaly").orderBy(*anomaly_sort_order()).limit(limit)


def latest_anomalies(scored: DataFrame, limit: int = ALERTS_PER_RUN) -> DataFrame:
    """Return the `limit` most recent anomalies across the full history."""
    return _get_latest_flagged(scored, limit).select(*ALERT_COLUMNS)


def ranked_anomalies(scored: DataFrame, limit: int = ALERTS_PER_RUN) -> DataFrame:
    """Return `latest_anomalies` with a `position` column, computed after applying the limit."""
    position = F.row_number().over(
        Window.partitionBy("is_anomaly").orderBy(*anomaly_sort_order())
    )
    return _get_latest_flagged(scored, limit).select(
        position.alias("position"), *ALERT_COLUMNS
    )
