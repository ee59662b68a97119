"""Spike detector variants, each addressing a limitation of the standard detector."""

from decimal import Decimal
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import median_of_sorted, coalesce_zero
from costweave.functions.money import (
    TICKS_PER_UNIT,
    Number,
    decimal_literal,
    net_cost,
    ticks,
)
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.functions.whole_numbers import to_decimals, to_integers
from costweave.operators.anomalies import (
    BASELINE,
    SCORE_COLUMNS,
    SUBJECT_COLUMNS,
    cost_anomalies,
    is_spike,
    score_against_baseline,
    score_series,
    series_window,
    trailing_mean,
)
from costweave.operators.costs import daily_cost_by_service, pooled_series
from costweave.operators.lines import filter_dated_lines, dimension, line_totals
from costweave.schema import DAILY_KEYS, POOLED_SERIES_KEYS, SERIES_KEYS, SERIES_ORDER


def calendar_day_anomalies(
    daily: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score against the preceding calendar days, per currency, treating unbilled days as zero."""
    day = F.col("usage_date")
    next_billed_date = F.lead(day).over(
        series_window(POOLED_SERIES_KEYS, ["usage_date"])
    )
    # Explode each billed day over the gap that follows it to avoid joining a calendar table.
    date_range = F.sequence(day, F.coalesce(F.date_sub("next_billed", 1), day))
    is_gap = F.col("days_later") > 0
    gap_filled = (
        pooled_series(daily)
        .withColumn("next_billed", next_billed_date)
        .select(
            *POOLED_SERIES_KEYS,
            "net_cost",
            F.posexplode(date_range).alias("days_later", "usage_date"),
        )
        .select(
            "usage_date",
            *POOLED_SERIES_KEYS,
            is_gap.alias("is_gap"),
            coalesce_zero(F.when(~is_gap, F.col("net_cost"))).alias("net_cost"),
        )
    )
    return score_series(gap_filled, rule, POOLED_SERIES_KEYS, ["usage_date"])


def weekday_robust_anomalies(
    daily: DataFrame,
    weeks: int = 6,
    min_history: int = 3,
    mad_threshold: Number = 5,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Score against the median of the same weekday in earlier weeks.

    This baseline is robust to weekly seasonality and to earlier spikes. `spread` is the median
    absolute deviation (MAD) of those weeks from the baseline.
    """
    weekday_window = (
        Window.partitionBy(*POOLED_SERIES_KEYS, F.weekday("usage_date"))
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    history = F.when(F.array_size("history") >= min_history, F.sort_array("history"))
    abs_deviations = F.transform(
        "history", lambda cost: F.abs(cost - F.col("baseline"))
    )
    increase = F.col("net_cost") - F.col("baseline")
    is_anomaly = (
        (increase >= decimal_literal(rule.min_increase))
        & (increase >= F.abs("baseline") * decimal_literal(rule.min_ratio))
        & (increase >= F.col("spread") * decimal_literal(mad_threshold))
    )
    return (
        pooled_series(daily)
        .filter(F.col("net_cost").isNotNull())
        .withColumn("history", F.collect_list("net_cost").over(weekday_window))
        .withColumn("history", history)
        .withColumn("baseline", median_of_sorted("history"))
        .withColumn("distances", F.sort_array(abs_deviations))
        .withColumn("spread", median_of_sorted("distances"))
        .withColumn("is_anomaly", F.coalesce(is_anomaly, F.lit(False)))
        .select(
            "usage_date",
            *POOLED_SERIES_KEYS,
            "net_cost",
            "baseline",
            "spread",
            "is_anomaly",
        )
    )


def cost_center_anomalies(
    billing: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score daily spend per cost centre and environment, so alerts reach the budget owner."""
    series_keys = ("cost_center", "environment", "currency")
    daily = line_totals(filter_dated_lines(billing), "usage_date", *series_keys).select(
        "usage_date",
        *series_keys,
        net_cost("exact_gross", "exact_credits").alias("net_cost"),
    )
    return score_series(daily, rule, series_keys, ["usage_date"])


def new_spend_alerts(billing: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Find significant spend with no positive baseline, which the standard detector cannot flag.

    The earliest usage date is excluded because no series has any history on that date.
    """
    first_day = billing.agg(F.min(dimension(billing, "usage_date"))).scalar()
    baseline = F.col(BASELINE)
    reason = (
        F.when(baseline.isNull(), "no_history")
        .when(baseline == 0, "zero_baseline")
        .when(baseline < 0, "negative_baseline")
    )
    return (
        cost_anomalies(daily_cost_by_service(billing), rule)
        .select(*SUBJECT_COLUMNS, "net_cost", BASELINE, reason.alias("reason"))
        .filter(
            F.col("reason").isNotNull()
            & (F.col("net_cost") >= decimal_literal(rule.min_increase))
        )
        .filter(F.col("usage_date") > first_day)
    )


def _make_capped_sum_mapper(rule: SpikeRule):
    """Build an Arrow mapper that appends the trailing sum of capped costs, in ticks, to each row.

    The input must contain complete, sorted series. Only the lookback window is carried between
    batches. Each batch is scored in one vectorised pass, then only rows that follow a changed
    capped cost are rescored.
    """
    lookback = rule.lookback
    min_increase_ticks = ceil(Fraction(str(rule.min_increase)) * TICKS_PER_UNIT)
    ratio_numerator, ratio_denominator = Fraction(
        str(rule.min_ratio)
    ).as_integer_ratio()
    max_safe_ticks = 2**62 // (4 * max(lookback, ratio_numerator, ratio_denominator))
    lags = np.arange(1, lookback + 1)

    def cap_spikes(
        cost: np.ndarray, total: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        baseline = (2 * total + count) // (2 * count)
        increase = (2 * (cost * count - total) + count) // (2 * count)
        meets_ratio = increase * ratio_denominator >= baseline * ratio_numerator
        return np.where(
            (baseline > 0) & (increase >= min_increase_ticks) & meets_ratio,
            2 * baseline,
            cost,
        )

    def append_capped_totals(batches):
        cost_buffer = np.zeros(lookback, np.int64)
        for batch in batches:
            costs = to_integers(batch["ticks"])
            cost_buffer = np.concatenate([cost_buffer[-lookback:], costs])
            # Fall back to arbitrary-precision Python integers if int64 could overflow.
            dtype = object if np.abs(cost_buffer).max() > max_safe_ticks else np.int64
            costs = costs.astype(dtype)
            cost_buffer = cost_buffer.astype(dtype)
            series_offsets = batch["earlier"].to_numpy()
            counts = np.maximum(batch["known"].to_numpy(), 1)
            totals = np.zeros(len(costs), dtype)
            pending_idx = np.arange(len(costs))
            while len(pending_idx):
                history = cost_buffer[pending_idx[:, None] + lookback - lags]
                totals[pending_idx] = np.where(
                    lags <= series_offsets[pending_idx, None], history, 0
                ).sum(axis=1)
                capped = cap_spikes(
                    costs[pending_idx], totals[pending_idx], counts[pending_idx]
                )
                changed_idx = pending_idx[capped != cost_buffer[pending_idx + lookback]]
                cost_buffer[pending_idx + lookback] = capped
                pending_idx = np.unique(changed_idx[:, None] + lags)
                pending_idx = pending_idx[pending_idx < len(costs)]
            yield batch.append_column("capped_total", to_decimals(totals))

    return append_capped_totals


def capped_baseline_anomalies(
    daily: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score against a history in which each flagged cost is replaced by twice its own baseline.

    This stops one spike from masking the next. `newly_flagged` marks anomalies that the standard
    detector misses. Each score depends on earlier scores, which a window frame cannot express, so
    the sorted series are streamed through Python to compute just that rolling sum.
    """
    window = series_window()
    sorted_series = daily.select(
        *DAILY_KEYS,
        "net_cost",
        ticks("net_cost").alias("ticks"),
        (F.row_number().over(window) - 1).alias("earlier"),
        F.count("net_cost").over(window.rowsBetween(-rule.lookback, -1)).alias("known"),
        trailing_mean(window, rule.lookback).alias("plain_mean"),
    ).sortWithinPartitions(*SERIES_KEYS, *SERIES_ORDER)
    schema = sorted_series.withColumn("capped_total", F.col("ticks")).schema
    with_capped_totals = sorted_series.mapInArrow(_make_capped_sum_mapper(rule), schema)

    capped_mean = F.try_divide(
        F.col("capped_total") * (1 / Decimal(TICKS_PER_UNIT)), "known"
    )
    is_standard_spike = is_spike(F.col("net_cost"), F.col("plain_mean"), rule)
    return score_against_baseline(
        with_capped_totals, capped_mean.cast("decimal(31,8)"), rule
    ).select(
        *DAILY_KEYS,
        *SCORE_COLUMNS,
        (F.col("is_anomaly") & ~is_standard_spike).alias("newly_flagged"),
    )
