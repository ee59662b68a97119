"""Backtests for the anomaly detector: thresholds, sensitivity, and late-arriving data."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero
from costweave.functions.dates import SECONDS_PER_HOUR, shift_timestamp, usage_date
from costweave.functions.money import decimal_literal, net_cost
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule, anomaly_flag
from costweave.operators.anomalies import (
    baseline_and_difference,
    is_spike,
    score_series,
    series_window,
    trailing_mean,
)
from costweave.operators.costs import SERIES_COST
from costweave.operators.lines import dimension, line_totals
from costweave.operators.partitioning import spread
from costweave.schema import ALERT_KEYS, DAILY_KEYS, SERIES_KEYS, SERIES_ORDER

MORNING_RUN_HOUR_UTC = 11


def _expand_param_grid(rows: DataFrame, **choices: Sequence[int]) -> DataFrame:
    """Repeat every row for each combination of parameter values."""
    for name, values in choices.items():
        rows = rows.withColumn(name, F.explode(F.lit(sorted(set(values)))))
    return rows


def anomaly_threshold_sweep(
    daily: DataFrame,
    lookbacks: Sequence[int] = (3, 7, 14, 28),
    min_increase_pcts: Sequence[int] = (50, 100, 200),
    min_differences: Sequence[int] = (5, 20, 100),
    current_rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Count flagged rows and series per parameter combination, and the overlap with `current_rule`.

    All lookbacks share one sort, and only rows that pass the loosest thresholds are evaluated
    against the full grid.
    """
    thresholds = {
        "min_increase_pct": min_increase_pcts,
        "min_difference": min_differences,
    }
    param_cols = ["lookback", *thresholds]
    cost = F.col("net_cost")
    one_percent = Decimal("0.01")

    means = daily.withColumns(
        {
            f"mean_{n}": trailing_mean(series_window(), n)
            for n in {*lookbacks, current_rule.lookback}
        }
    )

    def build_scores(lookback: int) -> Column:
        baseline, difference = baseline_and_difference(cost, F.col(f"mean_{lookback}"))
        return F.struct(
            F.lit(lookback).alias("lookback"),
            baseline.alias("baseline"),
            difference.alias("rise"),
        )

    def meets_thresholds(
        increase_pct: int | Column, difference: int | Column
    ) -> Column:
        return anomaly_flag("rise", "baseline", increase_pct * one_percent, difference)

    candidates = means.select(
        *SERIES_KEYS,
        is_spike(cost, F.col(f"mean_{current_rule.lookback}"), current_rule).alias(
            "by_default"
        ),
        F.inline(F.array(*map(build_scores, sorted(set(lookbacks))))),
    ).filter(meets_thresholds(min(min_increase_pcts), min(min_differences)))
    per_series = (
        _expand_param_grid(candidates, **thresholds)
        .filter(meets_thresholds(F.col("min_increase_pct"), F.col("min_difference")))
        .groupBy(*param_cols, *SERIES_KEYS)
        .agg(F.count("*").alias("flagged"), F.count_if("by_default").alias("shared"))
    )
    param_grid = _expand_param_grid(
        daily.sparkSession.range(1), lookback=lookbacks, **thresholds
    )
    return (
        per_series.unionByName(param_grid.select(*param_cols), allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            coalesce_zero(F.sum("flagged")).alias("flagged_rows"),
            F.count("flagged").alias("flagged_series"),
            coalesce_zero(F.sum("shared")).alias("also_default"),
        )
    )


def spike_backtest(
    daily: DataFrame,
    factors: Sequence[int] = (2, 3, 5, 12),
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Simulate single-day spikes at each cost factor and count hits and misses per service."""
    with_mean = daily.withColumn("mean", trailing_mean(series_window(), rule.lookback))
    spiked_cost = F.col("net_cost") * F.col("factor")
    mean = F.col("mean")
    baseline, _ = baseline_and_difference(spiked_cost, mean)
    missed_too_small = F.col("trials") - F.col("caught") - F.col("missed_no_baseline")
    return (
        _expand_param_grid(with_mean.filter(F.col("net_cost") > 0), factor=factors)
        .groupBy("factor", "service_description")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(is_spike(spiked_cost, mean, rule)).alias("caught"),
            F.count_if(coalesce_zero(baseline) <= 0).alias("missed_no_baseline"),
        )
        .withColumn("missed_too_small", missed_too_small)
    )


def _daily_versions(billing: DataFrame, run_hour: int) -> DataFrame:
    """Return every version of each daily row, with the range of check dates it was visible to.

    Each day's check runs the next morning. A null `seen_from` means visible from the start, and a
    null `seen_until` marks the final version.
    """
    first_check = usage_date(
        shift_timestamp("export_time", -run_hour * SECONDS_PER_HOUR, micros=-1)
    )
    seen_from = F.greatest(first_check, dimension(billing, "usage_date"))
    window = Window.partitionBy(*SERIES_KEYS, *SERIES_ORDER).orderBy("seen_from")
    cost = net_cost(
        F.sum("exact_gross").over(window), F.sum("exact_credits").over(window)
    )
    totals = line_totals(
        billing.withColumn("seen_from", seen_from), *DAILY_KEYS, "seen_from"
    )
    # The line count is an upper bound on the version count, and computing it reads no columns.
    return spread(totals, billing.count(), *SERIES_KEYS).select(
        *DAILY_KEYS,
        "seen_from",
        F.lead("seen_from").over(window).alias("seen_until"),
        cost.cast(SERIES_COST).alias("net_cost"),
    )


def _score_point_in_time(versions: DataFrame, rule: SpikeRule) -> DataFrame:
    """Score versions that arrived in time for their day's check, using the data as of that check.

    An on-time row is also visible to every later check, so a version can only be in the baselines
    of the next `lookback` on-time rows. It is replicated to those it was visible to that are large
    enough to be flagged, and each is then scored as a separate short series. This replays all
    morning runs without rescoring the full history for each.
    """
    day, seen_from, seen_until = map(F.col, ("usage_date", "seen_from", "seen_until"))
    is_on_time = seen_from == day
    is_candidate = is_on_time & (
        F.col("net_cost") >= decimal_literal(rule.min_increase)
    )
    own_check = F.when(is_candidate, F.struct(F.col("punctual_no").alias("no"), day))
    lookahead_window = series_window(order=["punctual_no"]).rangeBetween(
        1, rule.lookback
    )
    checks = F.array_prepend("later_checks", own_check)

    check_date = F.col("check.usage_date")
    is_original = F.col("copy_no") == 0
    was_current = (seen_from.isNull() | (seen_from <= check_date)) & (
        seen_until.isNull() | (check_date < seen_until)
    )
    replicated = (
        versions.withColumn("punctual_no", F.count_if(is_on_time).over(series_window()))
        .withColumn("later_checks", F.collect_list(own_check).over(lookahead_window))
        .select("*", F.posexplode_outer(checks).alias("copy_no", "check"))
        .filter(is_original | was_current)
        .withColumn("check_no", F.col("check.no"))
    )
    return (
        score_series(replicated, rule, (*SERIES_KEYS, "check_no"))
        .filter(is_original)
        .withColumn("is_anomaly", F.col("is_anomaly") & F.isnotnull("check_no"))
    )


def morning_run_replay(
    billing: DataFrame,
    run_hour: int = MORNING_RUN_HOUR_UTC,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare the anomalies flagged by each morning's check with those flagged on complete data.

    `outcome` is `confirmed` if both flag a day, `cleared` if late-arriving lines removed the flag,
    and `missed` if the spike appeared only after they arrived.
    """
    increase = F.max(F.when(F.col("is_anomaly"), F.col("percentage_increase")))
    final_rows = (
        _score_point_in_time(_daily_versions(billing, run_hour), rule)
        .groupBy(*DAILY_KEYS)
        .agg(
            F.max(F.when(F.col("seen_until").isNull(), F.col("net_cost"))).alias(
                "net_cost"
            ),
            increase.alias("morning_increase"),
        )
    )
    morning = F.col("morning_increase")
    final = F.col("final_increase")
    outcome = F.when(final.isNull(), "cleared").when(morning.isNull(), "missed")
    return (
        score_series(final_rows, rule)
        .filter(
            F.col("usage_date").isNotNull()
            & (F.col("is_anomaly") | morning.isNotNull())
        )
        .groupBy(*ALERT_KEYS)
        .agg(F.max(morning).alias("morning_increase"), increase.alias("final_increase"))
        .select(
            *ALERT_KEYS, outcome.otherwise("confirmed").alias("outcome"), morning, final
        )
    )
