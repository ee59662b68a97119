"""Detection of spend on idle resources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import sum_where
from costweave.functions.dates import (
    SECONDS_PER_HOUR,
    is_weekend,
    shift_timestamp,
    weekend_days,
)
from costweave.functions.money import (
    DECIMAL_PLACES,
    Number,
    divide,
    decimal_literal,
    sum_money,
)
from costweave.operators.lines import (
    filter_dated_lines,
    select_dimensions_and_amounts,
    net_totals,
    with_dimensions,
)
from costweave.operators.planning import WEEKEND_FACTOR
from costweave.schema import SERIES_KEYS

NON_PRODUCTION = ("development", "staging")
RESOURCE_KEYS = ("project_id", "sku_id", "currency")
SESSION_GAP_SECONDS = SECONDS_PER_HOUR


def weekend_waste(
    allocation: DataFrame,
    environments: Sequence[str] = NON_PRODUCTION,
    weekend_factor: Number = WEEKEND_FACTOR,
) -> DataFrame:
    """Compute non-production weekend spend above `weekend_factor` times the weekday average.

    Averages are over calendar days, billed or not, and need a span of at least a week.
    """
    day = F.col("usage_date")
    series_totals = (
        allocation.filter(day.isNotNull() & F.col("environment").isin(*environments))
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.datediff(F.max(day), F.min(day)) + 1).alias("days"),
            weekend_days(F.min(day), F.max(day)).alias("weekend_days"),
            sum_where(~is_weekend(day), "net_cost").alias("weekday_cost"),
            sum_where(is_weekend(day), "net_cost").alias("weekend_cost"),
        )
        .filter(F.col("days") >= 7)
    )
    weekdays = F.col("days") - F.col("weekend_days")
    allowance = (
        F.col("weekday_cost") * decimal_literal(weekend_factor) * F.col("weekend_days")
    )
    excess = divide(
        F.col("weekend_cost") * weekdays - allowance, weekdays, DECIMAL_PLACES
    )
    return series_totals.select(
        *SERIES_KEYS,
        divide("weekday_cost", weekdays, DECIMAL_PLACES).alias("weekday_avg"),
        divide("weekend_cost", "weekend_days", DECIMAL_PLACES).alias("weekend_avg"),
        F.greatest(excess, F.lit(0)).alias("excess_cost"),
    )


def idle_spend_streaks(
    billing: DataFrame,
    environments: Sequence[str] = NON_PRODUCTION,
    tolerance: Number = 0.01,
    min_days: int = 14,
) -> DataFrame:
    """Find streaks of days on which a non-production SKU cost nearly the same as the day before.

    Active workloads have varying costs, so weeks of flat spend usually indicate an idle resource.
    """
    day, cost = F.col("usage_date"), F.col("cost")
    window = Window.partitionBy(*RESOURCE_KEYS).orderBy(day)
    previous_cost = F.lag(cost).over(window)
    continues_streak = (F.datediff(day, F.lag(day).over(window)) == 1) & (
        F.abs(cost - previous_cost) <= previous_cost * decimal_literal(tolerance)
    )
    return (
        with_dimensions(
            filter_dated_lines(billing), *RESOURCE_KEYS, "usage_date", "environment"
        )
        .filter(F.col("environment").isin(*environments))
        .dropna(subset=["project_id", "sku_id"])
        .groupBy(*RESOURCE_KEYS, day)
        .agg(sum_money("cost").alias("cost"))
        .filter(cost > 0)
        .withColumn("opens", ~F.coalesce(continues_streak, F.lit(False)))
        .withColumn("streak", F.count_if("opens").over(window))
        .groupBy(*RESOURCE_KEYS, "streak")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum(cost).alias("gross_cost"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def select_session_lines(billing: DataFrame) -> DataFrame:
    """Select the session columns from lines with a project, a SKU and a positive usage duration."""
    return (
        select_dimensions_and_amounts(
            billing, *RESOURCE_KEYS, "usage_start_time", "usage_end_time"
        )
        .filter(F.col("usage_end_time") > F.col("usage_start_time"))
        .dropna(subset=["project_id", "sku_id"])
    )


def build_partial_sessions(
    usage_lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate lines into partial sessions, bucketing start times by `gap_seconds`.

    Lines in the same bucket always share a session. This leaves at most one row per resource and
    bucket to sort, regardless of the number of lines.
    """
    time_bucket = F.floor(F.unix_seconds("usage_start_time") / gap_seconds)
    return net_totals(
        usage_lines.withColumn("slot", time_bucket),
        *RESOURCE_KEYS,
        "slot",
        session_start=F.min("usage_start_time"),
        session_end=F.max("usage_end_time"),
    ).drop("slot")


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(*RESOURCE_KEYS).orderBy("session_start")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", F.col("session_start") > shift_timestamp(latest_end, gap_seconds)
        )
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy(*RESOURCE_KEYS, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("net_cost").alias("net_cost"),
        )
        .drop("session_no")
    )


def usage_sessions(
    billing: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group usage into sessions per project and SKU, with each session's time range and cost."""
    return merge_sessions(
        build_partial_sessions(select_session_lines(billing), gap_seconds), gap_seconds
    )
