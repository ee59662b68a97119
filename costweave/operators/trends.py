"""Trends that the spike detector's baseline absorbs: growth, level shifts, and forecasts."""

from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import median_of_sorted, coalesce_zero, sum_where
from costweave.functions.dates import is_weekend
from costweave.functions.money import (
    DECIMAL_PLACES,
    TICKS_TYPE,
    TICKS_PER_UNIT,
    Number,
    divide,
    decimal_literal,
    round_float,
    ticks,
)
from costweave.functions.whole_numbers import to_integers
from costweave.operators.costs import pooled_series
from costweave.schema import POOLED_SERIES_KEYS

# Values below this limit can be squared without exceeding Spark's maximum decimal precision.
_EXACT_SQUARE_LIMIT = 1e18


def _get_series_points(daily: DataFrame) -> DataFrame:
    return pooled_series(daily).filter(F.col("net_cost").isNotNull())


def cost_growth_fit(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a least-squares line to each series' daily cost, skipping unbilled days.

    Sums use exact integer arithmetic, so a constant series has a variance of exactly 0. The
    variance falls back to doubles only when the squared costs could overflow a decimal.
    """
    x = F.unix_date("usage_date").cast("decimal(9,0)")
    y = ticks("net_cost")
    n, sum_x, sum_y = F.count("*"), F.sum(x), F.sum(y)
    sum_squares = F.try_sum(F.when(F.abs(y) < _EXACT_SQUARE_LIMIT, y * y))
    exact_yy = F.when(
        n * F.max(F.abs(y)) < _EXACT_SQUARE_LIMIT, n * sum_squares - sum_y * sum_y
    )
    moments = (
        _get_series_points(daily)
        .groupBy(*POOLED_SERIES_KEYS)
        .agg(
            n.cast("int").alias("day_count"),
            sum_y.alias("total"),
            (n * F.max(x) - sum_x).alias("last_offset"),
            (n * F.sum(x * x) - sum_x * sum_x).alias("xx"),
            (n * F.sum(x * y) - sum_x * sum_y).alias("xy"),
            F.coalesce(exact_yy.cast("double"), n * n * F.var_pop(y)).alias("yy"),
        )
        .filter(F.col("day_count") >= min_days)
    )
    xx, xy, yy = F.col("xx"), F.col("xy"), F.col("yy")
    fitted_numerator = F.col("total") * xx + xy * F.col("last_offset")
    r_squared = F.try_divide(F.pow(xy, 2), xx * yy)
    return moments.select(
        *POOLED_SERIES_KEYS,
        "day_count",
        divide(xy, xx * TICKS_PER_UNIT, DECIMAL_PLACES).alias("slope_per_day"),
        divide(
            fitted_numerator, xx * F.col("day_count") * TICKS_PER_UNIT, DECIMAL_PLACES
        ).alias("fitted_last"),
        round_float(r_squared, DECIMAL_PLACES).alias("r_squared"),
    )


def _make_segmentation_udf(min_days: int, min_step: Number, min_ratio: Number):
    """Build a vectorised UDF that applies binary segmentation to an array of costs in ticks.

    The UDF returns each segment as a start index (inclusive) and an end index (exclusive).
    """
    min_step_ticks = Fraction(str(min_step)) * TICKS_PER_UNIT
    exact_min_ratio = Fraction(str(min_ratio))

    def find_best_split(cumsum: np.ndarray, start: int, end: int) -> int | None:
        # Minimising the squared error is equivalent to maximising the explained variance.
        size = end - start
        lengths = np.arange(min_days, end - start - min_days + 1)
        if not len(lengths):
            return None
        diffs = (cumsum[start + lengths] - cumsum[start]) * size - (
            cumsum[[end]] - cumsum[start]
        ) * lengths
        weights = lengths * (size - lengths)
        gains = diffs.astype(float) ** 2 / weights
        # Shortlist candidates with doubles, then pick the best using exact fractions.
        candidates = (
            np.flatnonzero(gains >= gains.max() * (1 - 1e-9)) if gains.any() else [0]
        )
        best_index = max(
            candidates, key=lambda i: Fraction(int(diffs[i]) ** 2, int(weights[i]))
        )
        split = start + int(lengths[best_index])
        left_mean = Fraction(int(cumsum[split] - cumsum[start]), split - start)
        right_mean = Fraction(int(cumsum[end] - cumsum[split]), end - split)
        threshold = max(
            min_step_ticks, exact_min_ratio * min(abs(left_mean), abs(right_mean))
        )
        return split if abs(right_mean - left_mean) >= threshold else None

    def segment_series(costs: np.ndarray) -> list[list[int]]:
        # Fall back to arbitrary-precision Python integers if int64 could overflow.
        fits_int64 = int(np.abs(costs).max()) * len(costs) ** 2 < 2**62
        cumsum = np.append(0, costs).astype(np.int64 if fits_int64 else object).cumsum()
        pending, segments = [(0, len(costs))], []
        while pending:
            start, end = pending.pop()
            if (split := find_best_split(cumsum, start, end)) is None:
                segments.append([start, end])
            else:
                pending += [(start, split), (split, end)]
        return segments

    @F.arrow_udf("array<array<int>>")
    def find_segments(series: pa.Array) -> pa.Array:
        end_offsets = series.value_lengths().fill_null(0).to_numpy().cumsum()
        cost_arrays = np.split(to_integers(series.flatten()), end_offsets)[:-1]
        segments = [
            segment_series(costs) if len(costs) else None for costs in cost_arrays
        ]
        return pa.array(segments, pa.list_(pa.list_(pa.int32())))

    return find_segments


def cost_level_shifts(
    daily: DataFrame, min_days: int = 7, min_step: Number = 20, min_ratio: Number = 0.5
) -> DataFrame:
    """Split each series into segments with a stable mean cost.

    A segment is split at the best change point that leaves at least `min_days` points on each side,
    provided the means differ by at least `min_step` and by `min_ratio` of the smaller absolute
    mean. The recursion and its exact comparisons exceed Spark's decimal precision, so series with
    enough points and range to be split are processed in NumPy, with one value per day.
    """
    points = F.sort_array(
        F.collect_list(F.struct("usage_date", ticks("net_cost").alias("cost")))
    )
    find_segments = _make_segmentation_udf(min_days, min_step, min_ratio)
    start, end = F.col("level")[0], F.col("level")[1]
    days = F.col("points.usage_date")
    costs = F.col("points.cost")
    cost_range = F.array_max(costs) - F.array_min(costs)
    can_split = (F.size(costs) >= 2 * min_days) & (
        cost_range >= decimal_literal(min_step) * TICKS_PER_UNIT
    )
    full_segment = F.array(F.lit(0), F.size(costs))
    segments = F.coalesce(
        find_segments(F.when(can_split, costs)), F.array(full_segment)
    )
    segment_costs = F.slice(costs, start + 1, end - start)
    total = F.aggregate(
        segment_costs,
        F.lit(0).cast(TICKS_TYPE),
        lambda acc, x: (acc + x).cast(TICKS_TYPE),
    )
    return (
        _get_series_points(daily)
        .groupBy(*POOLED_SERIES_KEYS)
        .agg(points.alias("points"))
        .withColumn("levels", segments)
        .select(*POOLED_SERIES_KEYS, "points", F.explode_outer("levels").alias("level"))
        .select(
            *POOLED_SERIES_KEYS,
            days[start].alias("start_date"),
            days[end - 1].alias("end_date"),
            (end - start).alias("day_count"),
            divide(total, (end - start) * TICKS_PER_UNIT, DECIMAL_PLACES).alias(
                "mean_cost"
            ),
        )
    )


def cost_forecast(
    daily: DataFrame,
    start_date: date,
    horizon: int = 14,
    min_history: int = 28,
    seasonality_days: int = 56,
    level_days: int = 14,
) -> DataFrame:
    """Forecast each series for `horizon` days from `start_date`, fitting only on earlier days.

    The weekly seasonal baseline is the median weekday or weekend cost over `seasonality_days`.
    It is scaled by the median ratio of cost to baseline over the last `level_days`, so the forecast
    tracks level shifts and is robust to spikes. For days that are already billed, `actual` allows
    comparing the forecast with `naive`, the mean of the week before `start_date`.
    """
    day, cost = F.col("usage_date"), F.col("net_cost")
    offset = F.datediff(day, F.lit(start_date))
    point = F.when(
        offset.between(-max(seasonality_days, level_days), horizon - 1),
        F.struct(day, cost),
    )
    series = (
        pooled_series(daily)
        .groupBy(*POOLED_SERIES_KEYS)
        .agg(
            F.count_if(offset < 0).alias("history"),
            divide(
                sum_where(offset.between(-7, -1), cost), F.lit(7), DECIMAL_PLACES
            ).alias("naive"),
            F.map_from_entries(F.collect_list(point)).alias("costs"),
        )
        .filter(F.col("history") >= min_history)
    )

    def date_range(start_offset: int, end_offset: int) -> Column:
        return F.sequence(
            *[F.lit(start_date + timedelta(days=n)) for n in (start_offset, end_offset)]
        )

    def cost_on(date_col: Column) -> Column:
        return coalesce_zero(F.try_element_at("costs", date_col))

    def baseline_on(date_col: Column) -> Column:
        return F.when(is_weekend(date_col), F.col("weekend")).otherwise(
            F.col("workday")
        )

    def sorted_costs(weekend: bool) -> Column:
        matching_days = F.filter(
            date_range(-seasonality_days, -1), lambda d: is_weekend(d) == weekend
        )
        return F.sort_array(
            F.transform(matching_days, lambda d: cost_on(d).cast("double"))
        )

    ratios = F.transform(
        date_range(-level_days, -1),
        lambda d: F.when(baseline_on(d) > 0, cost_on(d) / baseline_on(d)),
    )
    return (
        series.withColumns(
            {"workday": sorted_costs(False), "weekend": sorted_costs(True)}
        )
        .withColumns(
            {
                "workday": median_of_sorted("workday"),
                "weekend": median_of_sorted("weekend"),
            }
        )
        .withColumn("ratios", F.sort_array(F.array_compact(ratios)))
        .withColumn("level", F.coalesce(median_of_sorted("ratios"), F.lit(1.0)))
        .withColumn("usage_date", F.explode(date_range(0, horizon - 1)))
        .select(
            day,
            *POOLED_SERIES_KEYS,
            cost_on(day).alias("actual"),
            "naive",
            (baseline_on(day) * F.col("level")).alias("forecast"),
        )
    )
