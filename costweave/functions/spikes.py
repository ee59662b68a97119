"""Cost spike detection and alert severity classification."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from costweave.functions.columns import ColumnOrName, to_column
from costweave.functions.money import Number, decimal_literal, percentage

# Alert colors as 24-bit RGB integers, and the percentage increase above which an alert is red.
RED = 15158332
YELLOW = 15844367
RED_THRESHOLD_PCT = 200


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for flagging a daily cost as a spike.

    The baseline is the mean of up to `lookback` preceding rows. A spike exceeds it by at least
    `min_ratio` times the baseline and by at least `min_increase`. The absolute threshold
    suppresses alerts for very low-cost services.
    """

    lookback: int = 7
    min_ratio: Number = 1
    min_increase: Number = 20

    def __post_init__(self) -> None:
        if self.lookback < 1 or self.min_ratio <= 0 or self.min_increase < 0:
            raise ValueError(
                f"{self} needs a positive lookback and ratio, and no negative amount"
            )


DEFAULT_RULE = SpikeRule()


def percentage_increase(difference: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the difference as a percentage of the baseline, to two decimal places.

    The result is null if the baseline is null or 0.
    """
    return percentage(difference, baseline).cast("decimal(30,2)")


def anomaly_flag(
    difference: ColumnOrName,
    baseline: ColumnOrName,
    min_ratio: Number | Column = DEFAULT_RULE.min_ratio,
    min_increase: Number | Column = DEFAULT_RULE.min_increase,
) -> Column:
    """Flag increases over a positive baseline that meet both thresholds. Never returns null."""
    difference = to_column(difference)
    baseline = to_column(baseline)
    is_spike = (
        (difference >= decimal_literal(min_increase))
        & (baseline > 0)
        & (difference >= baseline * decimal_literal(min_ratio))
    )
    return F.coalesce(is_spike, F.lit(False))


def alert_severity(
    increase_pct: ColumnOrName, red_threshold_pct: Number = RED_THRESHOLD_PCT
) -> Column:
    """Return a struct of `severity` and `color` for a percentage increase."""
    is_red = to_column(increase_pct) > decimal_literal(red_threshold_pct)
    return F.struct(
        F.when(is_red, "red").otherwise("yellow").alias("severity"),
        F.when(is_red, RED).otherwise(YELLOW).cast("long").alias("color"),
    )
