"""What-if changes to billing lines, and their effect on the cost views.

`apply_credit_rule` and `scale_costs` return lines in the export schema, so they can be chained,
written out, or passed to any other job.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import entry_count, coalesce_zero
from costweave.functions.dates import usage_date
from costweave.functions.money import (
    DECIMAL_PLACES,
    Number,
    decimal_literal,
    to_money,
    net_cost,
)
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.anomalies import (
    SCORE_COLUMNS,
    is_spike,
    score_against_baseline,
    series_window,
    trailing_mean,
)
from costweave.operators.lines import (
    line_totals,
    once_per_line,
    rounded_cost_columns,
    sum_line_money,
)
from costweave.operators.nesting import credit_entry
from costweave.schema import DAILY_KEYS


def matches_service_day(service: str, day: date) -> Column:
    """Build a predicate matching the lines of the given service and usage date."""
    return (F.col("service.description") == service) & (
        usage_date("usage_start_time") == day
    )


def apply_credit_rule(
    billing: DataFrame, condition: Column, rate: Number, min_cost: Number = 20
) -> DataFrame:
    """Add a credit of `rate` times the cost to the matching lines that cost over `min_cost`."""
    amount = -F.round(to_money("cost") * decimal_literal(rate), DECIMAL_PLACES)
    credit = credit_entry("What-if discount", "WHAT_IF", amount)
    updated_credits = F.array_append(F.coalesce("credits", F.array()), credit)
    is_eligible = condition & (F.col("cost") > min_cost)
    return billing.withColumn(
        "credits", F.when(is_eligible, updated_credits).otherwise(F.col("credits"))
    )


def scale_costs(billing: DataFrame, condition: Column, factor: Number) -> DataFrame:
    """Multiply the cost of the matching lines by `factor`, leaving their credits unchanged."""
    scaled = F.round(to_money("cost") * decimal_literal(factor), DECIMAL_PLACES).cast(
        "double"
    )
    return billing.withColumn(
        "cost", F.when(condition, scaled).otherwise(F.col("cost"))
    )


def credit_rule_impact(
    billing: DataFrame, condition: Column, rate: Number, min_cost: Number = 20
) -> DataFrame:
    """Return daily costs after `apply_credit_rule`, with the count and sum of the added credits."""
    with_credit_count = billing.withColumn(
        "credits_before", entry_count("credits.amount")
    )
    credited = apply_credit_rule(with_credit_count, condition, rate, min_cost)
    totals = line_totals(
        credited.withColumn("added", F.get("credits.amount", "credits_before")),
        *DAILY_KEYS,
        credited_lines=F.count(once_per_line("added")),
        added_credits=coalesce_zero(sum_line_money("added")),
    )
    return totals.select(
        *DAILY_KEYS, *rounded_cost_columns(), "credited_lines", "added_credits"
    )


def scaling_impact(
    billing: DataFrame,
    condition: Column,
    factor: Number,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return anomaly scores after `scale_costs`, with each row's original cost and anomaly flag.

    The original and scaled costs are columns of the same row, so they share one scan and one sort.
    """
    scaled = scale_costs(
        billing.withColumn("cost_before", F.col("cost")), condition, factor
    )
    daily = line_totals(
        scaled, *DAILY_KEYS, gross_before=sum_line_money("cost_before")
    ).select(
        *DAILY_KEYS,
        net_cost("exact_gross", "exact_credits").alias("net_cost"),
        net_cost("gross_before", "exact_credits").alias("net_cost_before"),
    )
    baselines = daily.withColumns(
        {
            "mean": trailing_mean(series_window(), rule.lookback),
            "mean_before": trailing_mean(
                series_window(), rule.lookback, "net_cost_before"
            ),
        }
    )
    was_anomaly = is_spike(F.col("net_cost_before"), F.col("mean_before"), rule)
    return score_against_baseline(baselines, F.col("mean"), rule).select(
        *DAILY_KEYS, *SCORE_COLUMNS, "net_cost_before", was_anomaly.alias("was_anomaly")
    )
