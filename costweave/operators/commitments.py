"""Commitment coverage of steady-state usage and potential savings from additional commitments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero
from costweave.functions.money import (
    MONEY_TYPE,
    Number,
    credit_total,
    decimal_literal,
    to_money,
    sum_money,
)
from costweave.operators.lines import filter_dated_lines, with_dimensions

COMMITMENT_KEYS = ("billing_account_id", "sku_id", "currency")
COMMITMENT_CREDIT = "COMMITTED_USE"


def _daily_usage(billing: DataFrame) -> DataFrame:
    """Return daily `usage` and commitment `credits` per commitment key, filling date gaps."""
    commitment_credits = F.filter(
        "credits", lambda credit: credit["type"] == COMMITMENT_CREDIT
    )
    regular_lines = filter_dated_lines(billing).filter(F.col("cost_type") == "regular")
    next_billed_date = F.lead("day").over(
        Window.partitionBy(*COMMITMENT_KEYS).orderBy("day")
    )
    date_range = F.sequence("day", F.coalesce(F.date_sub("next_billed", 1), "day"))
    is_billed = F.col("days_later") == 0
    return (
        with_dimensions(regular_lines, "sku_id", "usage_date")
        .groupBy(*COMMITMENT_KEYS, F.col("usage_date").alias("day"))
        .agg(
            sum_money("cost").alias("cost"),
            F.sum(credit_total(commitment_credits)).alias("credits"),
        )
        .withColumn("next_billed", next_billed_date)
        .select("*", F.posexplode(date_range).alias("days_later", "covered"))
        .select(
            *COMMITMENT_KEYS,
            F.col("covered").alias("day"),
            F.greatest(F.when(is_billed, F.col("cost")), F.lit(0)).alias("usage"),
            F.when(is_billed, F.col("credits")).alias("credits"),
        )
    )


def _commitment_deltas(commitments: DataFrame) -> DataFrame:
    """Emit a positive delta when a commitment starts and a negative one the day after it ends."""
    has_valid_dates = F.col("start_date") <= F.coalesce("end_date", "start_date")
    valid_commitments = commitments.filter(
        has_valid_dates & (F.col("daily_amount") > 0)
    )
    amount = to_money("daily_amount")
    deltas = F.array(
        F.struct(F.col("start_date").alias("day"), amount.alias("change")),
        F.struct(F.date_add("end_date", 1).alias("day"), (-amount).alias("change")),
    )
    return valid_commitments.select(*COMMITMENT_KEYS, F.inline(deltas)).filter(
        F.isnotnull("day")
    )


def commitment_coverage(
    billing: DataFrame, commitments: DataFrame, default_discount: Number = 0.2
) -> DataFrame:
    """Compute steady usage, coverage and optimal extra commitment per account, SKU and currency.

    Steady usage is usage up to the level reached on at least half of the days. An additional
    commitment saves money if it is used on more than (1 - discount) of the days, so the optimal
    `extra_amount` is an order statistic of the uncovered usage. The committed amount is a running
    sum of start and end deltas, which avoids a range join between commitments and days.
    """
    keys = list(COMMITMENT_KEYS)
    keyed_commitments = commitments.dropna(subset=keys)
    discounts = keyed_commitments.filter(F.col("discount") < 1).groupBy(*keys)
    discounts = discounts.agg(F.max("discount").cast("decimal(12,4)").alias("discount"))
    key_window = Window.partitionBy(*keys)
    usage = F.col("usage")
    days = F.col("days")
    price_factor = 1 - F.col("discount")

    def nth_largest(name: str, rank: Column) -> Column:
        return F.max(F.when(F.col(f"{name}_place") == rank, F.col(name))).over(
            key_window
        )

    daily_metrics = (
        _daily_usage(billing)
        .unionByName(_commitment_deltas(keyed_commitments), allowMissingColumns=True)
        .withColumn(
            "pledged",
            coalesce_zero(F.sum("change").over(key_window.orderBy("day"))).cast(
                MONEY_TYPE
            ),
        )
        .filter(usage.isNotNull())
        .join(discounts, keys, "left")
        .withColumn(
            "discount", F.coalesce("discount", decimal_literal(default_discount))
        )
        .withColumn("uncovered", F.greatest(usage - F.col("pledged"), F.lit(0)))
        .withColumn("days", F.count("*").over(key_window).cast("int"))
        .withColumn(
            "usage_place", F.row_number().over(key_window.orderBy(usage.desc()))
        )
        .withColumn(
            "uncovered_place",
            F.row_number().over(key_window.orderBy(F.desc("uncovered"))),
        )
        .withColumn("steady_level", nth_largest("usage", F.ceil(days / 2)))
        .withColumn(
            "extra_amount",
            coalesce_zero(nth_largest("uncovered", F.floor(days * price_factor) + 1)),
        )
    )
    totals = daily_metrics.groupBy(
        *keys, "days", "steady_level", "discount", "extra_amount"
    ).agg(
        F.sum(F.least(usage, "steady_level")).alias("steady_cost"),
        F.sum(F.least(usage, "steady_level", "pledged")).alias("covered_cost"),
        F.sum("credits").alias("commitment_credits"),
        F.sum(F.least("uncovered", "extra_amount")).alias("saved"),
    )
    # The saving has ten decimal places. Scaling by 10,000 leaves six, which a wide decimal retains.
    scaled_saving = F.col("saved") * 10_000 - F.col("extra_amount") * (
        days * price_factor * 10_000
    ).cast("long")
    coverage = F.try_divide(
        F.col("covered_cost") * 100, F.col("steady_cost").cast("double")
    )
    return totals.select(
        *keys,
        "steady_level",
        "steady_cost",
        "covered_cost",
        coverage.alias("coverage_pct"),
        "commitment_credits",
        "discount",
        "extra_amount",
        (scaled_saving.cast("double") / 10_000).alias("extra_saving"),
    )
