"""Month-end finance reports: credits, restatements, variances, accruals and currency conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero, sum_where
from costweave.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    utc_day_start,
    shift_timestamp,
    usage_date,
)
from costweave.functions.money import (
    DECIMAL_PLACES,
    divide,
    to_micros,
    net_micros,
    percentage,
    round_float,
    sum_micros,
    sum_money,
)
from costweave.operators.joins import join_lookup
from costweave.operators.lines import (
    filter_dated_lines,
    dimension,
    net_totals,
    with_dimensions,
)
from costweave.schema import DAILY_KEYS, POOLED_SERIES_KEYS

USD = "USD"


def credit_breakdown(billing: DataFrame) -> DataFrame:
    """Return the total and effective discount of each credit type per service and month."""
    keys = ("usage_month", "currency", "service_description")
    credits = F.arrays_zip("credits.type", "credits.amount")
    exploded_credits = with_dimensions(billing, *keys).select(
        *keys, "cost", F.posexplode_outer(credits).alias("credit_no", "credit")
    )
    # Count a line's cost only on its first credit to avoid double counting in the group total.
    type_totals = exploded_credits.groupBy(
        *keys, F.col("credit.type").alias("credit_type")
    ).agg(
        F.count("credit.amount").alias("credit_count"),
        sum_money("credit.amount").alias("credit_amount"),
        sum_money("if(credit_no > 0, NULL, cost)").alias("gross_cost"),
    )
    group_gross = coalesce_zero(F.sum("gross_cost").over(Window.partitionBy(*keys)))
    return (
        type_totals.withColumn("gross_cost", group_gross)
        .filter(F.col("credit_count") > 0)
        .withColumn("discount_pct", percentage(-F.col("credit_amount"), "gross_cost"))
    )


def month_close_restatement(billing: DataFrame, closing_day: int = 3) -> DataFrame:
    """Return each account's net cost at month close and the amount added by late-arriving lines.

    A month closes at 00:00 UTC on `closing_day` of the next month.
    """
    keys = ("billing_account_id", "usage_month", "currency", "cost_type")
    close_time = utc_day_start(
        F.date_add(F.last_day(dimension(billing, "usage_date")), closing_day)
    )
    is_late = F.coalesce(F.col("export_time") >= close_time, F.lit(False))
    late = F.col("late")
    return (
        net_totals(
            filter_dated_lines(billing).withColumn("late", is_late), *keys, "late"
        )
        .groupBy(*keys)
        .agg(
            sum_where(~late, "net_cost").alias("closed_net"),
            sum_where(late, "net_cost").alias("late_net"),
            F.sum("net_cost").alias("final_net"),
            sum_where(late, "line_count").alias("late_lines"),
        )
    )


def top_skus_per_project(billing: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top SKUs by net cost per project and month, with their share of the total."""
    keys = ("usage_month", "project_id", "currency")
    window = Window.partitionBy(*keys)
    return (
        net_totals(billing, *keys, "sku_id")
        .withColumn(
            "position",
            F.row_number().over(window.orderBy(F.desc("net_cost"), "sku_id")),
        )
        .withColumn("bill", F.sum("net_cost").over(window))
        .filter(F.col("position") <= top_n)
        .withColumn("share_pct", percentage("net_cost", "bill"))
        .select(*keys, "position", "sku_id", "net_cost", "share_pct")
    )


def month_over_month_change(billing: DataFrame) -> DataFrame:
    """Compute the monthly cost change per project and service, including new and stopped spend."""
    month = F.col("usage_month")
    cost = F.col("net_cost")
    day = dimension(billing, "usage_date")
    date_bounds = billing.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    # Emit each total twice: as its own month's current value and the next month's previous value.
    exploded_totals = net_totals(
        filter_dated_lines(billing), "usage_month", *POOLED_SERIES_KEYS
    ).select(
        *POOLED_SERIES_KEYS,
        cost,
        F.posexplode(F.array(month, F.add_months(month, 1))).alias(
            "age", "usage_month"
        ),
    )
    current, previous = F.col("now"), F.col("before")
    status = (
        F.when(previous.isNull(), "new")
        .when(current.isNull(), "stopped")
        .otherwise("continuing")
    )
    return (
        exploded_totals.filter(
            (month > date_bounds["first"]) & (month <= date_bounds["last"])
        )
        .groupBy(month, *POOLED_SERIES_KEYS)
        .agg(
            F.sum(F.when(F.col("age") == 0, cost)).alias("now"),
            F.sum(F.when(F.col("age") == 1, cost)).alias("before"),
        )
        .select(
            month,
            *POOLED_SERIES_KEYS,
            coalesce_zero(current).alias("net_cost"),
            coalesce_zero(previous).alias("previous_net_cost"),
            percentage(coalesce_zero(current) - previous, F.abs(previous)).alias(
                "change_pct"
            ),
            status.alias("status"),
        )
    )


def price_volume_variance(billing: DataFrame) -> DataFrame:
    """Decompose each SKU's month-over-month cost change into volume and price effects."""
    keys = ("sku_id", "unit", "currency")
    priced_lines = filter_dated_lines(billing).filter(
        (F.col("cost_type") == "regular")
        & F.col("sku.id").isNotNull()
        & F.col("cost").isNotNull()
        & (F.col("usage.amount") > 0)
    )
    # Decimal sums are order-independent. Any residual lost in the cast is summed separately.
    amount = F.col("usage.amount")
    decimal_amount = coalesce_zero(amount.try_cast("decimal(28,9)"))
    total_usage = F.sum(decimal_amount).cast("double") + F.sum(
        amount - decimal_amount.cast("double")
    )
    monthly = (
        with_dimensions(priced_lines, "usage_month", "sku_id")
        .withColumn("unit", F.col("usage.unit"))
        .groupBy("usage_month", *keys)
        .agg(sum_money("cost").alias("gross_cost"), total_usage.alias("usage_amount"))
        .withColumn(
            "unit_price",
            F.try_divide("gross_cost", F.col("usage_amount").cast("double")),
        )
    )
    month_window = Window.partitionBy(*keys).orderBy("usage_month")
    is_consecutive = F.add_months(F.lag("usage_month").over(month_window), 1) == F.col(
        "usage_month"
    )

    def monthly_delta(name: str) -> Column:
        return F.when(is_consecutive, F.col(name) - F.lag(name).over(month_window))

    volume_effect = monthly_delta("usage_amount") * F.lag("unit_price").over(
        month_window
    )
    return monthly.withColumns(
        {
            "volume_effect": round_float(volume_effect, 2),
            "price_effect": round_float(monthly_delta("gross_cost") - volume_effect, 2),
        }
    )


def prorated_daily_cost(billing: DataFrame) -> DataFrame:
    """Compute daily cost by prorating each line over its usage period in proportion to time.

    Each day's share is the difference between consecutive rounded cumulative amounts, so a line's
    shares sum exactly to its net cost.
    """
    keys = ("billing_account_id", "service_description", "currency")
    start = F.col("usage_start_time")
    end = F.col("usage_end_time")
    first_day = dimension(billing, "usage_date")
    extra_days = F.when(
        end > start, F.datediff(usage_date(shift_timestamp(end, micros=-1)), first_day)
    )
    lines = with_dimensions(billing, *keys).select(
        *keys,
        first_day.alias("first_day"),
        coalesce_zero(extra_days).alias("more_days"),
        (F.unix_micros(start) - F.unix_micros(utc_day_start(first_day))).alias(
            "head_start"
        ),
        (F.unix_micros(end) - F.unix_micros(start)).alias("length"),
        net_micros().alias("net"),
    )

    def accrued_cost(days: Column) -> Column:
        elapsed_micros = days * (SECONDS_PER_DAY * MICROS_PER_SECOND) - F.col(
            "head_start"
        )
        prorated = divide(F.col("net") * elapsed_micros, "length", 0)
        return (
            F.when(days == 0, 0)
            .when(days > F.col("more_days"), F.col("net"))
            .otherwise(prorated)
        )

    day_offset = F.col("day_no")
    return (
        lines.withColumn("day_no", F.explode(F.sequence(F.lit(0), "more_days")))
        .groupBy(F.date_add("first_day", day_offset).alias("usage_date"), *keys)
        .agg(
            F.count("*").alias("piece_count"),
            sum_micros(accrued_cost(day_offset + 1) - accrued_cost(day_offset)).alias(
                "net_cost"
            ),
        )
    )


def _build_daily_rates(exchange_rates: DataFrame) -> DataFrame:
    """Forward-fill rates to one row per `day`, from each currency's first rate date to its last."""
    latest_rate = F.max(F.struct("published_at", "usd_per_unit"))["usd_per_unit"]
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    return (
        exchange_rates.filter((F.col("usd_per_unit") > 0) & (F.col("currency") != USD))
        .groupBy("currency", "rate_date")
        .agg(latest_rate.alias("usd_per_unit"))
        .withColumn("until", F.coalesce(F.date_sub(next_date, 1), "rate_date"))
        .withColumn("day", F.explode(F.sequence("rate_date", "until")))
        .drop("until")
    )


def daily_cost_in_usd(daily: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Convert daily net cost to USD at the latest rate on or before each usage date.

    The as-of lookup is an equi-join on forward-filled daily rates. Dates after a currency's last
    rate date are clamped to that date.
    """
    daily_rates = _build_daily_rates(exchange_rates)
    last_rate_dates = daily_rates.groupBy("currency").agg(
        F.max("day").alias("last_day")
    )
    clamped_date = F.when(F.col("usage_date") > F.col("last_day"), F.col("last_day"))
    with_join_key = join_lookup(daily, last_rate_dates, ["currency"]).withColumn(
        "day", clamped_date.otherwise(F.col("usage_date"))
    )
    rate = F.when(F.col("currency") == USD, 1.0).otherwise(F.col("usd_per_unit"))
    cost_usd = divide(
        F.col("net_cost") * to_micros(rate), F.lit(1_000_000), DECIMAL_PLACES
    )
    return join_lookup(with_join_key, daily_rates, ["currency", "day"]).select(
        *DAILY_KEYS,
        "net_cost",
        "rate_date",
        rate.alias("usd_per_unit"),
        cost_usd.alias("net_cost_usd"),
    )
