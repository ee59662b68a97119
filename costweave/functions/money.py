"""Exact money arithmetic.

Exports store amounts as doubles with at most six decimal places. Floating-point sums depend on row
order, so amounts are converted to decimals first. Rounding is HALF_UP (ties away from zero).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from costweave.functions.columns import ColumnOrName, coalesce_zero, to_column

MONEY_TYPE = "decimal(28,6)"
MICROS_TYPE = "decimal(28,0)"
# Below this limit, multiplying a double by 1e6 and rounding gives the exact amount in micros.
EXACT_SCALING_LIMIT = 10**9
# The loader rejects amounts at or above this limit, leaving four digits of headroom for totals.
AMOUNT_LIMIT = 1e18
# The cost views use four decimal places. A tick is the smallest unit at that scale (0.0001).
DECIMAL_PLACES = 4
TICKS_TYPE = "decimal(28,0)"
TICKS_PER_UNIT = 10**DECIMAL_PLACES
# Bit width of the low part when micros are split into high and low parts for summation.
_LOW_BITS = 20
# Conservative upper bound on the relative error of double-precision division.
_QUOTIENT_ERROR = 1e-14

Number = int | float | Decimal


def decimal_literal(number: Number | Column) -> Column:
    """Convert a number to a decimal literal to keep arithmetic exact. Columns pass through."""
    return number if isinstance(number, Column) else F.lit(Decimal(str(number)))


def to_micros(amount: ColumnOrName) -> Column:
    """Convert an exported amount to integer micros (millionths of a unit).

    Spark casts doubles to decimals via strings, which is several times slower than scaling, so
    that cast is only used for large amounts.
    """
    amount = to_column(amount)
    scaled = F.rint(amount * 1e6).cast("long").cast(MICROS_TYPE)
    parsed = (amount.cast(MONEY_TYPE) * 1_000_000).cast(MICROS_TYPE)
    return F.when(F.abs(amount) < EXACT_SCALING_LIMIT, scaled).otherwise(parsed)


def from_micros(micros: Column) -> Column:
    """Convert integer micros to a decimal with scale 6."""
    return (micros * Decimal("0.000001")).cast(MONEY_TYPE)


def to_money(amount: ColumnOrName) -> Column:
    """Convert an exported amount to a decimal with scale 6."""
    return from_micros(to_micros(amount))


def ticks(amount: ColumnOrName) -> Column:
    """Convert a decimal with scale 4 to an integer number of ticks."""
    return (to_column(amount) * TICKS_PER_UNIT).cast(TICKS_TYPE)


def sum_micros(micros: ColumnOrName) -> Column:
    """Sum a column of micros and return the total as a decimal with scale 6."""
    return from_micros(F.sum(micros))


def sum_money_sql(amount: str) -> str:
    """Build a SQL aggregate for the exact sum of exported amounts, null if all inputs are null.

    Spark deserializes and reserializes a wide decimal accumulator for every row. To avoid that,
    whole billions and the high and low bits of the remaining micros are summed as three 64-bit
    integers, then combined into a decimal once per group.
    """
    billion, radix = EXACT_SCALING_LIMIT, 2**_LOW_BITS
    is_large = f"abs({amount}) >= {billion}D"
    decimal_amount = f"cast({amount} AS {MONEY_TYPE})"
    billions_sum = (
        f"coalesce(sum(if({is_large}, {decimal_amount} div {billion}, NULL)), 0L)"
    )
    remainder_micros = f"bigint(rint(if({is_large}, double({decimal_amount} % {billion}), {amount}) * 1e6))"
    high_sum = f"sum(shiftright({remainder_micros}, {_LOW_BITS}))"
    low_sum = f"sum({remainder_micros} & {radix - 1}L)"
    total_micros = (
        f"{billions_sum} * {billion * 10**6}BD + {high_sum} * {radix}BD + {low_sum}"
    )
    return f"cast(({total_micros}) * 0.000001 AS {MONEY_TYPE})"


def sum_money(amount: str) -> Column:
    """Compute the exact sum of exported amounts, given a column name or SQL expression."""
    return F.expr(sum_money_sql(amount))


def _credit_micros(credits: ColumnOrName) -> Column:
    # Extract the field before aggregating so the scan can prune the credits' string fields.
    amounts = to_column(credits).getField("amount")
    zero = F.lit(0).cast(MICROS_TYPE)
    return coalesce_zero(
        F.aggregate(
            amounts,
            zero,
            lambda acc, x: (acc + coalesce_zero(to_micros(x))).cast(MICROS_TYPE),
        )
    )


def credit_total(credits: ColumnOrName) -> Column:
    """Return the signed sum of a line's credits, treating null arrays and null amounts as 0."""
    return from_micros(_credit_micros(credits))


def net_micros(
    cost: ColumnOrName = "cost", credits: ColumnOrName = "credits"
) -> Column:
    """Return a line's cost plus its credits in micros, treating nulls as 0."""
    return coalesce_zero(to_micros(cost)) + _credit_micros(credits)


def net_cost(gross: ColumnOrName, credits: ColumnOrName) -> Column:
    """Return gross cost plus (negative) credits, rounded once, or null if gross cost is null."""
    return F.round(to_column(gross) + to_column(credits), DECIMAL_PLACES)


def integer_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide decimals, truncating toward zero. Return null if the denominator is 0."""
    multiple = numerator - F.try_mod(numerator, denominator)
    return F.try_divide(multiple, denominator).cast("decimal(30,0)")


def divide(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """Divide and round exactly to `scale` decimal places. Return null if the denominator is 0.

    Use doubles when floating-point error cannot affect the rounding, and fall back to slower
    decimal arithmetic otherwise. Spark rounds the decimal quotient to six places, and double
    rounding can change the last digit, so the fallback truncates after one extra digit, which is
    all that rounding needs.
    """
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    estimate = F.try_divide(numerator * 10.0**scale, denominator)
    nearest = F.rint(estimate)
    is_safe_to_round = (
        F.abs(estimate - nearest) + F.abs(estimate) * _QUOTIENT_ERROR < 0.5
    )
    extended_scale = scale + 1
    truncated = integer_quotient(numerator * Decimal(10**extended_scale), denominator)
    rounded = F.round(truncated * Decimal(1).scaleb(-extended_scale), scale)
    return F.when(
        is_safe_to_round, nearest.cast("long") * Decimal(1).scaleb(-scale)
    ).otherwise(rounded)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or null if `total` is 0."""
    return divide(to_column(part) * 100, total, 2)


def round_float(value: Column, scale: int) -> Column:
    """Round a computed double, treating values within floating-point error of a tie as ties."""
    return F.round(F.round(value, scale + 7), scale)
