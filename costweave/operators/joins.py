"""Null-safe joins and skew-resistant lookup joins for billing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
LOOKUP_SALT_BUCKETS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join using null-safe equality on the keys.

    The cost views keep groups with null keys, which a regular join would not match. Both sides are
    reshuffled, which lets Spark split a skewed key, such as the main currency.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform an inner or left join on low-cardinality keys, such as currency or SKU.

    Shuffling on such keys would send most rows to a few tasks. The lookup table is counted and, if
    small, broadcast. Otherwise the join is salted, with the lookup replicated to every salt bucket.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys), how)
    salted = df.withColumn("_lane", F.pmod(F.hash(*df.columns), LOOKUP_SALT_BUCKETS))
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )
