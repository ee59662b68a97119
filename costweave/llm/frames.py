"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.sources.workspace import checkpoint_rows

NULL_ID_SENTINEL = 2**63 - 1


def nulls_last(id_col: str) -> Column:
    """Build a sort or join key from an integer ID, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID_SENTINEL))


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key, treating null as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def group_key(*columns: Column | str) -> Column:
    """Build a non-null composite string key, unique to each combination of values and nulls."""
    return F.to_json(F.array(*columns))


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of the given size needed to hold `total`, at least 1."""
    return max(1, -(-(total or 0) // partition_size))


def join_totals(
    df: DataFrame, totals: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key totals onto each row, allowing Spark to handle skewed keys.

    Spark only splits a skewed join across tasks if both sides come directly from a shuffle.
    `totals` is already partitioned by the key, so a no-op explode hides that partitioning from
    the optimizer.
    """
    return df.join(
        totals.withColumn(join_key, F.explode(F.array(join_key))), join_key, how
    )


def with_cumulative_offset(
    df: DataFrame, order_cols: Sequence[str], size_col: str, name: str
) -> DataFrame:
    """Add column `name` with the sum of `size_col` over all preceding rows, ordered by `order_cols`.

    The data is range-partitioned and checkpointed, because Spark samples the range boundaries.
    One total per partition is collected to the driver, then each partition's running sum is
    computed independently.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint_rows(partitioned)
    totals = dict(partitioned.groupBy("_range").agg(F.sum(size_col)).collect())
    base_offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(list(base_offsets))), "array<bigint>"), "_range"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_offset = (
        partition_offset + F.sum(size_col).over(running_window) - F.col(size_col)
    )
    return partitioned.withColumn(name, row_offset).drop("_range")
