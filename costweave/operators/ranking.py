"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.sources.workspace import checkpoint_rows

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend `position`, the 1-based global row number in the given sort order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. Spark picks range boundaries by sampling, so the rows are checkpointed
    before being counted. Only one count per partition is collected.
    """
    numbered = checkpoint_rows(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    position = offset + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return numbered.select(position.alias("position"), *df.columns)
