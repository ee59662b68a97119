"""Repartitioning helpers that keep task size bounded as the input grows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 200_000


def get_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the target rows per task: the rows per core, clamped to fixed bounds."""
    rows_per_core = ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)


def spread(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions for `row_count`, which may be an upper bound.

    Spark sizes tasks by their compressed input, which greatly underestimates the work when a task
    sorts or groups its rows several times.
    """
    num_partitions = ceil(row_count / get_rows_per_task(rows.sparkSession, row_count))
    return rows.repartition(max(num_partitions, 1), *keys)
