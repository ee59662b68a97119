"""Date partitioning that reuses one shuffle for same-day row comparisons and partitioned writes."""

from collections.abc import Mapping
from datetime import date
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.joins import join_null_safe
from costweave.operators.partitioning import get_rows_per_task

TASK = "_task"
_TASK_RANGE_SCHEMA = pa.schema(
    {"usage_date": pa.date32(), "_first": pa.int32(), "_tasks": pa.int32()}
)


class DayPartitioner:
    """Assign days to size-bounded tasks. Small days share one; large days get dedicated tasks."""

    def __init__(self, spark: SparkSession, rows_by_day: Mapping[date | None, int]):
        rows_per_task = get_rows_per_task(spark, sum(rows_by_day.values()))
        task_ranges = []
        total_tasks = 0
        remaining_capacity = 0
        for day in sorted(rows_by_day, key=str):
            row_count = rows_by_day[day]
            task_count = ceil(row_count / rows_per_task)
            if row_count > remaining_capacity:
                total_tasks = total_tasks + task_count
                remaining_capacity = rows_per_task
            remaining_capacity -= row_count
            task_ranges.append(
                {
                    "usage_date": day,
                    "_first": total_tasks - task_count,
                    "_tasks": task_count,
                }
            )
        self._spans = spark.createDataFrame(
            pa.Table.from_pylist(task_ranges, _TASK_RANGE_SCHEMA)
        )
        self._tasks = max(total_tasks, 1)

    def arrange(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Repartition by `TASK`, co-locating rows with the same usage date and key hash.

        Grouping or joining the result needs no further shuffle if `TASK` is among the keys.
        """
        return (
            join_null_safe(df, F.broadcast(self._spans), ["usage_date"], "left")
            .withColumn(
                TASK, (F.col("_first") + F.pmod(key_hash, "_tasks")).cast("int")
            )
            .drop("_first", "_tasks")
            .fillna(0, TASK)
            .repartitionById(self._tasks, TASK)
        )
