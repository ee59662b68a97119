"""Shared storage for intermediate results, so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from costweave.session import is_local_master

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    The directory must be configured on a cluster. Local mode falls back to one in the warehouse.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local_master(context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = f"{spark.conf.get(WAREHOUSE_SETTING).rstrip('/')}/checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed.

    By default, Spark keeps every shuffle partition of a cached result regardless of its size, so
    partition coalescing is enabled for this plan.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CACHED_PLAN_PARTITIONING_SETTING)
    conf.set(_CACHED_PLAN_PARTITIONING_SETTING, "true")
    try:
        rows.persist()
    finally:
        conf.set(_CACHED_PLAN_PARTITIONING_SETTING, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
