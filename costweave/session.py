"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The jobs plan many small queries, especially when streaming. Disable Python call-site capture
# for columns, and enlarge the codegen cache to avoid recompiling the same code for every batch.
_PLANNING_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Let Spark clean up checkpoints that are no longer referenced.
_CLEANING_SETTINGS = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
# Spark's defaults are tuned for clusters and only add empty tasks in local mode.
_LOCAL_MODE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def start_session(
    name: str = "costweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on `master`, defaulting to the master set by `spark-submit`.

    The library works in any session: no result depends on these settings or on the time zone.
    """
    builder = SparkSession.builder.appName(name).config(
        map=_PLANNING_SETTINGS | _CLEANING_SETTINGS
    )
    if master is not None:
        builder = builder.master(master)
        if is_local_master(master):
            builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], object]],
    max_workers: int | None = None,
) -> None:
    """Run independent actions concurrently to keep cores busy. Exceptions are propagated."""
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
