"""Streaming job that sessionizes continuous usage by project and SKU."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from costweave.functions.dates import shift_timestamp, usage_date
from costweave.operators.joins import join_null_safe
from costweave.operators.waste import (
    RESOURCE_KEYS,
    SESSION_GAP_SECONDS,
    merge_sessions,
    select_session_lines,
    build_partial_sessions,
)
from costweave.sources.batch_tables import BatchTable
from costweave.sources.workspace import checkpoint_rows
from costweave.streaming.runner import for_each_batch

_SCHEMA = """
    project_id string, sku_id string, currency string, session_start timestamp,
    session_end timestamp, line_count bigint, net_cost decimal(28,6), end_day date"""


def _session_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, StructType.fromDDL(_SCHEMA), "end_day")


def _read_overlapping_sessions(
    table: BatchTable, partials: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read stored sessions within `gap_seconds` of their resource's time range in `partials`."""
    time_ranges = partials.groupBy(*RESOURCE_KEYS).agg(
        shift_timestamp(F.min("session_start"), -gap_seconds).alias("since"),
        shift_timestamp(F.max("session_end"), gap_seconds).alias("until"),
    )
    first_day = time_ranges.agg(usage_date(F.min("since"))).first()[0] or date.max
    candidates = table.read({day for day in table.partitions() if day >= first_day})
    return (
        join_null_safe(candidates, time_ranges, RESOURCE_KEYS)
        .filter("session_end >= since AND session_start <= until")
        .drop("since", "until")
    )


def stream_usage_sessions(
    billing: DataFrame, path: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Incrementally update usage sessions, extending and merging them as new or late lines arrive.

    The table is partitioned by session end date. Each micro-batch merges only the sessions near
    its lines for the same resource, and rewrites only the partitions for their old and new end
    dates. Partitions before its earliest line (minus the session gap) are pruned.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        table = _session_table(batch_df.sparkSession, path)
        if table.is_done(batch_key):
            return
        partials = checkpoint_rows(build_partial_sessions(batch_df, gap_seconds))
        overlapping = checkpoint_rows(
            _read_overlapping_sessions(table, partials, gap_seconds)
        )
        merged = merge_sessions(
            overlapping.drop("end_day").unionByName(partials), gap_seconds
        )
        merged = checkpoint_rows(
            merged.withColumn("end_day", usage_date("session_end"))
        )
        days = table.partitions_of(overlapping.unionByName(merged))
        join_keys = (*RESOURCE_KEYS, "session_start")
        unchanged = join_null_safe(
            table.read(days), overlapping.select(*join_keys), join_keys, "left_anti"
        )
        table.replace(batch_key, unchanged.unionByName(merged), days)

    return for_each_batch(select_session_lines(billing), path, process_batch)


def read_usage_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read all usage sessions, including those that may still be extended."""
    return _session_table(spark, path).read().drop("end_day")
