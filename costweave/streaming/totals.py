"""Streaming aggregations: daily cost, monthly showback and sliding-window spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from costweave.functions.dates import month_start, usage_date
from costweave.operators.lines import (
    filter_dated_lines,
    line_totals,
    merge_totals,
    select_dimensions_and_amounts,
    net_totals,
    rounded_cost_columns,
)
from costweave.plans.daily_costs import upsert_daily_costs
from costweave.schema import DAILY_KEYS
from costweave.sources.batch_tables import BatchTable
from costweave.streaming.runner import for_each_batch

SHOWBACK_KEYS = ("usage_month", "currency", "cost_center", "environment")
WINDOW_KEYS = ("window_start", "service_description", "currency")

_SHOWBACK_SCHEMA = """
    usage_month date, currency string, cost_center string, environment string, line_count bigint,
    exact_gross decimal(28,6), exact_credits decimal(28,6), last_export_time timestamp"""
_WINDOW_SCHEMA = """
    window_start timestamp, service_description string, currency string, line_count bigint,
    net_cost decimal(28,6), window_month date"""


def refresh_daily_costs(billing: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally materialize the daily cost view over all lines processed so far."""
    lines = select_dimensions_and_amounts(billing, *DAILY_KEYS)
    return for_each_batch(
        lines, path, lambda df, key: upsert_daily_costs(df, path, key)
    )


def _showback_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, StructType.fromDDL(_SHOWBACK_SCHEMA), "usage_month")


def stream_showback(billing: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally update monthly cost by cost center and environment."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.unionByName(updates)
        return merge_totals(
            combined, *SHOWBACK_KEYS, last_export_time=F.max("last_export_time")
        )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        updates = line_totals(
            batch_df, *SHOWBACK_KEYS, last_export_time=F.max("export_time")
        )
        _showback_table(batch_df.sparkSession, path).upsert(batch_key, updates, merge)

    return for_each_batch(
        select_dimensions_and_amounts(billing, *SHOWBACK_KEYS, "export_time"),
        path,
        process_batch,
    )


def read_showback(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly totals written by `stream_showback`."""
    totals = _showback_table(spark, path).read()
    return totals.select(
        *SHOWBACK_KEYS,
        "line_count",
        *rounded_cost_columns("gross_cost"),
        "last_export_time",
    )


def _window_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, StructType.fromDDL(_WINDOW_SCHEMA), "window_month")


def _window_totals(partial_totals: DataFrame) -> DataFrame:
    return (
        partial_totals.groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("net_cost").alias("net_cost")
        )
        .withColumn("window_month", month_start(usage_date("window_start")))
    )


def stream_sliding_spend(
    billing: DataFrame, path: str, window_hours: int = 24, slide_hours: int = 6
) -> DataStreamWriter:
    """Incrementally update each service's spend over sliding windows of usage time.

    Lines are pre-aggregated per slide interval (pane), so only the sums are expanded into windows.
    """
    if slide_hours < 1 or window_hours < slide_hours or window_hours % slide_hours:
        raise ValueError("A window must last a whole number of slides")
    window_duration = f"{window_hours} hours"
    slide_duration = f"{slide_hours} hours"
    pane_keys = ("pane", "service_description", "currency")

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        windows = net_totals(batch_df, *pane_keys).withColumn(
            "window_start", F.window("pane", window_duration, slide_duration).start
        )
        _window_table(batch_df.sparkSession, path).upsert(
            batch_key,
            _window_totals(windows),
            lambda old, new: _window_totals(old.unionByName(new)),
        )

    panes = filter_dated_lines(billing).withColumn(
        "pane", F.window("usage_start_time", slide_duration).start
    )
    return for_each_batch(
        select_dimensions_and_amounts(panes, *pane_keys), path, process_batch
    )


def read_sliding_spend(spark: SparkSession, path: str) -> DataFrame:
    """Read the window totals written by `stream_sliding_spend`."""
    return _window_table(spark, path).read().drop("window_month")
