"""Streaming job that tracks monthly budget utilization."""

import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from costweave.operators.budgets import BUDGET_KEYS, budget_status, get_active_budgets
from costweave.operators.lines import (
    dimension,
    select_dimensions_and_amounts,
    net_totals,
)
from costweave.sources.batch_tables import BatchTable
from costweave.sources.filesystem import read_file, write_file
from costweave.sources.workspace import checkpoint_rows
from costweave.streaming.runner import for_each_batch

# Spend without a budget is stored too, so that a budget set later starts from the right amount.
_SCHEMA = """
    project_id string, budget_month date, currency string, budget decimal(28,6),
    spent decimal(28,6), used_pct decimal(30,2), over_budget boolean"""
_CHECKSUM_FILE = "_budgets.json"


def _status_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, StructType.fromDDL(_SCHEMA), "budget_month")


def _checksums(budgets: DataFrame) -> dict[str, int]:
    """Compute a checksum of the active budgets for each month."""
    monthly = budgets.dropna().groupBy(F.col("budget_month").cast("string"))
    return dict(monthly.agg(F.bit_xor(F.xxhash64(*budgets.columns))).collect())


def _find_revised_months(table: BatchTable, checksums: dict[str, int]) -> set[date]:
    """Return the months with a budget added, changed or removed since the last batch."""
    latest = table.latest()
    previous = (
        json.loads(read_file(table.spark, f"{latest}/{_CHECKSUM_FILE}"))
        if latest
        else {}
    )
    return {
        date.fromisoformat(month) for month, _ in previous.items() ^ checksums.items()
    }


def stream_budget_status(
    billing: DataFrame, path: str, read_budgets: Callable[[SparkSession], DataFrame]
) -> DataStreamWriter:
    """Incrementally update each project's monthly spend and budget status.

    Budgets are reloaded for every micro-batch, so a revision takes effect when the next lines
    arrive. Only the months with new lines or revised budgets are read and rewritten.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        spark = batch_df.sparkSession
        table = _status_table(spark, path)
        if table.is_done(batch_key):
            return
        budgets = checkpoint_rows(get_active_budgets(read_budgets(spark)))
        spend = net_totals(batch_df, *BUDGET_KEYS).selectExpr(
            *BUDGET_KEYS, "net_cost AS spent"
        )
        spend = checkpoint_rows(spend)
        checksums = _checksums(budgets)
        months = table.partitions_of(spend) | _find_revised_months(table, checksums)
        budgets = budgets.filter(F.col("budget_month").isin(*months))
        zero_spend = budgets.select(*BUDGET_KEYS, F.lit(0).alias("spent"))
        amounts = (
            table.read(months).select(*spend.columns).union(spend).union(zero_spend)
        )
        with table.replacing(
            batch_key, budget_status(amounts, budgets), months
        ) as folder:
            write_file(
                spark, f"{folder}/{_CHECKSUM_FILE}", json.dumps(checksums).encode()
            )

    monthly = billing.withColumn("budget_month", dimension(billing, "usage_month"))
    lines = select_dimensions_and_amounts(monthly, *BUDGET_KEYS).dropna(
        subset=list(BUDGET_KEYS)
    )
    return for_each_batch(lines, path, process_batch)


def read_budget_status(spark: SparkSession, path: str) -> DataFrame:
    """Read the status of every active budget."""
    return _status_table(spark, path).read().filter(F.isnotnull("budget"))
