"""A daily cost table, updated from new and late-arriving lines without rereading earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.operators.lines import line_totals, merge_totals, rounded_cost_columns
from costweave.operators.validation import (
    parse_accepted_lines,
    build_file_report,
    parse_export_lines,
    rejected_files,
)
from costweave.schema import DAILY_KEYS
from costweave.sources.batch_tables import BatchTable
from costweave.sources.workspace import checkpoint_rows

DAILY_COLUMNS = (*DAILY_KEYS, "total_gross_cost", "total_credits", "net_cost")
# Unrounded sums are stored so that amounts are rounded once, however the lines were batched.
DAILY_TOTALS_SCHEMA = """
    usage_date date, service_description string, project_id string, project_name string,
    currency string, line_count bigint, exact_gross decimal(28,6), exact_credits decimal(28,6)"""
# `created_in` and `changed_in` are the numbers of the batches that inserted and last updated a row.
_SCHEMA = f"""{DAILY_TOTALS_SCHEMA}, total_gross_cost decimal(27,4), total_credits decimal(27,4),
    net_cost decimal(27,4), created_in int, changed_in int"""


def daily_cost_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the daily cost table, partitioned by usage date."""
    return BatchTable(spark, path, StructType.fromDDL(_SCHEMA), "usage_date")


def read_daily_costs(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table with the columns of the daily cost view."""
    return daily_cost_table(spark, path).read().select(*DAILY_COLUMNS)


def _merge_daily_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    combined = stored.select(*added.columns).unionByName(added)
    return merge_totals(
        combined,
        *DAILY_KEYS,
        created_in=F.min("created_in"),
        changed_in=F.max("changed_in"),
    ).select("*", *rounded_cost_columns())


def upsert_daily_costs(billing: DataFrame, path: str, delivery_id: str) -> None:
    """Merge in billing lines, rewriting only their partitions. Idempotent per `delivery_id`."""
    table = daily_cost_table(billing.sparkSession, path)
    batch_no = F.lit(len(table.batches()))
    totals = line_totals(billing, *DAILY_KEYS, created_in=batch_no, changed_in=batch_no)
    table.upsert(delivery_id, totals, _merge_daily_totals)


def merge_daily_costs(raw_lines: DataFrame, path: str, delivery_id: str) -> DataFrame:
    """Merge a delivery's valid export files into the table, and return the rejected files."""
    report = checkpoint_rows(build_file_report(parse_export_lines(raw_lines)))
    upsert_daily_costs(parse_accepted_lines(raw_lines, report), path, delivery_id)
    return rejected_files(report)


def daily_costs_with_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the table, marking each row `inserted`, `updated` or `kept` by the latest delivery."""
    table = daily_cost_table(spark, path)
    latest_batch_no = len(table.batches()) - 1
    change_type = (
        F.when(F.col("created_in") == latest_batch_no, "inserted")
        .when(F.col("changed_in") == latest_batch_no, "updated")
        .otherwise("kept")
    )
    return table.read().select(*DAILY_COLUMNS, change_type.alias("change"))
