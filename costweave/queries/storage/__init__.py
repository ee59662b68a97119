"""Reports that run a write job in a new workspace and summarize its output."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.columns import entry_count
from costweave.functions.labels import labels_text
from costweave.operators import nesting
from costweave.operators.anomalies import SCORE_COLUMNS
from costweave.operators.costs import day_summaries
from costweave.operators.joins import join_null_safe
from costweave.operators.lines import flatten_billing
from costweave.plans import anomaly_scores, daily_costs, loading, maintenance
from costweave.queries.common import (
    OVERLAPPING_EXPORTS,
    read_main_export,
    read_named_exports,
    report,
)
from costweave.schema import DAILY_KEYS
from costweave.sources import billing_table, jsonl
from costweave.sources.tables import read_billing, read_table
from costweave.sources.workspace import new_workspace


@report
def write_billing_partitioned(
    spark: SparkSession, folder: str, exports: Sequence[str] = OVERLAPPING_EXPORTS
) -> DataFrame:
    """Append the exports in order to a date-partitioned table and summarize each partition."""
    path = new_workspace(spark, "billing")
    for export in read_named_exports(spark, folder, exports):
        billing_table.write_billing_partitioned(export, path)
    return day_summaries(billing_table.read_billing_partitioned(spark, path))


@report
def export_billing_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the billing export through JSON Lines and return the flattened line items."""
    path = new_workspace(spark, "jsonl")
    jsonl.export_billing_jsonl(read_main_export(spark, folder), path)
    leading_cols = [
        "billing_account_id",
        "usage_start_time",
        "usage_end_time",
        "export_time",
    ]
    flat_df = flatten_billing(
        jsonl.read_billing_jsonl(spark, path),
        *leading_cols,
        F.col("usage.amount").alias("usage_amount"),
        labels_text("labels").alias("labels_text"),
    )
    return flat_df.select(
        *leading_cols, *[c for c in flat_df.columns if c not in leading_cols]
    )


@report
def nest_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat cost feed in the nested export schema and return the stored line items."""
    path = new_workspace(spark, "nested")
    nesting.nest_billing(read_table(spark, folder, "flat_costs")).write.parquet(path)
    return flatten_billing(
        read_billing(spark, path),
        "billing_account_id",
        "usage_end_time",
        "export_time",
        "cost_type",
        "usage.pricing_unit",
        entry_count("credits.amount").alias("credit_count"),
        labels_text("labels").alias("labels_text"),
        labels_text("project.labels").alias("project_labels_text"),
    )


@report
def merge_daily_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export's daily costs, merge in the export files, and return the updated table."""
    path = new_workspace(spark, "daily-costs")
    daily_costs.upsert_daily_costs(read_main_export(spark, folder), path, "export")
    daily_costs.merge_daily_costs(
        read_table(spark, folder, "export_files"), path, "files"
    )
    return daily_costs.daily_costs_with_changes(spark, path)


@report
def upsert_anomaly_scores(
    spark: SparkSession, folder: str, since: datetime = datetime(2024, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Write anomaly scores as of `since`, upsert from newer line items, and return the changes."""
    path = new_workspace(spark, "scores")
    billing = read_main_export(spark, folder)
    is_new = F.isnotnull("export_time") & (F.col("export_time") >= since)
    anomaly_scores.upsert_anomaly_scores(billing.filter(~is_new), path, "before")
    anomaly_scores.upsert_anomaly_scores(billing.filter(is_new), path, "since")
    return anomaly_scores.latest_score_changes(spark, path)


@report
def retract_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load and score the export files, retract duplicate files, and compare the scores."""
    workspace = new_workspace(spark, "retraction")
    billing_path = f"{workspace}/billing"
    scores_path = f"{workspace}/scores"
    raw_lines = read_table(spark, folder, "export_files")
    loading.load_export_text(raw_lines, billing_path, "files")
    billing = loading.billing_table(spark, billing_path).read()
    anomaly_scores.upsert_anomaly_scores(billing, scores_path, "files")

    score_table = anomaly_scores.score_table(spark, scores_path)
    # The read is pinned to the current snapshot, so the retraction below does not affect it.
    scores_before = score_table.read().select(
        *DAILY_KEYS, F.struct("*").alias("before")
    )
    maintenance.retract_duplicate_files(raw_lines, billing_path, scores_path)
    return join_null_safe(score_table.read(), scores_before, DAILY_KEYS).select(
        *DAILY_KEYS,
        *SCORE_COLUMNS,
        (F.col("before.line_count") - F.col("line_count")).alias("removed_lines"),
        F.col("before.net_cost").alias("net_cost_before"),
        F.col("before.is_anomaly").alias("was_anomaly"),
    )
