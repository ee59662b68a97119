"""Data quality reports for the billing export."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from costweave.operators import quality, sketches, validation
from costweave.plans import consolidation, loading
from costweave.queries.common import (
    OVERLAPPING_EXPORTS,
    read_main_export,
    read_named_exports,
    report,
)
from costweave.sources.tables import read_table
from costweave.sources.workspace import new_workspace


@report
def billing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines with each type of data quality issue per account."""
    projects = read_table(spark, folder, "projects")
    skus = read_table(spark, folder, "sku_rates")
    return quality.billing_quality_report(
        read_main_export(spark, folder), projects, skus
    )


@report
def dedupe_billing_lines(
    spark: SparkSession, folder: str, exports: Sequence[str] = OVERLAPPING_EXPORTS
) -> DataFrame:
    """Deduplicate overlapping exports into a new table and return the overstated amounts."""
    lines = reduce(DataFrame.unionByName, read_named_exports(spark, folder, exports))
    return consolidation.consolidate_exports(
        lines, new_workspace(spark, "consolidated")
    )


@report
def quarantine_billing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid lines from all export files into a new table and return the quarantined lines."""
    target_dir = new_workspace(spark, "salvage")
    raw_lines = read_table(spark, folder, "export_files").drop("arrived_at")
    loading.quarantine_billing_lines(
        raw_lines, f"{target_dir}/billing", f"{target_dir}/quarantine", "all"
    )
    return loading.quarantine_table(spark, f"{target_dir}/quarantine").read()


@report
def export_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the load and return total and invalid line counts per export file."""
    raw_lines = read_table(spark, folder, "export_files")
    return validation.build_file_report(validation.parse_export_lines(raw_lines))


@report
def export_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return fields present in the export files but missing from the declared schema."""
    return validation.export_schema_drift(read_table(spark, folder, "export_files"))


@report
def export_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile export lag per service."""
    return quality.export_lag_profile(read_main_export(spark, folder))


@report
def project_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's names and the periods in which they were used."""
    return quality.project_name_history(read_main_export(spark, folder))


@report
def approx_line_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of line cost per SKU."""
    return sketches.approx_line_cost_quantiles(read_main_export(spark, folder))
