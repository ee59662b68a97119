"""The refresh job for the dashboard's panel tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import dashboard
from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import ALLOCATION_KEYS, allocation_view, daily_view
from costweave.operators.lines import line_totals, merge_totals
from costweave.schema import DAILY_KEYS
from costweave.session import run_concurrently
from costweave.sources.batch_tables import BatchFolder
from costweave.sources.catalog import DEFAULT_NAMESPACE, parquet_table_sql, publish_view
from costweave.sources.tables import read_billing
from costweave.sources.workspace import cached

# Maps each panel name to a function that builds it from the daily and allocation views.
PANELS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "cost_kpis": lambda daily, _: dashboard.cost_kpis(daily),
    "project_cost_share": lambda daily, _: dashboard.project_cost_share(daily),
    "cost_showback": lambda _, allocation: dashboard.cost_showback(allocation),
    "service_cost_trend": lambda daily, _: dashboard.service_cost_trend(daily),
    "anomaly_report": lambda daily, _: dashboard.anomaly_report(cost_anomalies(daily)),
}


def refresh_dashboard(
    spark: SparkSession,
    billing_path: str,
    target: str,
    namespace: str = DEFAULT_NAMESPACE,
) -> None:
    """Write all panel tables from one scan of the billing table, and publish them to the catalog.

    The new panels replace the old ones only when all are written, so an interrupted write leaves
    the dashboard unchanged. The write is skipped if no billing table file has changed.
    """
    refreshes = BatchFolder(spark, target)
    batch_key = f"refresh-{_table_checksum(spark, billing_path)}"
    if not (refreshes.latest() or "").endswith(f"_{batch_key}"):
        _write_panels(read_billing(spark, billing_path), refreshes, batch_key)
    _publish_panels(spark, target, namespace)


def _table_checksum(spark: SparkSession, path: str) -> int:
    """Hash a table's latest commit and its files' paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(
        F.xxhash64(metadata_hash, F.lit(BatchFolder(spark, path).latest()))
    ).first()[0]


def _write_panels(billing: DataFrame, refreshes: BatchFolder, batch_key: str) -> None:
    base_totals = line_totals(billing, *ALLOCATION_KEYS, "currency")
    daily = daily_view(merge_totals(base_totals, *DAILY_KEYS))
    allocation = allocation_view(merge_totals(base_totals, *ALLOCATION_KEYS))

    def write_panel(panel: str, folder: str) -> None:
        PANELS[panel](daily, allocation).write.parquet(f"{folder}/{panel}")

    with cached(base_totals), cached(daily), refreshes.new_batch(batch_key) as folder:
        run_concurrently(
            refreshes.spark, [partial(write_panel, panel, folder) for panel in PANELS]
        )


def _latest_refresh_folder(spark: SparkSession, target: str) -> str:
    if (folder := BatchFolder(spark, target).latest()) is None:
        raise FileNotFoundError(f"No dashboard refresh has completed in {target}")
    return folder


def read_panel(spark: SparkSession, target: str, panel: str) -> DataFrame:
    """Read a panel table from the latest completed refresh."""
    return spark.read.parquet(f"{_latest_refresh_folder(spark, target)}/{panel}")


def _publish_panels(spark: SparkSession, target: str, namespace: str) -> None:
    """Point each panel's catalog view at the latest refresh, so charts can query stable names."""
    folder = _latest_refresh_folder(spark, target)
    for panel in PANELS:
        table = parquet_table_sql(spark, f"{folder}/{panel}")
        publish_view(spark, namespace, panel, f"SELECT * FROM {table}")


def panel_control_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count and total net cost of each stored panel."""
    totals = [
        read_panel(spark, target, panel).select(
            F.lit(panel).alias("panel"),
            F.count("*").alias("row_count"),
            F.sum("net_cost").alias("net_cost"),
        )
        for panel in PANELS
    ]
    return reduce(DataFrame.unionByName, totals)
