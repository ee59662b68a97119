"""Shared input readers and output formatting for reports."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import cost_by_project_and_env, daily_cost_by_service
from costweave.operators.lines import latest_usage_date
from costweave.sources.tables import read_billing, read_table

EXPORT_NAME = "billing_export"
OVERLAPPING_EXPORTS = (EXPORT_NAME, "billing_export_b")


def report(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a report to cast decimal columns to double for charting, as the final step."""

    @wraps(build)
    def wrapper(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
        df = build(spark, folder, *args, **kwargs)
        decimal_columns = [
            field.name for field in df.schema if isinstance(field.dataType, DecimalType)
        ]
        return df.withColumns(
            {name: F.col(name).cast("double") for name in decimal_columns}
        )

    return wrapper


def export_prefix(folder: str) -> str:
    """Return the path prefix shared by all export tables in a data folder."""
    return f"{folder}/{EXPORT_NAME}"


def read_main_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the main billing export from a data folder."""
    return read_table(spark, folder, EXPORT_NAME)


def read_named_exports(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read each named export into its own DataFrame."""
    return [read_billing(spark, f"{folder}/{name}.parquet") for name in names]


def read_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily cost view over the main export."""
    return daily_cost_by_service(read_main_export(spark, folder))


def read_allocation_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allocation view over the main export."""
    return cost_by_project_and_env(read_main_export(spark, folder))


def read_anomaly_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly view over the main export."""
    return cost_anomalies(read_daily_view(spark, folder))


def get_as_of_date(spark: SparkSession, folder: str) -> date:
    """Return the main export's latest usage date, or today's date if it has none."""
    return latest_usage_date(read_main_export(spark, folder)) or date.today()
