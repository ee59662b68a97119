"""Read and write billing tables partitioned by usage date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from costweave.functions.dates import usage_date
from costweave.schema import BILLING_COLUMNS, BILLING_SCHEMA
from costweave.sources.batch_tables import write_partitioned


def stored_schema(*extra_fields: StructField) -> StructType:
    """Return the billing schema plus any extra fields and the `usage_date` partition column."""
    return StructType(
        [*BILLING_SCHEMA, *extra_fields, StructField("usage_date", DateType())]
    )


def with_usage_date(billing: DataFrame) -> DataFrame:
    """Add the `usage_date` partition column, which is null when `usage_start_time` is null."""
    return billing.withColumn("usage_date", usage_date("usage_start_time"))


def write_billing_partitioned(df: DataFrame, path: str, *extra_cols: str) -> None:
    """Append line items, with any extra columns, to a table partitioned by `usage_date`."""
    write_partitioned(
        with_usage_date(df.select(*BILLING_COLUMNS, *extra_cols)), path, "usage_date"
    )


def read_billing_partitioned(
    spark: SparkSession, path: str, *extra_fields: StructField
) -> DataFrame:
    """Read a partitioned billing table. Filters on `usage_date` use partition pruning."""
    return spark.read.schema(stored_schema(*extra_fields)).parquet(path)
