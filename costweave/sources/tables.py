"""Read input tables using their declared schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.dates import usage_date
from costweave.schema import BILLING_COLUMNS, BILLING_SCHEMA, TABLE_SCHEMAS
from costweave.sources.batch_tables import open_table
from costweave.sources.filesystem import child_names


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_billing(spark: SparkSession, path: str) -> DataFrame:
    """Read a billing table, deriving `usage_date` if it is not a partition column.

    Columns are matched by name. Missing columns are null and extra columns are ignored.
    """
    table = open_table(spark, path)
    billing = table.read() if table else spark.read.schema(BILLING_SCHEMA).parquet(path)
    if "usage_date" in billing.columns:
        return billing.select(*BILLING_COLUMNS, F.col("usage_date").cast("date"))
    return billing.select(
        *BILLING_COLUMNS, usage_date("usage_start_time").alias("usage_date")
    )


def list_matching_tables(spark: SparkSession, prefix: str) -> list[str]:
    """Return all table paths that start with `prefix`, sorted by name."""
    folder, slash, name_prefix = prefix.rpartition("/")
    return [
        folder + slash + name
        for name in child_names(spark, folder + slash or ".")
        if name.startswith(name_prefix) and not name.startswith(("_", "."))
    ]


def scan_billing_exports(spark: SparkSession, prefix: str) -> DataFrame:
    """Union all export tables matching `prefix`, recording each row's source in `export_table`.

    Tables are read separately, so their partitioning may differ. Duplicates are preserved.
    """
    export_dfs = [
        read_billing(spark, path).withColumn(
            "export_table", F.lit(path.rpartition("/")[2])
        )
        for path in list_matching_tables(spark, prefix)
    ]
    if not export_dfs:
        raise FileNotFoundError(f"No billing export matches {prefix}*")
    return reduce(DataFrame.unionByName, export_dfs)
