"""Consolidation of overlapping exports into one deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from costweave.operators.quality import dedupe_billing_lines, duplicate_overstatement
from costweave.sources.batch_tables import BatchTable
from costweave.sources.billing_table import stored_schema, with_usage_date


def consolidate_exports(exports: DataFrame, table_path: str) -> DataFrame:
    """Write deduplicated lines to a new table, and return the cost overstated by duplicates."""
    schema = stored_schema(StructField("copy_count", LongType()))
    table = BatchTable(exports.sparkSession, table_path, schema, "usage_date")
    if table.batches():
        raise FileExistsError(
            f"{table_path} holds lines already, which would be repeated"
        )
    table.append(
        "consolidated", with_usage_date(dedupe_billing_lines(exports)), rebalance=False
    )
    return duplicate_overstatement(table.read())
