"""Streaming ingestion of billing lines, with file-level or row-level deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, StructField

from costweave.operators.quality import dedupe_billing_lines
from costweave.plans.loading import load_export_text
from costweave.sources.batch_tables import BatchTable
from costweave.sources.billing_table import stored_schema, with_usage_date
from costweave.streaming.runner import for_each_batch, read_export_text_stream


def stream_ingest_billing(
    spark: SparkSession, source: str, path: str, **options: str
) -> DataStreamWriter:
    """Load each export file into the billing table as it arrives.

    A file with a malformed line is recorded in the load history and does not fail the stream.
    """
    raw_lines = read_export_text_stream(spark, source, **options)
    return for_each_batch(
        raw_lines, path, lambda df, key: load_export_text(df, path, key)
    )


def distinct_lines_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the target table of `stream_dedup_lines`: billing lines with their fingerprints."""
    schema = stored_schema(StructField("fingerprint", BinaryType()))
    return BatchTable(spark, path, schema, "usage_date")


def append_new_lines(billing: DataFrame, path: str, batch_key: str) -> None:
    """Deduplicate the batch and append the lines that are not already in the table.

    Duplicates share a usage date, so only the batch's date partitions are read.
    """
    table = distinct_lines_table(billing.sparkSession, path)
    if table.has(batch_key):
        return
    new_lines = dedupe_billing_lines(billing, table.read)
    table.append(batch_key, with_usage_date(new_lines), rebalance=False)


def stream_dedup_lines(billing: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate redelivered or re-exported lines, no matter how late the duplicates arrive."""
    return for_each_batch(
        billing, path, lambda df, key: append_new_lines(df, path, key)
    )
