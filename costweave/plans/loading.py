"""Load export files into the billing table, with file-level rejection or line-level quarantine."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costweave.operators.validation import (
    parse_accepted_lines,
    build_file_report,
    parse_export_lines,
    rejected_files,
)
from costweave.sources.batch_tables import BatchTable
from costweave.sources.billing_table import stored_schema, with_usage_date
from costweave.sources.filesystem import escape_glob, has_glob_match
from costweave.sources.jsonl import list_export_files, read_export_text
from costweave.sources.workspace import new_workspace

FILES_PER_BATCH = 10_000
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, raw_line string"
# Each batch stores its file report in a hidden subdirectory so data and report commit atomically.
_REPORT_FOLDER = "_report/files"
_REPORT_SCHEMA = "file_name string, line_count bigint, bad_lines bigint, loaded boolean"

_log = logging.getLogger(__name__)


def billing_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the billing table, which stores each loaded line with its source file name."""
    schema = stored_schema(StructField("file_name", StringType()))
    return BatchTable(spark, path, schema, "usage_date")


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of invalid lines with their source location, failure reason and raw text."""
    return BatchTable(spark, path, StructType.fromDDL(QUARANTINE_SCHEMA))


def _read_reports(spark: SparkSession, *batch_dirs: str) -> DataFrame:
    paths = [f"{batch_dir}/{_REPORT_FOLDER}" for batch_dir in batch_dirs]
    return spark.read.schema(_REPORT_SCHEMA).parquet(*paths)


def read_load_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Return every file load attempt with its total and invalid line counts and its outcome."""
    batch_glob = f"{escape_glob(table_path)}/batch=*"
    if has_glob_match(spark, f"{batch_glob}/{_REPORT_FOLDER}"):
        return _read_reports(spark, batch_glob)
    return _read_reports(spark)


def _exclude_loaded_files(df: DataFrame, table: BatchTable) -> DataFrame:
    if not table.batches():
        return df
    loaded_files = read_load_history(table.spark, table.path).filter("loaded")
    return df.join(loaded_files, "file_name", "left_anti")


def get_pending_rejected_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the names of rejected files that have not since been fully or partially loaded."""
    attempts_by_file = read_load_history(spark, table_path).groupBy("file_name")
    return (
        attempts_by_file.agg(F.max("loaded").alias("loaded"))
        .filter("NOT loaded")
        .drop("loaded")
    )


def load_export_text(
    raw_lines: DataFrame, table_path: str, batch_key: str
) -> DataFrame:
    """Load files as a single batch and return the report of rejected files.

    Any invalid line rejects its whole file. Files are identified by name and loaded at most once,
    but a rejected file can be fixed and resubmitted. The input is scanned twice, to validate and
    then to write, which avoids caching it on the executors.
    """
    spark = raw_lines.sparkSession
    table = billing_table(spark, table_path)
    if not table.is_done(batch_key):
        raw_lines = _exclude_loaded_files(raw_lines, table)
        with table.new_batch(batch_key) as batch_dir:
            report = build_file_report(parse_export_lines(raw_lines))
            report = report.withColumn("loaded", F.col("bad_lines") == 0)
            report.write.parquet(f"{batch_dir}/{_REPORT_FOLDER}")
            # Re-read the report so Spark knows its size and can broadcast it if it is small.
            report = _read_reports(spark, batch_dir)
            table.write(
                with_usage_date(parse_accepted_lines(raw_lines, report)), batch_dir
            )
            if rejected_count := rejected_files(report).count():
                _log.warning(
                    "Rejected %d files; see the load history of %s",
                    rejected_count,
                    table_path,
                )
    return rejected_files(_read_reports(spark, table.folders_by_key()[batch_key]))


def load_billing_jsonl(
    spark: SparkSession, source_dir: str, table_path: str
) -> DataFrame:
    """Load each JSON Lines file in a directory atomically and return the rejected files.

    Already loaded files are skipped without being opened. Previously rejected files are retried.
    """
    pending_files = _exclude_loaded_files(
        list_export_files(spark, source_dir), billing_table(spark, table_path)
    )
    # Collecting the paths is safe: the driver holds the file list anyway to plan the scan.
    paths = sorted(escape_glob(row.path) for row in pending_files.collect())
    rejected = _read_reports(spark)
    for offset in range(0, len(paths), FILES_PER_BATCH):
        raw_lines = read_export_text(spark, paths[offset : offset + FILES_PER_BATCH])
        rejected = rejected.union(
            load_export_text(raw_lines, table_path, f"load-{uuid4().hex}")
        )
    return rejected


def append_export(billing: DataFrame, table_path: str, delivery_id: str) -> None:
    """Append a billing DataFrame with `delivery_id` as its file name. Idempotent per delivery."""
    lines = with_usage_date(billing).withColumn("file_name", F.lit(delivery_id))
    billing_table(billing.sparkSession, table_path).append(
        f"export-{delivery_id}", lines
    )


def quarantine_billing_lines(
    raw_lines: DataFrame, table_path: str, quarantine_path: str, delivery_id: str
) -> None:
    """Load the valid lines of malformed files and quarantine the invalid ones.

    `raw_lines` must include line numbers. If a run fails between the two table writes, rerun it
    with the same `delivery_id` to complete it.
    """
    spark = raw_lines.sparkSession
    table = billing_table(spark, table_path)
    batch_key = f"salvage-{delivery_id}"
    if table.is_done(batch_key):
        return
    raw_lines = _exclude_loaded_files(raw_lines, table)
    is_invalid = F.isnotnull("reason")
    parsed = parse_export_lines(raw_lines).withColumn(
        "raw_line", F.when(is_invalid, F.col("raw_line"))
    )
    # The parsed lines feed three outputs, so stage them on shared storage to parse only once.
    staging_path = new_workspace(spark, "salvage")
    parsed.write.parquet(staging_path)
    parsed = spark.read.parquet(staging_path)
    quarantine_table(spark, quarantine_path).append(
        batch_key, parsed.filter(is_invalid)
    )
    with table.new_batch(batch_key) as batch_dir:
        report = build_file_report(parsed).withColumn("loaded", F.lit(True))
        report.write.parquet(f"{batch_dir}/{_REPORT_FOLDER}")
        table.write(with_usage_date(parsed.filter(~is_invalid)), batch_dir)
