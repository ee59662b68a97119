"""Read and write billing line items as JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costweave.schema import BILLING_COLUMNS, BILLING_SCHEMA

# Cap the rows per file, because each compressed file is read by a single task.
MAX_FILE_LINES = 500_000
_ISO_MICROS_UTC = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def export_billing_jsonl(
    billing: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write line items to a new folder as UTF-8 JSON Lines that round-trip losslessly.

    Field names are repeated in every record, so the files are compressed unless `compression` is
    `none`. The loaders accept both compressed and uncompressed files.
    """
    writer = billing.select(*BILLING_COLUMNS).write.option(
        "maxRecordsPerFile", MAX_FILE_LINES
    )
    writer.options(**_ISO_MICROS_UTC).json(folder, compression=compression)


def read_billing_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read trusted files, such as our own exports, failing fast on malformed records."""
    return (
        spark.read.schema(BILLING_SCHEMA)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(folder)
    )


def select_file_lines(text: DataFrame, *extra: Column) -> DataFrame:
    """Select `file_name`, `raw_line` and extra columns from a batch or streaming text source."""
    # Spark reports URI-encoded file names. Escape "+" so that it is not decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text.select(
        file_name.alias("file_name"), F.col("value").alias("raw_line"), *extra
    )


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` and `file_name` of the export files in a folder without opening them."""
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.select(
        "path", F.substring_index("path", "/", -1).alias("file_name")
    )


def _arrived_at() -> Column:
    return F.col("_metadata.file_modification_time").alias("arrived_at")


def read_export_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw lines from a folder or list of export files, with each file's `arrived_at` time."""
    return select_file_lines(spark.read.text(paths), _arrived_at())


def read_numbered_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from a folder of export files, with a per-file `line_no`.

    Large files are read in multiple input splits. The first pass counts the lines in each split,
    and the second uses the resulting offsets to convert row IDs to line numbers.
    """
    split_keys = ["file_name", "split_start"]
    lines = select_file_lines(
        spark.read.text(folder),
        _arrived_at(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(*split_keys, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        "file_name", line_no, "arrived_at", "raw_line"
    )
