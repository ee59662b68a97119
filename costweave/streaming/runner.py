"""Streaming file sources and helpers for running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from costweave.schema import BILLING_SCHEMA
from costweave.sources.jsonl import select_file_lines

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Split a backlog into micro-batches of this size, so an interruption loses at most one batch's work.
_BATCH_SIZE_OPTIONS = {"maxBytesPerTrigger": str(2**40)}


def _file_source(spark: SparkSession, options: dict[str, str]) -> DataStreamReader:
    size_options = {} if "maxFilesPerTrigger" in options else _BATCH_SIZE_OPTIONS
    return spark.readStream.options(**_MAX_FILE_AGE_OPTIONS | size_options | options)


def read_billing_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream billing lines from Parquet files in `folder` and its subdirectories.

    Options are passed to Spark's file source. Files must be fully written when they appear.
    """
    reader = _file_source(spark, options).option("recursiveFileLookup", "true")
    return reader.schema(BILLING_SCHEMA).parquet(folder)


def read_export_text_stream(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream raw lines from export files in `folder`. Files are tracked by name, not full path."""
    return select_file_lines(
        _file_source(spark, options).option("fileNameOnly", "true").text(folder)
    )


def for_each_batch(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call `process_batch(batch_df, batch_key)` per micro-batch. Replays reuse the same key.

    The checkpoint is stored under the target `path`. If stored separately, a new checkpoint could
    be paired with an existing table, whose committed keys would cause new batches to be skipped.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"stream-{batch_id}")

    return stream.writeStream.option(
        "checkpointLocation", f"{path}/_progress"
    ).foreachBatch(run_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop. Raise if the query fails."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
