"""Reading corpus tables and persisting intermediate pipeline tables."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from costweave.sources.filesystem import child_names, escape_glob, has_glob_match


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table committed to `folder` by a previous run, or build and persist a new one.

    Each attempt has its own subfolder, so an interrupted write is never read and cannot block a retry.
    """
    for name in child_names(spark, folder):
        attempt_path = escape_glob(f"{folder}/{name}")
        if has_glob_match(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)
    attempt_path = f"{folder}/attempt-{uuid4().hex}"
    build().write.parquet(attempt_path)
    return spark.read.parquet(escape_glob(attempt_path))
